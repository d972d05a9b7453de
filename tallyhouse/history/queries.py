"""Query entry points for history tables and point-in-time analysis over a directory of archived extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.history import point_in_time, segments
from tallyhouse.models.catalog import Models
from tallyhouse.settings import Settings
from tallyhouse.sources.formats import read_input
from tallyhouse.storage.warehouse import Warehouse


def customer_segments_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segments at the start of last month, as originally reported and as restated."""
    return Models.over(spark, data_dir).apply(segments.segments_as_known)


def segment_transitions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of customer transitions between activity segments."""
    return Models.over(spark, data_dir).apply(segments.segment_transitions)
