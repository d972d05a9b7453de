"""Single-call entry points that ingest a folder of source tables into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.formats import read_input
from tallyhouse.sources.merging import MergedTable
from tallyhouse.sources.schemas import CUSTOMER_EXTRACTS, CUSTOMERS
from tallyhouse.storage.warehouse import Warehouse


def merge_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived customer extracts in chronological order and return the resulting table."""
    customers = MergedTable(Warehouse.temporary(spark), CUSTOMERS)
    customers.catch_up(read_input(spark, data_dir, CUSTOMER_EXTRACTS.name))
    return customers.read()
