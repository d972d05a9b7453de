"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import TemporaryFolder


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark), prefix)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer accurate size
    statistics. Filters on the ``partition_by`` column benefit from partition pruning.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, "step"), partition_by
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running jobs do not leak scratch files."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


class IterationCheckpoint:
    """A checkpoint for iterative jobs that retains only the latest materialized result."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize and return ``rows``. The previous checkpoint, which they may read, is deleted afterwards."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "step"
        )
        checkpoint_df = _write_and_read(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df


def _write_and_read(
    rows: DataFrame, folder: TemporaryFolder, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
