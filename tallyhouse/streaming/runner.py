"""Read a source as a stream and apply each micro-batch to the warehouse exactly once."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.formats import get_read_options
from tallyhouse.sources.schemas import SourceTable
from tallyhouse.storage.files import Folder
from tallyhouse.storage.warehouse import TableVersion, Warehouse


def read_file_stream(
    spark: SparkSession,
    table: SourceTable,
    source_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream the files that arrive in ``source_dir``, oldest first, using the declared schema of ``table``.

    By default Spark silently skips files over a week older than the newest, such as those restored from a backup.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(table.schema)
        .options(**get_read_options(file_format))
    )
    return reader.load(
        source_dir, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    stage_batch: Callable[[DataFrame], Sequence[TableVersion]],
    *,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Stream all available data into ``table_name``, or run indefinitely with trigger interval ``every`` ("1 minute").

    ``stage_batch`` stages a batch's changes. They are committed atomically with the batch ID and the checkpoint's
    stream ID, so a batch that Spark replays after a restart is detected and skipped. Any batch other than the last
    committed or the next would lose or duplicate rows, so it fails the stream. Streaming aggregations must set
    ``state_partitions``; they run in update mode, so each batch contains the groups that changed.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/_checkpoints/{table_name}")

    def commit_batch(batch_df: DataFrame, /, **progress: object) -> None:
        warehouse.commit(
            *(version.with_properties(**progress) for version in stage_batch(batch_df))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        progress = (
            warehouse.tables[table_name].properties
            if table_name in warehouse.tables
            else {}
        )
        last_batch_id = progress.get("batch", -1)
        if progress.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{table_name} was fed from another checkpoint than {checkpoint.path}, which must be lost."
            )
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{table_name} is due batch {last_batch_id + 1}, but its checkpoint offers batch {batch_id}."
            )
        if batch_id > last_batch_id:
            commit_batch(batch_df, batch=batch_id, stream_id=stream_id)
        elif state_partitions:
            # This batch is already committed, but the state store is only updated when the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = (
        stream_df.writeStream.outputMode("update" if state_partitions else "append")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _override_shuffle_partitions(stream_df.sparkSession, state_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table_name not in warehouse.tables:
        commit_batch(create_small_dataframe(warehouse.spark, [], stream_df.schema))


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the number of shuffle partitions.

    A stream copies the session config at startup and keeps one state store per shuffle partition.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_count = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_count)
