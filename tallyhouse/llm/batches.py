"""Helpers for running Python functions on executors in size-bounded Arrow batches, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorised code needs tens of bytes of working memory per byte of text; this size keeps it CPU cache-friendly.
SLICE_BYTES = 1 << 19

# Spark's default allows 10,000 rows or 64 MB per batch, and the JVM and each Python worker hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each at most ``slice_bytes`` excluding its first text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def slice_by_size(sizes: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Given row sizes in bytes, return consecutive slices, each at most ``slice_bytes`` excluding its first row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes.astype(np.int64) + 256) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, sized by its ``text`` column. ``func`` returns the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], slice_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_texts, return_type)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each partition's rows, in order and as tuples, through the generator ``func``.

    Output is flushed in small batches, so neither a partition's input nor its output is held in memory in full.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(_iter_tuples(batches)):
            buffer.append(row)
            buffer_size += 1024 + sum(
                len(value)
                for value in row
                if isinstance(value, str | bytes | np.ndarray)
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless already configured. This does not affect results."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns),
                strict=True
            )
