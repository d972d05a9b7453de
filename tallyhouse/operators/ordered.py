"""Row indexes, ntiles, running totals and lags that avoid sending all rows for a key to one task.

Rows are range-partitioned on the full sort key into evenly sized partitions, so a large key can span several.
Each partition is processed independently. The state carried over from preceding partitions is one row per
partition, so it is bounded by the number of shuffle partitions and can be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.scratch import materialize

_SLICE_COL = "_slice"
_SERIAL_COL = "_serial"


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row index ordered by ``order_by``, which should have no ties."""
    return _index_and_count_rows(df, order_by, output_col)[0]


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tiebreaker: str, num_tiles: int
) -> DataFrame:
    """Add a column equal to ``ntile(num_tiles) over (order by measure, tiebreaker)`` for each numeric measure.

    A single sort of a narrow projection finds the tile boundaries. Rows are then scored against those boundaries
    without being shuffled. ``df`` is scanned more than once, so materialize it first.
    Measures must not be null, and ``tiebreaker`` must be unique.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value"), tiebreaker
    )
    ranked, value_count = _index_and_count_rows(
        unpivoted, ["measure", "value", tiebreaker], "position"
    )
    row_count = value_count // len(measures)
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_starts = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    boundaries = ranked.filter(
        (F.col("position") - F.col("measure").cast("bigint") * row_count).isin(
            tile_starts
        )
    )

    names = list(measures)
    scores = {name: F.lit(1) for name in names}
    for boundary in boundaries.collect():
        name = names[boundary.measure]
        passes_tiebreak = (measures[name] == boundary.value) & (
            F.col(tiebreaker) >= boundary[tiebreaker]
        )
        scores[name] += ((measures[name] > boundary.value) | passes_tiebreak).cast(
            "int"
        )
    return df.withColumns(scores)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals per key. ``totals`` maps each output column name to the column to sum.

    Rows tied on ``order_by`` get the same total, which includes all tied rows. Keys must not be null.
    """
    partitioned = _range_partition(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(_SLICE_COL, *keys)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumn(
            "_carried",
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ),
        )
        .withColumn("_continues", F.count("*").over(preceding_window) > 0)
        .filter("_continues")
        .select(_SLICE_COL, *keys, "_carried")
    )
    local_window = Window.partitionBy(_SLICE_COL, *keys).orderBy(*order_by)
    local_totals = partitioned.withColumns(
        {name: F.sum(column).over(local_window) for name, column in totals.items()}
    )
    return local_totals.join(
        F.broadcast(carryover), [_SLICE_COL, *keys], "left"
    ).select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))).alias(name)
            for name in totals
        ),
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``lag(column) over (partition by keys order by order_by)``. Requires non-null keys and no ties."""
    partitioned = _range_partition(df, [*keys, *order_by])
    last_rows = partitioned.groupBy(_SLICE_COL).agg(
        F.max_by(F.struct(*keys, column), _SERIAL_COL).alias("last")
    )
    carryover = last_rows.select(
        _SLICE_COL, F.lag("last").over(Window.orderBy(_SLICE_COL)).alias("last")
    ).select(
        _SLICE_COL,
        *(f"last.{key}" for key in keys),
        F.col(f"last.{column}").alias("_carried"),
    )
    local_window = Window.partitionBy(_SLICE_COL, *keys).orderBy(_SERIAL_COL)
    return (
        partitioned.withColumns(
            {
                "_opens": F.row_number().over(local_window) == 1,
                output_col: F.lag(column).over(local_window),
            }
        )
        .join(F.broadcast(carryover), [_SLICE_COL, *keys], "left")
        .select(
            *df.columns,
            F.when(F.col("_opens"), F.col("_carried"))
            .otherwise(F.col(output_col))
            .alias(output_col),
        )
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition ID and a row ID that is consecutive within each partition.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                _SERIAL_COL: F.monotonically_increasing_id(),
            }
        )
    )


def _index_and_count_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    partitioned = _range_partition(df, order_by)
    offsets, row_count = [], 0
    for partition_id, first_row_id, partition_size in sorted(
        partitioned.groupBy(_SLICE_COL).agg(F.min(_SERIAL_COL), F.count("*")).collect()
    ):
        offsets.append((partition_id, row_count - first_row_id))
        row_count += partition_size
    with_offsets = partitioned.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, f"{_SLICE_COL} int, _shift long"
            )
        ),
        _SLICE_COL,
    )
    return (
        with_offsets.select(
            *df.columns, (F.col(_SERIAL_COL) + F.col("_shift")).alias(output_col)
        ),
        row_count,
    )
