"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import estimate_salt_buckets
from tallyhouse.optimizer import is_broadcastable

# Maximum size of the broadcast bitmap filter in 64-bit words, regardless of the key count.
BITMAP_FILTER_WORDS = 1 << 20

_SALT, _WORD, _BITS = "_salt", "_word", "_bits"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    condition: Column | None = None,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key; ``how`` is inner, left, left_semi or left_anti.

    If a side is small enough to broadcast, this is a plain join. Otherwise the hot keys of ``df`` are salted:
    their rows are distributed across salt buckets by a hash of ``spread_by``, and the matching rows of
    ``lookup_df`` are replicated to each bucket. Hot key detection only affects performance, never the result.

    ``condition`` is an additional join predicate. ``skew_like`` is sampled for hot keys instead of ``df``;
    pass the upstream table when ``df`` is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = list(join_keys)
    salt_buckets = (
        None
        if is_broadcastable(lookup_df)
        else estimate_salt_buckets(df if skew_like is None else skew_like, join_keys)
    )
    if salt_buckets is not None:
        df = df.withColumn(_SALT, F.pmod(F.hash(*spread_by), salt_buckets))
        lookup_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        join_keys.append(_SALT)
    return _join(df, lookup_df, join_keys, how, condition).drop(_SALT)


def sieve(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a much smaller ``lookup_df`` on ``join_key`` and rows that cannot.

    Only the possible matches need to be joined and shuffled. Each lookup key sets one bit of a broadcast bitmap,
    so the false positive rate grows as the bitmap fills. The filter is skipped if ``lookup_df`` is broadcastable.
    """
    if is_broadcastable(lookup_df):
        return df, df.limit(0)
    key_hash = F.xxhash64(F.col(join_key).try_cast(df.schema[join_key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(bit_mask).alias(_BITS)
    )
    with_bitmap = df.join(F.broadcast(bitmap), word_index == F.col(_WORD), "left")
    is_set = F.zeroifnull(_BITS).bitwiseAND(bit_mask) != 0
    return with_bitmap.filter(is_set).drop(_WORD, _BITS), with_bitmap.filter(
        ~is_set
    ).drop(_WORD, _BITS)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on ``join_keys`` and ``condition``, preserving the column order of ``df``."""
    aliases = {key: f"_table_{key}" for key in join_keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )
