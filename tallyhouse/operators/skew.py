"""Hot key detection for skewed data. The detected keys only affect a job's performance, never its result."""

import math
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.optimizer import (
    estimate_size_bytes,
    is_broadcastable,
    query_semantic_hash,
)

# Minimum sampling fraction, raised if needed to get about SAMPLE_ROWS_PER_PARTITION rows per shuffle partition.
SAMPLE_FRACTION = 0.001
SAMPLE_ROWS_PER_PARTITION = 100

# A key is hot if its row count reaches both HOT_KEY_ROWS and HOT_KEY_SKEW_FACTOR times the average partition size.
HOT_KEY_ROWS = 500
HOT_KEY_SKEW_FACTOR = 1.0


@dataclass
class _HotKeyCacheEntry:
    """Lazily computed hot key hashes for a set of key columns, grouped by salt bucket count."""

    keys: DataFrame
    fingerprint: tuple
    lock: Lock = field(default_factory=Lock)
    hashes: dict[int, list[int]] | None = None


_hot_key_cache: deque[_HotKeyCacheEntry] = deque(maxlen=256)
_hot_key_cache_lock = Lock()


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if no key needs salting.

    A hot key gets a few buckets per multiple of the average partition size. There are never more hot keys than
    partitions, and their total bucket count is at most a small multiple of the partition count. Detection scans the
    key columns once, and is cached for callers whose key columns have the same plan, such as a table and its views.
    """
    entry = _get_cache_entry(df.select(*keys))
    with entry.lock:
        if entry.hashes is None:
            entry.hashes = (
                {} if is_broadcastable(df) else _find_hot_key_hashes(entry.keys)
            )
    if not entry.hashes:
        return None
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), salt_buckets)
            for salt_buckets, hashes in entry.hashes.items()
        ),
        F.lit(1),
    )


def deduplicate_hot_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows for hot keys only. Other rows are neither deduplicated nor shuffled."""
    salt_buckets = estimate_salt_buckets(df, keys)
    return (
        df
        if salt_buckets is None
        else df.filter(salt_buckets == 1).union(df.filter(salt_buckets > 1).distinct())
    )


def _get_cache_entry(keys_df: DataFrame) -> _HotKeyCacheEntry:
    spark = keys_df.sparkSession
    conf_values = map(
        spark.conf.get,
        ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold"),
    )
    fingerprint = (spark, query_semantic_hash(keys_df), *conf_values)
    with _hot_key_cache_lock:
        if not (
            entry := next(
                (
                    cached
                    for cached in _hot_key_cache
                    if cached.fingerprint == fingerprint
                ),
                None,
            )
        ):
            _hot_key_cache.append(entry := _HotKeyCacheEntry(keys_df, fingerprint))
        return entry


def _find_hot_key_hashes(keys_df: DataFrame) -> dict[int, list[int]]:
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimated_rows = max(1, estimate_size_bytes(keys_df) // 8)
    fraction = min(
        1.0,
        max(
            SAMPLE_FRACTION, SAMPLE_ROWS_PER_PARTITION * num_partitions / estimated_rows
        ),
    )
    counts = (
        keys_df.sample(fraction, seed=0)
        .select(F.xxhash64(*keys_df.columns).alias("key"))
        .rollup("key")
        .count()
    )
    top_counts = counts.orderBy(F.desc("count"), "key").take(
        1 + math.ceil(num_partitions / HOT_KEY_SKEW_FACTOR)
    )
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in top_counts[1:]:
        skew_factor = count / top_counts[0]["count"] * num_partitions
        if skew_factor >= HOT_KEY_SKEW_FACTOR and count >= max(
            5, HOT_KEY_ROWS * fraction
        ):
            hashes_by_bucket_count[2 << math.ceil(skew_factor).bit_length()].append(
                key_hash
            )
    return hashes_by_bucket_count
