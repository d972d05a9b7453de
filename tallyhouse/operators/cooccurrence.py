"""Exact co-occurrence counts for frequent item pairs, without enumerating all pairs in the largest baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

BLOCK_ITEMS = 32


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    The result has the basket count for the pair (``together``) and for each item (``baskets_a``, ``baskets_b``).
    ``basket_items`` must hold distinct (``basket``, ``item``) rows. It is scanned several times, so materialize it
    first. Counts are exact; three optimizations keep the cost roughly proportional to the input and output size:

    * Items below the minimum support are pruned first, since they cannot be part of a frequent pair.
    * A frequent pair must also co-occur outside the ``min_baskets - 1`` largest baskets of either item. Those that
      exceed ``BLOCK_ITEMS`` are excluded from the item's candidate generation and only probed for pairs found
      elsewhere, so a basket holding the whole catalogue generates no pairs. This is prefix filtering; see Chaudhuri,
      Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
    * The remaining items of a large basket are split into blocks, which are joined in separate tasks.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    item_counts = materialize(item_counts.filter(F.col("baskets") >= min_baskets))
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > BLOCK_ITEMS))
    frequent_lines = lookup(
        basket_items,
        item_counts.select("item"),
        ["item"],
        "left_semi",
        spread_by=["basket"],
    )
    lines = lookup(
        frequent_lines,
        large_baskets,
        ["basket"],
        "left",
        spread_by=["item"],
        skew_like=basket_items,
    )

    small_basket_pairs = _small_basket_pairs(lines.filter(F.isnull("size")))
    if large_baskets.isEmpty():
        pairs = _count_pairs(small_basket_pairs)
    else:
        pairs = _count_pairs_with_large_baskets(
            small_basket_pairs,
            materialize(lines.filter(F.isnotnull("size"))),
            min_baskets,
        )
    pairs = pairs.filter(F.col("together") >= min_baskets)
    for side, other in (("a", "b"), ("b", "a")):
        support = item_counts.toDF(f"item_{side}", f"baskets_{side}")
        item_occurrences = basket_items.select(F.col("item").alias(f"item_{side}"))
        pairs = lookup(
            pairs,
            support,
            [f"item_{side}"],
            spread_by=[f"item_{other}"],
            skew_like=item_occurrences,
        )
    return pairs


def _small_basket_pairs(lines: DataFrame) -> DataFrame:
    """Generate pairs for baskets of at most ``BLOCK_ITEMS`` items, which bounds the array size and per-row fan-out."""
    baskets = lines.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("place", "item_a"))
    return exploded.select(
        "item_a",
        F.explode(F.slice("items", F.col("place") + 2, BLOCK_ITEMS)).alias("item_b"),
    )


def _large_basket_pairs(lines: DataFrame) -> DataFrame:
    """Generate pairs for large baskets by self-join, hashing one side into blocks and replicating the other."""
    num_blocks = F.ceil(F.col("size") / BLOCK_ITEMS)
    blocked = lines.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
        F.col("item").alias("item_b"),
    )
    replicated = lines.select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("item").alias("item_a"),
    )
    joined = replicated.join(blocked.hint("shuffle_hash"), ["basket", "block"])
    return joined.filter("item_a < item_b").select("item_a", "item_b")


def _count_pairs_with_large_baskets(
    small_basket_pairs: DataFrame, large_basket_lines: DataFrame, min_baskets: int
) -> DataFrame:
    """Count candidate pairs, adding back co-occurrences in the baskets that prefix filtering excluded."""
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_basket_lines.withColumn("rank", F.row_number().over(largest_first))
    excluded = (
        ranked.filter(F.col("rank") < min_baskets)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held"))
    )
    excluded = materialize(excluded)
    with_excluded = lookup(
        large_basket_lines, excluded, ["item"], "left", spread_by=["basket"]
    )
    prefix_lines = with_excluded.filter(
        F.isnull("held") | ~F.array_contains("held", F.col("basket"))
    )
    candidates = materialize(
        _count_pairs(small_basket_pairs.union(_large_basket_pairs(prefix_lines)))
    )

    probes = candidates
    for side, other in (("a", "b"), ("b", "a")):
        baskets = excluded.toDF(f"item_{side}", f"held_{side}")
        probes = lookup(
            probes,
            baskets,
            [f"item_{side}"],
            "left",
            spread_by=[f"item_{other}"],
            skew_like=candidates,
        )
    excluded_a, excluded_b = (F.coalesce(f"held_{side}", F.array()) for side in "ab")
    uncounted_baskets = F.array_union(excluded_a, excluded_b)
    probe_item = F.when(
        F.array_contains(excluded_a, F.col("basket")), F.col("item_b")
    ).otherwise(F.col("item_a"))
    probe_matches = (
        probes.filter(F.col("together") + F.size(uncounted_baskets) >= min_baskets)
        .withColumn("basket", F.explode(uncounted_baskets))
        .withColumn("item", probe_item)
        .join(large_basket_lines, ["basket", "item"], "left_semi")
        .select("item_a", "item_b", F.lit(1).alias("together"))
    )
    return (
        candidates.union(probe_matches)
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
