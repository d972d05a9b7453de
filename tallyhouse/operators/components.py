"""Distributed connected components for graphs of any size."""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two ID columns, label each ``node`` with ``component``, the minimum ID it is connected to.

    Each component's minimum node is omitted. Uses the alternating large-star and small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, a path graph converges
    in O(log n) iterations, and neighbourhoods are only aggregated, never collected into lists.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    checkpoint = IterationCheckpoint()
    links = checkpoint.store(links.filter("high != low"))
    star_steps = cycle((_large_star, _small_star))
    stable_iterations = 0
    while stable_iterations < 2:
        observation = Observation()
        updated_links = (
            next(star_steps)(links)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        links = checkpoint.store(
            updated_links.observe(observation, F.count_if("moved").alias("count")).drop(
                "moved"
            )
        )
        stable_iterations = 0 if observation.get["count"] else stable_iterations + 1
    return links.toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher-ID neighbours to the minimum node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup(
        links.withColumnRenamed("low", "via"),
        min_neighbours,
        ["via"],
        "left",
        spread_by=["high"],
    )
    return joined.select(
        "high",
        F.coalesce("lowest", "via").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower-ID neighbours to the minimum node among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    is_changed = F.col("low") != F.col("lowest")
    return lookup(links, min_neighbours, ["high"], spread_by=["low"]).select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        is_changed.alias("moved"),
    )
