"""Tests comparing each operator with its built-in Spark equivalent or a brute-force reference."""

import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import absorption
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.operators.intervals import fill_missing_days, merge_intervals
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import (
    with_row_index,
    with_lag,
    with_running_totals,
    with_ntiles,
)
from tallyhouse.session import create_small_dataframe
from tests.comparing import assert_dataframes_equal, values


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small inputs span several shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 40% of the rows have key 0."""
    rng = random.Random(0)
    rows = [
        (row_id, 0 if row_id % 5 < 2 else rng.randrange(1, 40), rng.randrange(-5, 20))
        for row_id in range(600)
    ]
    return create_small_dataframe(spark, rows, "id long, key long, amount long")


def test_salted_lookup_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, skewed, ["key"], "full", spread_by=["id"])


def test_row_index_is_contiguous_across_partitions(many_partitions, skewed):
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("key"), "id")) - 1
    )
    assert_dataframes_equal(with_row_index(skewed, [F.desc("key"), "id"]), expected_df)


@pytest.mark.parametrize("size", [0, 1, 4, 7, 600])
def test_ntiles_match_spark_ntile(many_partitions, skewed, size):
    df = skewed.filter(F.col("id") < size)
    measures = {"by_key": F.col("key"), "by_amount": -F.col("amount")}
    expected_df = df.withColumns(
        {
            name: F.ntile(5).over(Window.orderBy(measure, "id"))
            for name, measure in measures.items()
        }
    )
    assert_dataframes_equal(with_ntiles(df, measures, "id", 5), expected_df)


def test_running_totals_span_partitions_and_include_ties(many_partitions, skewed):
    df = skewed.withColumn("step", F.col("id") % 50)
    expected_df = df.withColumn(
        "so_far", F.sum("amount").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_dataframes_equal(
        with_running_totals(df, ["key"], ["step"], {"so_far": "amount"}), expected_df
    )


def test_lag_spans_partitions(many_partitions, skewed):
    df = skewed.withColumn("amount", F.nullif("amount", F.lit(3)))
    expected_df = df.withColumn(
        "before", F.lag("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_dataframes_equal(
        with_lag(df, ["key"], ["id"], "amount", "before"), expected_df
    )


def test_roll_up_handles_deep_hierarchies_cycles_and_unknown_parents(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 11)},
        11: 3,
        20: 99,
        30: 30,
        31: 30,
    }
    parents |= {40: 41, 41: 42, 42: 40, 43: 41, 44: 43}

    def get_ancestor_path(node: int) -> list[int]:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path

    expected = []
    for node in parents:
        root_and_depth = (
            (None, None)
            if parents[get_ancestor_path(node)[-1]] in parents
            else (get_ancestor_path(node)[-1], len(get_ancestor_path(node)) - 1)
        )
        expected.append(
            (
                node,
                *root_and_depth,
                sum(other + 1 for other in parents if node in get_ancestor_path(other)),
            )
        )
    nodes_df = create_small_dataframe(
        spark,
        [(*edge, edge[0] + 1) for edge in parents.items()],
        "id long, parent long, weight long",
    )
    assert values(roll_up(nodes_df, "id", "parent", ["weight"])) == expected


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    def to_timestamp(minute: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(minutes=minute)

    intervals = [
        ("a", 0, 100),
        ("a", 10, 20),
        ("a", 130, 130),
        ("a", 161, 170),
        ("b", 100, 101),
    ]
    df = create_small_dataframe(
        spark,
        [
            (key, to_timestamp(start), to_timestamp(end))
            for key, start, end in intervals
        ],
        "k string, s timestamp_ntz, e timestamp_ntz",
    )
    merged_df = merge_intervals(
        df, "k", "s", "e", timedelta(minutes=30), [F.count("*").alias("pieces")]
    )
    assert values(merged_df) == [
        ("a", to_timestamp(0), to_timestamp(130), 3),
        ("a", to_timestamp(161), to_timestamp(170), 1),
        ("b", to_timestamp(100), to_timestamp(101), 1),
    ]


def test_fills_missing_days_from_first_date_per_key(spark):
    days = [date(2024, 2, 27) + timedelta(days=offset) for offset in range(5)]
    rows = [("a", days[0], 1), ("a", days[2], 2), ("a", days[4], 3), ("b", days[3], 4)]
    filled_df = fill_missing_days(
        create_small_dataframe(spark, rows, "k string, day date, n int"),
        "k",
        "day",
        "n",
        through=days[3],
    )
    assert values(filled_df) == [
        rows[0],
        ("a", days[1], None),
        rows[1],
        ("a", days[3], None),
        rows[3],
    ]


def compute_transition_shares(
    spark, states: list[tuple], transitions: list[tuple]
) -> dict[str, float]:
    shares_df = absorption.compute_success_visit_shares(
        create_small_dataframe(
            spark, states, "state string, start double, goal double"
        ),
        create_small_dataframe(
            spark, transitions, "origin string, target string, p double"
        ),
    )
    return dict(values(shares_df))


def test_success_visit_share_per_state(spark):
    # From "a", the goal is reached with probability 0.25 / 0.9 directly and 0.2 * 0.5 / 0.9 via "b".
    states = [("a", 1.0, 0.25), ("b", 0.0, 0.5), ("c", 0.0, 0.0)]
    transitions = [("a", "a", 0.1), ("a", "b", 0.2), ("a", "c", 0.1)]
    assert compute_transition_shares(spark, states, transitions) == pytest.approx(
        {"a": 1, "b": 0.1 / 0.35, "c": 0}
    )


def test_visit_shares_match_removal_effects_in_large_chain_with_hub(spark):
    rng, num_states = np.random.default_rng(0), 300
    counts = rng.integers(1, 9, (num_states, num_states + 2)) * (
        rng.random((num_states, num_states + 2)) < 0.02
    )
    counts[:, 0], counts[0], counts[::3, -2], counts[:, -1] = 5, 1, 2, 1
    probs = counts / counts.sum(axis=1, keepdims=True)

    def compute_success_probability(removed_state: int | None) -> float:
        keep_mask = np.arange(num_states) != removed_state
        return np.linalg.solve(
            np.eye(num_states) - probs[:, :num_states] * keep_mask[:, None],
            probs[:, num_states] * keep_mask,
        ).mean()

    states = [
        (str(state), 1 / num_states, probs[state, num_states])
        for state in range(num_states)
    ]
    transitions = [
        (str(origin), str(target), probs[origin, target])
        for origin, target in np.argwhere(probs[:, :num_states])
    ]
    baseline = compute_success_probability(None)
    expected = {
        str(state): 1 - compute_success_probability(state) / baseline
        for state in range(num_states)
    }
    assert compute_transition_shares(spark, states, transitions) == pytest.approx(
        expected, abs=1e-12
    )


def test_visit_shares_handle_cycle_with_low_absorption_probability(spark):
    states = [("a", 0.5, 1e-6), ("b", 0.0, 0.0), ("c", 0.5, 0.5)]
    shares = compute_transition_shares(
        spark, states, [("a", "b", 1 - 1e-6), ("b", "a", 1.0)]
    )
    assert shares == pytest.approx(
        {"a": 2 / 3, "b": 2 / 3 * (1 - 1e-6), "c": 1 / 3}, abs=1e-9
    )
