"""Count the failures of many checks in a few Spark jobs, shuffling each key column only once."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import call, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.models.catalog import EVENTS_BY_SESSION
from tallyhouse.optimizer import is_same_query
from tallyhouse.quality.checks import (
    Check,
    KeyCheck,
    Relationship,
    RowCheck,
    TableProvider,
    Unique,
)
from tallyhouse.session import run_concurrently, union_all

FailureCounts = dict[Check, int]


def count_failures(checks: Sequence[Check], tables: TableProvider) -> FailureCounts:
    """Run all ``checks`` without stopping on failure, and return the failure count of each."""
    results = dict.fromkeys(checks, 0)
    if jobs := [
        partial(count_fn, group, tables)
        for count_fn, group in _group_checks_by_job(checks)
        if group
    ]:
        for job_results in run_concurrently(
            tables[checks[0].table].sparkSession, call, jobs
        ):
            results |= job_results
    return results


def count_rows_per_key(checks: Sequence[KeyCheck], tables: TableProvider) -> DataFrame:
    """For checks on the same key, return one row per key ``value`` with a row count column for each table they read.

    Child and parent tables are unioned and aggregated together. Unlike a join, this reduces hot keys map-side.
    """
    weighted_dfs, count_exprs = [], []
    for side, (keys_df, names) in enumerate(
        _get_distinct_key_projections(checks, tables)
    ):
        if (
            checks[0].column == "session_id"
            and "stg_web_events" in names
            and EVENTS_BY_SESSION in tables
        ):
            keys_df = tables[EVENTS_BY_SESSION].selectExpr(
                "session_id as value", "event_count as weight"
            )
        else:
            keys_df = keys_df.withColumn("weight", F.lit(1))
        weighted_dfs.append(keys_df.withColumn("side", F.lit(side)))
        count_exprs += [
            F.expr(f"sum(if(side = {side}, weight, 0))").alias(name) for name in names
        ]
    return union_all(weighted_dfs).groupBy("value").agg(*count_exprs)


def group_checks_by_key(checks: Iterable[KeyCheck]) -> dict[str, list[KeyCheck]]:
    """Group ``checks`` by key column name."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.column].append(check)
    return groups


def _group_checks_by_job(
    checks: Sequence[Check],
) -> Iterator[tuple[Callable[..., FailureCounts], list[Check]]]:
    """Yield each group of checks that share a job, paired with the function that counts its failures."""
    unique_checks = []
    for key_checks in group_checks_by_key(
        check for check in checks if isinstance(check, KeyCheck)
    ).values():
        if any(isinstance(check, Relationship) for check in key_checks):
            yield _count_key_check_failures, key_checks
        else:
            unique_checks += key_checks
    yield _count_duplicate_keys, unique_checks
    yield _count_row_check_failures, [
        check for check in checks if isinstance(check, RowCheck)
    ]
    yield _count_failing_rows, [
        check for check in checks if not isinstance(check, KeyCheck | RowCheck)
    ]


def _count_key_check_failures(
    checks: Sequence[KeyCheck], tables: TableProvider
) -> FailureCounts:
    counts = (
        count_rows_per_key(checks, tables)
        .agg(*(check.failures() for check in checks))
        .first()
    )
    return dict(zip(checks, counts, strict=True))


def _count_duplicate_keys(
    checks: Sequence[Unique], tables: TableProvider
) -> FailureCounts:
    """Count duplicates in key columns that have no relationship check.

    Integer keys are prechecked with a bitmap, so individual values are shuffled only if a duplicate exists.
    """
    projections = [
        (keys_df, [Unique(name, column) for name in names])
        for column, column_checks in group_checks_by_key(checks).items()
        for keys_df, names in _get_distinct_key_projections(column_checks, tables)
    ]
    integer_keys = {
        index: keys_df
        for index, (keys_df, _) in enumerate(projections)
        if isinstance(keys_df.schema["value"].dataType, IntegralType)
    }
    pending = [index for index in range(len(projections)) if index not in integer_keys]
    if integer_keys:
        duplicates_df = union_all(
            _find_bitmap_words_with_duplicates(keys_df).select(
                F.lit(index).alias("number")
            )
            for index, keys_df in integer_keys.items()
        )
        pending += [index for (index,) in duplicates_df.distinct().collect()]
    return reduce(
        or_,
        (_count_key_check_failures(projections[index][1], tables) for index in pending),
        {},
    )


def _find_bitmap_words_with_duplicates(keys_df: DataFrame) -> DataFrame:
    """Map each integer to one bit of a 64-bit ``word`` and return the words with more rows than set bits.

    For sequential ids, map-side aggregation reduces the rows to shuffle by up to 64x.
    """
    return (
        keys_df.selectExpr(
            "shiftright(bigint(value), 6) as word",
            "shiftleft(1L, int(value & 63)) as bit",
        )
        .groupBy("word")
        .agg((F.count("*") > F.bit_count(F.bit_or("bit"))).alias("has_repeat"))
        .filter("has_repeat")
    )


def _count_row_check_failures(
    checks: Sequence[RowCheck], tables: TableProvider
) -> FailureCounts:
    """Count row check failures in one scan per table.

    The filter is pushed down, so row groups whose statistics rule out violations are skipped.
    """
    predicates_by_table: dict[str, dict[int, Column]] = defaultdict(dict)
    for index, check in enumerate(checks):
        predicates_by_table[check.table][index] = check.is_broken()
    violations = union_all(
        tables[table]
        .filter(reduce(or_, predicates.values()))
        .select(
            F.explode(
                F.array(
                    *(F.when(failed, index) for index, failed in predicates.items())
                )
            ).alias("number")
        )
        for table, predicates in predicates_by_table.items()
    )
    return _count_violations_by_check(checks, violations.filter(F.isnotnull("number")))


def _count_failing_rows(
    checks: Sequence[Check], tables: TableProvider
) -> FailureCounts:
    dfs = (
        check.failing_rows(tables).select(F.lit(index).alias("number"))
        for index, check in enumerate(checks)
    )
    return _count_violations_by_check(checks, union_all(dfs))


def _count_violations_by_check(
    checks: Sequence[Check], violations: DataFrame
) -> FailureCounts:
    return {
        checks[index]: failures
        for index, failures in violations.groupBy("number").count().collect()
    }


def _get_distinct_key_projections(
    checks: Sequence[KeyCheck], tables: TableProvider
) -> list[tuple[DataFrame, list[str]]]:
    """Return the distinct non-null key projections read by checks on one key, each with the tables that share it.

    A view that passes its source's key through unchanged has the same query plan, so one scan serves both.
    """
    projections: list[tuple[DataFrame, list[str]]] = []
    for name, (table, column) in reduce(or_, (check.sides for check in checks)).items():
        keys_df = (
            tables[table]
            .select(F.col(column).alias("value"))
            .filter("value is not null")
        )
        if matching_names := next(
            (
                names
                for seen_df, names in projections
                if is_same_query(seen_df, keys_df)
            ),
            None,
        ):
            matching_names.append(name)
        else:
            projections.append((keys_df, [name]))
    return projections
