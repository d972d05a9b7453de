"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from tallyhouse.sources.formats import get_table_path
from tallyhouse.sources.schemas import INPUTS

# The expected schema of each result: the column names, order and types that downstream consumers rely on.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run_query_and_check_columns(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``query`` and return its result, asserting that the schema matches its ``RESULT_COLUMNS`` entry, if any."""
    df = query(spark, data_dir)
    columns = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    assert columns == RESULT_COLUMNS.get(query.__name__, columns), columns
    return df


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in INPUTS:
            path = get_table_path(data_dir, table_name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.sql(f"create view {table_name} as select * from '{files}'")
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_rows_equal(actual: DataFrame, expected: Sequence[dict]) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, all other types exactly."""
    double_cols = [
        field.name for field in actual.schema if isinstance(field.dataType, DoubleType)
    ]
    exact_cols = [name for name in actual.columns if name not in double_cols]

    def sort_rows(rows: Sequence[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: [
                (row[name] is None, row[name]) for name in exact_cols + double_cols
            ],
        )

    actual_rows = [row.asDict() for row in actual.collect()]
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    assert not expected or sorted(actual.columns) == sorted(expected[0]), set(
        actual.columns
    ) ^ set(expected[0])
    for actual_row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected), strict=True
    ):
        mismatched_cols = [
            name for name in exact_cols if actual_row[name] != expected_row[name]
        ]
        mismatched_cols += [
            name
            for name in double_cols
            if not _close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n got      {actual_row}\n expected {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of running ``sql`` against the tables in ``data_dir``."""
    assert_rows_equal(actual, run_sql(sql, data_dir))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, ignoring order."""
    assert_rows_equal(actual, [row.asDict() for row in expected.collect()])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a sorted list of tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_param_id(parameter: object) -> str | None:
    """Return a readable pytest ID for a parameter that is a function."""
    return getattr(parameter, "__name__", None)


def _close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
