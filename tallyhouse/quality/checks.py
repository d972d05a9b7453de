"""Data quality check types. Each check can return its failing rows, and passes when there are none.

Null values fail only ``NotNull``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.catalog import Models
from tallyhouse.operators.joins import lookup, sieve
from tallyhouse.optimizer import is_broadcastable
from tallyhouse.storage.scratch import materialize


class TableProvider(Protocol):
    """Any object that maps table names to DataFrames, such as ``Models`` or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: str) -> bool: ...


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of a table."""

    kind: ClassVar[str]
    table: str
    column: str

    @property
    def name(self) -> str:
        """The check's unique name, also used for its audit table."""
        return f"{self.kind}_{self.table}_{self.column}"

    @abstractmethod
    def failing_rows(self, tables: TableProvider) -> DataFrame:
        """Return the rows that violate the rule, with all their columns."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated on each row independently."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate matching the rows that violate the rule."""

    def failing_rows(self, tables: TableProvider) -> DataFrame:
        return tables[self.table].filter(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    kind = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that every value in the column exactly matches one of ``values``."""

    kind = "accepted_values"
    values: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that the column is within a range. Either bound may be omitted; ``strictly`` makes them exclusive."""

    kind = "between"
    low: float | None = None
    high: float | None = None
    strictly: bool = False

    def is_broken(self) -> Column:
        value = F.col(self.column)
        out_of_range = F.lit(False)
        if self.low is not None:
            out_of_range |= value <= self.low if self.strictly else value < self.low
        if self.high is not None:
            out_of_range |= value >= self.high if self.strictly else value > self.high
        return out_of_range


@dataclass(frozen=True)
class KeyCheck(Check):
    """A check evaluated from the per-key row counts of one or two tables."""

    @property
    def sides(self) -> dict[str, tuple[str, str]]:
        """The (table, column) pairs whose values must be counted, keyed by the name of their count column."""
        return {self.table: (self.table, self.column)}

    @abstractmethod
    def failures(self) -> Column:
        """Return an aggregate that counts failures, given one row per key with a count for each of ``sides``."""


@dataclass(frozen=True)
class Unique(KeyCheck):
    """Check that the column is unique. Each duplicated value counts as one failure, however often it occurs."""

    kind = "unique"

    def failures(self) -> Column:
        return F.count_if(F.col(self.table) > 1)

    def failing_rows(self, tables: TableProvider) -> DataFrame:
        df = tables[self.table]
        duplicate_keys = (
            df.groupBy(self.column)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        return filter_by_values(df, duplicate_keys.select(self.column))


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Check referential integrity: every value must exist in the ``parent`` table.

    The referenced column is ``parent_column``, or the column of the same name if that is not set.
    """

    kind = "relationships"
    parent: str
    parent_column: str | None = None

    @property
    def parent_side(self) -> str:
        """The name of the parent table's count column."""
        return (
            f"{self.parent}_by_{self.parent_column}"
            if self.parent_column
            else self.parent
        )

    @property
    def sides(self) -> dict[str, tuple[str, str]]:
        return super().sides | {
            self.parent_side: (self.parent, self.parent_column or self.column)
        }

    def failures(self) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col(self.parent_side) == 0, F.col(self.table)))
        )

    def failing_rows(self, tables: TableProvider) -> DataFrame:
        child_df = tables[self.table].filter(F.isnotnull(self.column))
        parent_keys = tables[self.parent].select(
            F.col(self.parent_column or self.column).alias(self.column)
        )
        if is_broadcastable(parent_keys):
            return child_df.join(parent_keys, self.column, "left_anti").select(
                child_df.columns
            )
        tagged_keys = parent_keys.withColumn("_is_parent", F.lit(True)).union(
            child_df.select(self.column, F.lit(False))
        )
        distinct_keys = tagged_keys.groupBy(self.column).agg(
            F.bool_or("_is_parent").alias("_has_parent")
        )
        return filter_by_values(
            child_df, distinct_keys.filter("not _has_parent").select(self.column)
        )


@dataclass(frozen=True)
class Invariant(Check):
    """A business rule, defined as a function that takes models and returns the violating rows."""

    kind = "invariant"
    find: Callable[..., DataFrame]

    def failing_rows(self, tables: Models) -> DataFrame:
        return tables.apply(self.find)


def filter_by_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a value in the single column of ``values_df``.

    The values are materialized first. If there are few of them, as is usual, the full rows are never shuffled.
    """
    (column,), materialized_values = values_df.columns, materialize(values_df)
    candidates, _ = sieve(df, materialized_values, column)
    return lookup(
        candidates, materialized_values, [column], "left_semi", spread_by=df.columns
    )
