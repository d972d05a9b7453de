"""Exact sums and ratios of monetary amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(14, 2)
GRAND_TOTAL = DecimalType(18, 2)


def to_cents(amount: Column | str) -> Column:
    """Convert an ``amount`` with two decimal places to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def total(amount: Column | str, data_type: DecimalType = TOTAL) -> Column:
    """Sum an ``amount`` with two decimal places, returning null if there are no non-null values.

    Amounts are summed as 64-bit integer cents. Spark would widen a decimal sum beyond 18 digits of precision,
    which is slower to aggregate and four times as large in a shuffle.
    """
    return (F.sum(to_cents(amount)) * Decimal("0.01")).cast(data_type)


def sum_where(
    condition: Column | str, amount: Column | str, data_type: DecimalType = TOTAL
) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning null if none match."""
    return total(F.when(_to_column(condition), _to_column(amount)), data_type)


def coalesce_zero(amount: Column | str, data_type: DecimalType | str = TOTAL) -> Column:
    """Replace nulls in ``amount`` with zero and cast to ``data_type``."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 4
) -> Column:
    """Divide two amounts or counts, rounding half away from zero. Return null if the denominator is zero.

    Both operands are cast to a narrower decimal first. Spark reduces the quotient of two high-precision decimals
    to a scale of six, and double rounding makes the last digit off by one for about 1 in 200 values.
    """
    quotient = F.try_divide(
        _to_column(numerator).cast(GRAND_TOTAL),
        _to_column(denominator).cast(GRAND_TOTAL),
    )
    return F.round(quotient, places).cast("double")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio to four decimal places if ``denominator`` is positive, otherwise 0."""
    return F.when(_to_column(denominator) > 0, ratio(numerator, denominator)).otherwise(
        0.0
    )


def cents_to_dollars(cents: Column | str, places: int = 2) -> Column:
    """Convert integer cents to dollars with ``places`` decimal places, rounding half away from zero."""
    return (_to_column(cents).cast(DecimalType(19, 0)) / 100).cast(
        DecimalType(18 + places, places)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
