from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents_to_dollars, ratio, ratio_or_zero
from tallyhouse.functions.text import normalize_code, folded, title_case
from tallyhouse.functions.times import (
    HOUR,
    timestamp_ntz_lit,
    micros_between,
    calendar_months_between,
    recency_bucket,
)
from tallyhouse.session import create_small_dataframe
from tallyhouse.settings import Settings


def evaluate(spark, expression, schema, rows) -> list:
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_title_case_treats_non_alphanumerics_as_word_boundaries(spark):
    cases = {
        "o'vek-lo_jr 3RD": "O'Vek-Lo_Jr 3rd",
        "maker's DIY e-shelf": "Maker'S Diy E-Shelf",
        " ÉLODIE\tжми\n": " Élodie\tЖми\n",
        "word\n": "Word\n",
        "ミロ": "ミロ",
        "": "",
        None: None,
    }
    assert evaluate(
        spark, title_case("text"), "text string", [(text,) for text in cases]
    ) == list(cases.values())


def test_case_folding_trims_spaces_but_not_tabs(spark):
    assert evaluate(
        spark, folded("text"), "text string", [("  A b ",), ("\tA",), (None,)]
    ) == ["a b", "\ta", None]


def test_normalize_code_uses_default_for_null_but_not_empty_string(spark):
    assert evaluate(
        spark, normalize_code("code", "none"), "code string", [("WEB",), ("",), (None,)]
    ) == ["web", "", "none"]


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    # The third quotient is 0.00004999..., which would round up if it were first rounded to six decimal places.
    pairs = [(1, 20_000), (-1, 20_000), (100, 2_000_001), (1, 0), (None, 1)]
    rows = [
        (None if numerator is None else Decimal(numerator), Decimal(denominator))
        for numerator, denominator in pairs
    ]
    quotients = evaluate(
        spark, ratio("part", "whole"), "part decimal(32,2), whole decimal(32,2)", rows
    )
    assert quotients == [0.0001, -0.0001, 0.0, None, None]


def test_ratio_or_zero_returns_zero_unless_denominator_is_positive(spark):
    rows = [(1, 3), (1, 0), (1, -2), (1, None), (None, 2)]
    assert evaluate(
        spark, ratio_or_zero("part", "whole"), "part int, whole int", rows
    ) == [0.3333, 0, 0, 0, None]


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        (2, ["2.50", "-2.50", "0.49", "92233720368547758.07"]),
        (0, ["3", "-3", "0", "92233720368547758"]),
    ],
)
def test_cents_to_dollars_returns_exact_decimals(spark, places, expected):
    cents = [(250,), (-250,), (49,), (2**63 - 1,)]
    assert evaluate(
        spark, cents_to_dollars("cents", places), "cents long", cents
    ) == list(map(Decimal, expected))


def test_elapsed_time_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 30)
    ends = [
        start.replace(hour=2),
        start.replace(hour=3, microsecond=1),
        start.replace(hour=0),
        None,
    ]
    elapsed = evaluate(
        spark,
        micros_between(timestamp_ntz_lit(start), "end"),
        "end timestamp_ntz",
        [(end,) for end in ends],
    )
    assert elapsed == [HOUR, 2 * HOUR + 1, -HOUR, None]


def test_calendar_months_between_ignores_day_of_month(spark):
    rows = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2023, 12, 1), date(2025, 1, 31)),
    ]
    assert evaluate(
        spark,
        calendar_months_between("earlier", "later"),
        "earlier date, later date",
        rows,
    ) == [1, 13]


def test_recency_bucket_max_age_is_inclusive(spark):
    bucket = recency_bucket(
        F.col("seen"),
        timestamp_ntz_lit(date(2025, 5, 1)),
        [(30, "recent")],
        older="old",
        never="never",
    )
    rows = [
        (datetime(2025, 4, 1),),
        (datetime(2025, 3, 31, 23, 59, 59, 999_999),),
        (datetime(2026, 1, 1),),
        (None,),
    ]
    assert evaluate(spark, bucket, "seen timestamp_ntz", rows) == [
        "recent",
        "old",
        "recent",
        "never",
    ]


def test_month_start_crosses_year_boundaries():
    settings = Settings(as_of=date(2025, 2, 28))
    assert [settings.month_start(months_ago) for months_ago in (0, 2, 14)] == [
        date(2025, 2, 1),
        date(2024, 12, 1),
        date(2023, 12, 1),
    ]
