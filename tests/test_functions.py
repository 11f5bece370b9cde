import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, rows
from tillroll.functions.numbers import RoundingMode, rounded_ratio
from tillroll.functions.text import truncate
from tillroll.functions.times import (
    hour_start,
    format_iso_timestamp,
    format_year_month,
    to_epoch_seconds,
)


def round_exactly(value, places, rounding_mode):
    scaled = abs(value) * 10**places
    rounded = (
        round(scaled)
        if rounding_mode is RoundingMode.EVEN
        else math.floor(scaled + Fraction(1, 2))
    )
    return Fraction(rounded if value >= 0 else -rounded, 10**places)


@pytest.mark.parametrize("ties", RoundingMode)
@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, places, ties):
    cases = [
        (Decimal(cents) / 100, n)
        for cents in range(-260, 260)
        for n in (-2, 1, 2, 3, 4, 8)
    ]
    # Values just below and above a rounding tie, beyond the precision of double or decimal division.
    cases += [
        (Decimal(125 * 10**12) + Decimal(delta), 10**15)
        for delta in ("-0.01", "0", "0.01")
    ]
    input_df = make_df(spark, "amount decimal(28,2), n long", cases)
    rounded_df = input_df.withColumn(
        "ratio", rounded_ratio(col("amount"), col("n"), places, ties)
    )
    for amount, n, ratio in rows(rounded_df):
        assert Fraction(ratio) == round_exactly(Fraction(amount) / n, places, ties), (
            amount,
            n,
        )


def test_rounded_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    input_df = make_df(spark, "a long, b long", [(1, 0), (0, 0), (None, 1), (1, None)])
    assert (
        rows(input_df.select(rounded_ratio(col("a"), col("b"), 2).alias("r")))
        == [(None,)] * 4
    )


def test_timestamp_functions_are_unaffected_by_dst_gap(scattered):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30, 10, 500000),
        datetime(2024, 12, 31, 23, 59, 59, 1),
        datetime(1969, 12, 31, 23, 59, 59, 900000),
    ]
    ts_col = col("time")
    result_df = make_df(
        scattered, "time timestamp_ntz", [(value,) for value in timestamps]
    ).select(
        format_iso_timestamp(ts_col),
        format_year_month(ts_col),
        hour_start(ts_col),
        to_epoch_seconds(ts_col),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            value.isoformat(),
            f"{value:%Y-%m}",
            value.replace(minute=0, second=0, microsecond=0),
            (value.replace(microsecond=0) - datetime.min).total_seconds(),
        )
        for value in timestamps
    ]


def test_truncate_counts_code_points(spark):
    names_df = make_df(spark, "name string", [("🌿" * 3,), ("🌿" * 4,), ("",), (None,)])
    labels_df = names_df.select(truncate(col("name"), 3).alias("label"))
    assert rows(labels_df) == [("🌿🌿🌿",), ("🌿🌿🌿...",), ("",), (None,)]
