"""Tests for column expressions against known values."""

import math
import struct
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from metricloom.functions import clock, ratios, tails, text
from metricloom.functions.hashing import hash_bucket
from tests.made_up import utc_timestamp, day
from tests.results import rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on literal arguments."""

    def _evaluate(function, *arguments):
        ((value,),) = rows(spark.range(1).select(function(*map(F.lit, arguments))))
        return value

    return _evaluate


@pytest.mark.parametrize(
    ("instant", "bucket"),
    [
        ("2023-09-18 11:00:00", "2023-09-18 11:00"),
        ("2023-09-17 23:59:59.999999", "2023-09-17 23:45"),
        ("1969-12-31 23:59:59.5", "1969-12-31 23:45"),
    ],
)
def test_days_and_buckets_are_truncated_in_utc(evaluate, instant, bucket):
    timestamp = utc_timestamp(instant).replace(tzinfo=UTC)
    assert evaluate(clock.bucket_start, timestamp) == utc_timestamp(bucket)
    assert evaluate(clock.utc_day, timestamp) == utc_timestamp(bucket).date()
    assert evaluate(text.hour_minute, timestamp) == instant[11:16]


def test_current_bucket_start_converts_to_utc():
    now = datetime(2023, 9, 18, 14, 7, tzinfo=timezone(timedelta(hours=3)))
    assert clock.current_bucket_start(now) == datetime(2023, 9, 18, 11, tzinfo=UTC)


def test_rounded_ratio_rounds_half_to_even(spark):
    ratios_df = spark.range(2_001).select(
        "id", ratios.rounded_ratio(F.col("id"), F.lit(2_000))
    )
    assert rows(ratios_df) == [
        (n, float(round(Fraction(n, 2_000), 3))) for n in range(2_001)
    ]


def test_zero_denominator_returns_null(evaluate):
    assert evaluate(ratios.rounded_ratio, 1, 0) is None
    assert evaluate(ratios.change_pct, 1, 0) is None


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (text.count_text, [1_234_567], "1 234 567"),
        (text.ratio_text, [0.21], "0.21"),
        (text.ratio_text, [10.0], "10.0"),
        (text.day_label, [day("2023-09-05")], "Tue 05 Sep"),
        (text.change_text, [37, 40], "-7.50%"),
        (text.change_text, [13, 1], "1200.00%"),
        (text.change_text, [33, 32], "3.12%"),
        (text.change_text, [999_999, 1_000_000], "0.00%"),
        (text.change_with_arrow, [2, 1], f"100.00% {text.ARROW_UP}"),
        (text.change_with_arrow, [1, 1], "0.00%"),
        (text.change_with_arrow, [1, 0], "n/a"),
    ],
)
def test_text_formatting(evaluate, function, arguments, expected):
    assert evaluate(function, *arguments) == expected


@pytest.mark.parametrize(
    ("dtype", "layout", "bits"), [("bigint", "<q", 64), ("int", "<i", 32)]
)
def test_hash_buckets_match_reference_xxh64(spark, dtype, layout, bits):
    ids = [-(2 ** (bits - 1)), *range(-50, 50), 2 ** (bits - 1) - 1]
    hashed = spark.tvf.explode(F.lit(ids)).select(
        "col", hash_bucket(F.col("col").cast(dtype), 50)
    )
    assert rows(hashed) == [
        (n, xxhash.xxh64_intdigest(struct.pack(layout, n)) % 50) for n in ids
    ]


@pytest.mark.parametrize("t", [0.0, 0.3, -2.0, 40.0])
def test_student_p_value_matches_closed_forms(evaluate, t):
    p_one_dof = 1 - 2 * math.atan(abs(t)) / math.pi
    p_two_dof = 1 - abs(t) / math.sqrt(2 + t * t)
    assert evaluate(tails.student_p_value, t, 1.0) == pytest.approx(p_one_dof)
    assert evaluate(tails.student_p_value, t, 2.0) == pytest.approx(p_two_dof)


def test_student_p_value_converges_to_normal_for_large_samples(evaluate):
    assert evaluate(tails.student_p_value, 1.959964, 1e9) == pytest.approx(
        0.05, rel=1e-5
    )
    assert evaluate(tails.normal_p_value, 1.959964) == pytest.approx(0.05, rel=1e-6)
    assert evaluate(tails.normal_p_value, 8.0) == 0
