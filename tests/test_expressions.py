"""Tests for the SQL expression builders: timestamps, numbers, literals and distances."""

import math
from datetime import date, datetime

import pytest

from tests.builders import table
from tripmesh.functions import numbers
from tripmesh.functions.points import great_circle_km
from tripmesh.functions.sql import literal
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing, label_to_utc


def evaluate_expression(spark, expression, input_strings):
    return dict(
        table(spark, [(text,) for text in input_strings], "t string")
        .selectExpr("t", expression)
        .collect()
    )


def test_bucket_labels_across_dst_transitions(spark):
    labels = {
        "2019-01-01 00:14:59": "2018-12-31 16:00:00-08:00",
        "2019-03-10 02:30:00": "2019-03-09 18:30:00-08:00",
        "2019-03-10 09:59:59": "2019-03-10 01:45:00-08:00",
        "2019-03-10T10:00:00Z": "2019-03-10 03:00:00-07:00",
        "2019-11-03 08:37:01.5": "2019-11-03 01:30:00-07:00",
        " 2019-11-03 09:44:59.999999 ": "2019-11-03 01:30:00-08:00",
        "2019-01-01 10:07:00-08:00": "2019-01-01 02:00:00-08:00",
        "1969-12-31 23:59:59": "1969-12-31 15:45:00-08:00",
    }
    assert (
        evaluate_expression(
            spark,
            PACIFIC_BUCKETING.label(
                PACIFIC_BUCKETING.bucket(PACIFIC_BUCKETING.parse("t"))
            ),
            labels,
        )
        == labels
    )


def test_malformed_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed timestamps.
    malformed = [
        None,
        "",
        "unknown",
        "2022-03-09",
        "10:00:00",
        "2022-02-30 10:00:00",
        "2022-03-09 24:00:00",
    ]
    malformed += [
        "0000-01-01 00:00:00",
        "2022-3-9 10:00:00",
        "2022-03-09 10:00:00.1234567",
        "2022-03-09 10:00:00\n",
    ]
    assert set(
        evaluate_expression(spark, PACIFIC_BUCKETING.parse("t"), malformed).values()
    ) == {None}


def test_custom_interval_timezone_and_format(spark):
    bucketing = TimeBucketing(30, "Asia/Kolkata", "M/d/yyyy H:mm")
    labels = {"3/10/2019 2:44": "2019-03-10 08:00:00+05:30", "soon": None}
    assert (
        evaluate_expression(
            spark, bucketing.label(bucketing.bucket(bucketing.parse("t"))), labels
        )
        == labels
    )
    with pytest.raises(ValueError, match="divide the hour"):
        TimeBucketing(7)


def test_keep_subsecond_preserves_fractional_seconds(spark):
    bucketing = TimeBucketing(keep_subsecond=True)
    buckets = {"2019-11-03 08:37:01.5": datetime(2019, 11, 3, 8, 30, 0, 500_000)}
    assert (
        evaluate_expression(spark, bucketing.bucket(bucketing.parse("t")), buckets)
        == buckets
    )


def test_label_to_utc_applies_offset(spark):
    utc_by_label = {
        "2021-11-07 01:30:00-07:00": datetime(2021, 11, 7, 8, 30),
        "2021-11-07 01:30:00+05:30": datetime(2021, 11, 6, 20),
        "2021-11-31 01:30:00-07:00": None,
        "count": None,
    }
    assert evaluate_expression(spark, label_to_utc("t"), utc_by_label) == utc_by_label


@pytest.mark.parametrize(
    ("convert", "values"),
    [
        (
            numbers.whole_number,
            {
                "7": 7,
                " 7 ": 7,
                "+7.00": 7,
                "-7.": -7,
                "7.5": None,
                "7;9": None,
                "9" * 19: None,
            },
        ),
        (
            numbers.integer,
            {" -7 ": -7, "7.0": None, "L-7": None, "": None, str(2**63 - 1): 2**63 - 1},
        ),
        (
            numbers.decimal_number,
            {
                " -1.5 ": -1.5,
                ".5": 0.5,
                "1e-3": 0.001,
                "1,5": None,
                "1d": None,
                "NaN": None,
            },
        ),
    ],
)
def test_strict_number_parsing(spark, convert, values):
    assert evaluate_expression(spark, convert("t"), values) == values


def test_literals_round_trip(spark):
    values = [
        True,
        -(2**63),
        0.1 + 0.2,
        -math.inf,
        "it's \\ é",
        date(2022, 3, 9),
        [1, 2],
        {"a": 1.5},
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_great_circle_distances(spark):
    pairs = [
        ("1D", "2D", "1D", "2D"),
        ("0D", "0D", "0D", "90D"),
        ("-100D", "8D", "80D", "-8D"),
    ]
    distances = (
        spark.range(1).selectExpr(*(great_circle_km(*pair) for pair in pairs)).first()
    )
    assert list(distances) == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi])
