"""Tests for leg revisions and for stores that apply them in any order and recover from interrupted writes."""

import math

import pytest

from tests.builders import (
    NOON_PACIFIC_IN_UTC,
    make_leg,
    make_legs_df,
    make_random_legs,
    make_revision,
    table,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tripmesh import schemas
from tripmesh.functions.time import TimeBucketing
from tripmesh.operators import matrix, od
from tripmesh.operators.revisions import (
    IS_CURRENT,
    apply_revisions,
    combine_first,
    get_latest_revisions,
)
from tripmesh.plans.stores import MatrixStore, OdStore

# Leg 7 has many source rows and leg 999 has none. The second batch includes duplicate and out-of-order revisions.
BATCHES = [
    [
        make_revision(5, 7, hour=2, end=(7, 2)),
        make_revision(6, 3, hour=2, withdrawn=True),
        make_revision(
            7,
            999,
            hour=1,
            flow="int_int",
            time=NOON_PACIFIC_IN_UTC,
            start=(3, 3),
            end=(7, 2),
        ),
        make_revision(
            8,
            50,
            hour=1,
            flow="int_int",
            time=NOON_PACIFIC_IN_UTC,
            start=(3, 3),
            end=(3, 3),
        ),
    ],
    [
        make_revision(5, 7, hour=2, end=(7, 2)),
        make_revision(9, 3, hour=1, time=NOON_PACIFIC_IN_UTC),
        make_revision(3, 7, hour=3, start=(math.nan, 3)),
        make_revision(
            10,
            999,
            hour=1,
            flow="int_int",
            time=NOON_PACIFIC_IN_UTC,
            start=(3, 3),
            end=(3, 3),
        ),
    ],
]


@pytest.fixture(scope="module")
def legs(spark):
    rows = make_random_legs(60)
    assert {3, 7, 50} <= {row[2] for row in rows}
    return make_legs_df(spark, rows)


@pytest.fixture(scope="module")
def batches(spark):
    return [table(spark, rows, schemas.LEG_REVISIONS_SCHEMA) for rows in BATCHES]


@pytest.fixture(scope="module")
def current_rows(legs, batches, town_index):
    latest_revisions_df = get_latest_revisions(batches[0].union(batches[1]))
    return od.assign_zones(
        apply_revisions(legs, latest_revisions_df).filter(IS_CURRENT), town_index
    )


def test_combine_first(spark):
    rows = [(1, 1.0, "p"), (2, None, "p"), (3, math.nan, "p"), (5, math.nan, "p")]
    preferred_df = table(spark, rows, "k int, v double, p string")
    fallback_df = table(
        spark, [(key, 2.0) for key in (1, 2, 3, 4, None)], "k int, v double"
    )
    expected = [
        (1, 1.0, "p"),
        (2, 2.0, "p"),
        (3, 2.0, "p"),
        (4, 2.0, None),
        (None, 2.0, None),
        (5, None, "p"),
    ]
    assert_same_rows(combine_first(preferred_df, fallback_df, ["k"]), expected)


def test_od_store_matches_full_recompute(
    spark, legs, batches, current_rows, town_index, tmp_path, stop
):
    store = OdStore(spark, str(tmp_path / "store"), town_index)
    store.create(legs)
    store.revise(legs, batches[0])
    rows_before_failure = to_sorted_tuples(store.rows())
    stop("store", lambda: store.revise(legs, batches[1]))
    assert_same_rows(store.rows(), rows_before_failure)

    store.create(legs)
    store.revise(legs, batches[1])
    assert_same_rows(store.rows(), current_rows.select(*store.rows().columns))


def test_revise_writes_only_affected_legs_and_is_idempotent(
    spark, legs, batches, town_index, tmp_path
):
    store = OdStore(spark, str(tmp_path), town_index)
    store.create(legs)
    for _ in range(2):
        store.revise(legs, batches[0])
    assert sorted(path.name for path in tmp_path.glob("v*.json")) == [
        "v000001.json",
        "v000002.json",
    ]
    assert {
        row.leg_id for row in spark.read.parquet(str(tmp_path / "v000002")).collect()
    } == {3, 7, 50, 999}


def test_matrix_store_matches_full_recompute(
    spark, legs, batches, current_rows, town_index, tmp_path, stop
):
    store = MatrixStore(spark, str(tmp_path / "store"), town_index)
    store.backfill(legs.filter("arrival_no < 400"))
    stop("store", lambda: store.revise(legs, batches[0]))
    changes = to_sorted_tuples(store.revise(legs, batches[0]))
    assert changes and to_sorted_tuples(store.revise(legs, batches[0])) == changes

    store.backfill(legs)
    store.revise(legs, batches[1])
    assert_same_rows(store.cells(), matrix.count_trips(od.trips(current_rows)))


def test_backfill_rewrites_only_affected_partitions_and_resumes(
    spark, town_index, tmp_path
):
    days = [10, 11, 10, 12]
    legs = make_legs_df(
        spark,
        [
            make_leg(arrival_no, (3, 3), (5, 1), f"2022-03-{day} 20:00:00")
            for arrival_no, day in enumerate(days)
        ],
    )
    store = MatrixStore(spark, str(tmp_path), town_index)
    store.backfill(legs.filter("arrival_no <= 1"))
    store.backfill(legs, cuts=[0, 1])
    store.backfill(legs)
    assert_same_rows(
        store.cells().selectExpr("day(bucket_utc)", "trips"),
        [(10, 2), (11, 1), (12, 1)],
    )
    expected_versions = {
        "int_int_2022-03-10": "v000002",
        "int_int_2022-03-11": "v000001",
        "int_int_2022-03-12": "v000002",
    }
    assert store.progress()["partitions"] == expected_versions
    with pytest.raises(ValueError, match="was written with"):
        MatrixStore(spark, str(tmp_path), town_index, TimeBucketing(minutes=30))
