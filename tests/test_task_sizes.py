"""Tests that task sizes stay bounded as the input grows."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows, to_sorted_tuples
from tripmesh import schemas, session
from tripmesh.functions.sql import create_local_df
from tripmesh.operators import demand, reconcile, revisions
from tripmesh.plans import comparison

ROWS_PER_TASK = 1_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def max_partition_rows(df):
    return max(
        Counter(to_sorted_tuples(df.selectExpr("spark_partition_id()"))).values()
    )


@pytest.mark.parametrize(
    "key",
    ["id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 10 END"],
    ids=["unique", "hot_or_null"],
)
def test_large_revision_merge_bounds_partition_size(spark, monkeypatch, key):
    monkeypatch.setattr(revisions, "MAX_BROADCAST_REVISIONS", 100, raising=False)
    legs_df = spark.range(30_000).selectExpr(f"{key} AS k", "id AS no", "'old' AS v")
    revised_keys = range(0, 31_000, 10)
    revisions_df = spark.range(0, 31_000, 10).selectExpr("id AS k", "'new' AS v")
    merged_df = session.materialize(
        revisions.combine_first(revisions_df, legs_df, ["k"])
    )
    expected = [
        (k, no, "new" if k is not None and k in revised_keys else v)
        for k, no, v in to_sorted_tuples(legs_df)
    ]
    expected += [
        (k, None, "new") for k in set(revised_keys) - {row[0] for row in expected}
    ]
    assert_same_rows(merged_df, expected)
    assert max_partition_rows(merged_df) < 3 * ROWS_PER_TASK


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    return re.findall(r"^\(\d+\) Exchange\n(.*)", capsys.readouterr().out, re.MULTILINE)


def make_trips_df(spark, leg_id_expr):
    return spark.range(6_000).selectExpr(
        "IF(id < 3000, 'int_int', 'int_ext') AS flow",
        "id % 3 AS centroidid_o",
        "id % 7 AS centroidid_d",
        "TIMESTAMP_NTZ'2022-03-09 20:00:00' + id % 2 * INTERVAL 1 DAY AS bucket_utc",
        f"{leg_id_expr} AS leg_id",
        "1L AS trips",
    )


def test_rollup_shuffles_leg_ids_once(spark, capsys):
    shuffled_columns = get_shuffled_columns(
        demand.rollup_trips(make_trips_df(spark, "id")), capsys
    )
    assert sum("leg_id" in columns for columns in shuffled_columns) == 1


def test_rollup_counts_are_exact_with_duplicate_and_null_leg_ids(spark):
    trips_df = make_trips_df(
        spark, "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1999 END"
    )
    groups = {}
    for flow, o, d, day, leg_id, _ in to_sorted_tuples(trips_df):
        zone_keys = [
            ("pair", flow, o, d),
            ("origin", flow, o, None),
            ("destination", flow, None, d),
        ]
        for group_key in (
            *zone_keys,
            ("flow", flow, None, None),
            ("all", None, None, None),
        ):
            groups.setdefault(group_key, []).append((leg_id, day))
    expected = [
        (
            *group_key,
            len(rows),
            len({leg_id for leg_id, _ in rows} - {None}),
            len({day for _, day in rows}),
        )
        for group_key, rows in groups.items()
    ]
    assert_same_rows(demand.rollup_trips(trips_df), expected)


@pytest.fixture(scope="module")
def cells(spark):
    """Matrix cells for two runs of 2,000 zone pairs and five intervals, with actual = expected + 1."""
    return spark.range(40_000).selectExpr(
        "id div 20000 AS run_id",
        "IF(id % 2 = 0, 'expected', 'actual') AS side",
        "id div 1000 AS centroidid_o",
        "id div 10 % 100 AS centroidid_d",
        "TIMESTAMP_NTZ'2021-11-07 08:00:00' + id % 5 * INTERVAL 15 MINUTES AS bucket_utc",
        "id % 2 AS trips",
    )


def test_pair_cells_bounds_partition_size(cells):
    paired_df = reconcile.pair_cells(cells, ["run_id"])
    assert Counter(
        to_sorted_tuples(paired_df.select("expected_trips", "actual_trips"))
    ) == {(0, 1): 20_000}
    assert max_partition_rows(paired_df) < ROWS_PER_TASK


def test_diff_matrices_shuffles_once_and_bounds_partition_size(cells, capsys):
    diff_df = reconcile.diff_matrices(cells, ["run_id"])
    assert len(get_shuffled_columns(diff_df, capsys)) == 1
    assert Counter(to_sorted_tuples(diff_df.select("kind"))) == {("changed",): 20_000}
    assert max_partition_rows(diff_df) < ROWS_PER_TASK


@pytest.fixture(scope="module")
def archive(spark):
    """Archived matrices for one run of 600 zone pairs and ten intervals, with actual = expected + 1."""
    labels = ",".join(f"2022-03-09 {hour:02d}:00:00-08:00" for hour in range(10))
    headers = [
        "," + ",count" * 10,
        f"dt_15,,{labels}",
        "CentroidID_O,CentroidID_D" + "," * 10,
    ]
    files = [
        (
            f"{side}.csv",
            1,
            side,
            "\n".join(
                headers + [f"{zone},1" + f",{trips}" * 10 for zone in range(600)]
            ),
        )
        for trips, side in enumerate(reconcile.SIDES)
    ]
    return create_local_df(spark, files, schemas.MATRIX_ARCHIVE_SCHEMA)


def test_compare_archived_matrices_bounds_partition_size(
    archive, monkeypatch, tmp_path
):
    pair_cells_spy = Mock(wraps=reconcile.pair_cells)
    monkeypatch.setattr(reconcile, "pair_cells", pair_cells_spy)
    diff_df, verdicts_df = comparison.compare_archived_matrices(archive, str(tmp_path))
    assert Counter(
        to_sorted_tuples(diff_df.select("kind", "expected_trips", "actual_trips"))
    ) == {("changed", 0, 1): 6_000}
    assert_same_rows(verdicts_df, [(1, 600, 600, 10, 10, 6_000, 0, "different", False)])
    assert max_partition_rows(pair_cells_spy.call_args.args[0]) <= 4 * ROWS_PER_TASK


def test_load_archived_cells_bounds_partition_size(archive):
    cells_df = comparison.load_archived_cells(archive)
    assert Counter(to_sorted_tuples(cells_df.select("side", "trips"))) == {
        ("expected", 0): 6_000,
        ("actual", 1): 6_000,
    }
    assert max_partition_rows(cells_df) <= 4 * ROWS_PER_TASK


def test_verdicts_count_differences_without_sorting_them(cells, capsys):
    sides_df = cells.selectExpr(
        "run_id", "side", "false AS unreadable", "run_id AS rejected"
    )
    shapes_df = cells.selectExpr(
        "run_id", "side", "2000L AS n_rows", "5L AS n_columns"
    ).distinct()
    verdicts_df = reconcile.verdicts(sides_df, shapes_df, cells, ["run_id"])
    verdicts_df.explain("formatted")
    sorted_columns = re.findall(
        r"^\(\d+\) Sort\b.*\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert not any("differs#" in columns for columns in sorted_columns)
    assert_same_rows(
        verdicts_df,
        [
            (0, 2_000, 2_000, 5, 5, 20_000, 0, "different", False),
            (1, 2_000, 2_000, 5, 5, 20_000, 20_000, "rejected_rows", False),
        ],
    )


def test_zoning_differences_bounds_partition_size(cells):
    od_df = cells.selectExpr(
        "*",
        "bigint(hour(bucket_utc) * 120 + minute(bucket_utc) * 2 + trips) AS objectid",
    )
    diff_df = reconcile.zoning_differences(od_df, ["run_id"])
    assert Counter(
        to_sorted_tuples(diff_df.select("expected_rows", "actual_rows"))
    ) == {(1, 0): 20_000, (0, 1): 20_000}
    assert max_partition_rows(diff_df) < 2 * ROWS_PER_TASK
