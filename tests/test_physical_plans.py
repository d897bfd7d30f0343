"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark import SparkContext

from tests.builders import make_leg, make_legs_df
from tripmesh import session
from tripmesh.operators import explore, matrix, od, quality
from tripmesh.operators.lookup import salted_join
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.sources.tables import Dataset
from tripmesh.voronoi.sites import find_sites


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def legs(spark, data_dir):
    return Dataset(spark, data_dir)["legs"]


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_matrix_uses_one_scan_one_shuffle_and_no_python_udfs(legs, town_index, plan_of):
    plan = plan_of(matrix.count_trips(od.trips(od.assign_zones(legs, town_index))))
    assert [
        count_plan_nodes(plan, node_name)
        for node_name in ("Scan parquet", "BroadcastHashJoin", "Exchange")
    ] == [1, 2, 1]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
    assert "leg_id" not in plan and plan.count("regexp_extract") == 1


def test_oversized_index_is_not_broadcast(legs, town, plan_of):
    random_points_df = legs.selectExpr("rand(1) * 50 AS x", "rand(2) * 50 AS y")
    plan = plan_of(
        ZoneIndex.build(town, max_broadcast_bytes=10_000).locate(
            random_points_df, "x", "y", "'internal'", "zones"
        )
    )
    assert count_plan_nodes(plan, "SortMergeJoin") == 1 and "Broadcast" not in plan


def test_shuffle_zone_join_spreads_hot_key_across_partitions(spark, town, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = make_legs_df(
        spark, [make_leg(arrival_no, (3, 3), (5, 1)) for arrival_no in range(8_000)]
    )
    od_df = od.assign_zones(
        skewed_df, ZoneIndex.build(town, max_broadcast_bytes=10_000)
    )
    rows = od_df.selectExpr(
        "centroidid_o", "centroidid_d", "spark_partition_id()"
    ).collect()
    assert len(rows) == 8_000 and {row[:2] for row in rows} == {(1, 4)}
    assert max(map(rows.count, set(rows))) < len(rows) / 3


def test_row_numbering_shuffles_full_rows_once_and_avoids_single_partition(
    legs, town_index, plan_of
):
    plan = plan_of(od.od_table(legs, town_index))
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert sum("start_time" in columns for columns in exchange_inputs) == 1
    assert "SinglePartition" not in plan


def test_filters_and_limits_apply_before_any_shuffle(legs, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(flow,int_int\)", plan_of(find_sites(legs))
    )
    assert (
        count_plan_nodes(plan_of(explore.preview_legs(legs)), "WindowGroupLimit") == 2
    )


def test_viewport_filter_is_pushed_down_to_legs_scan(legs, town, plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*",
        plan_of(
            explore.features_in_viewport(legs, town, -122.0, 37.46, -121.85, 37.59)
        ),
    )
    assert "GreaterThanOrEqual(start_node_lng,-122.0)" in pushed_filters[0]
    assert "LessThanOrEqual(end_node_lat,37.59)" in pushed_filters[0]


def test_duplicate_check_spreads_hot_leg_id_across_partitions(spark, legs, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    duplicates_df = legs.selectExpr(
        "'int_int' AS flow", "7L AS leg_id", "* EXCEPT (flow, leg_id)"
    )
    checked_rows = (
        quality.with_faults(duplicates_df)
        .selectExpr("faults", "spark_partition_id() AS task")
        .collect()
    )
    assert sum("repeated_id" not in row.faults for row in checked_rows) == 1
    partition_ids = [row.task for row in checked_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 10).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert joined_df.rdd.glom().map(len).max() < 25_000


def test_work_folder_is_under_checkpoint_dir(spark):
    assert session.work_folder(spark, "run").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)
