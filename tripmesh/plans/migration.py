"""Migration of stored OD tables and their matrices to a new zoning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.sql import extend, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.plans.od_job import OdJob
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.od_csv import read_od_tables_by_flow


def change_zoning(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    zones: str | Delivery,
    output_dir: str,
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
) -> DataFrame:
    """Reassign the legs in stored OD tables to new zones, write the OD job outputs, and return the zone moves.

    The original legs are not needed, and the old tables are not modified. An interrupted run resumes like any OD job.
    See `compute_zone_moves` for the result.

    Args:
        table_paths: Path to the OD table written by an OD job, keyed by flow.
        zones: Path to a zone table, or a delivery with the shapefiles of both layers.
    """
    job = OdJob(spark, output_dir, tuple(table_paths), bucketing)
    job.run_on_od_tables(table_paths, zones)
    return compute_zone_moves(
        read_od_tables_by_flow(spark, table_paths), job.written_tables()
    )


def compute_zone_moves(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Count trip ends per (old zone, new zone) pair, given the OD rows of the same legs under two zonings.

    A leg endpoint with m old and n new zone ids produces m * n moves whose weights sum to 1. An endpoint with no
    zone in one of the zonings gets a null id for that zoning.
    """
    rows = extend(old_rows, zoning="'old'").unionByName(
        extend(new_rows, zoning="'new'")
    )
    zone_id_aggs = {
        f"{zoning}_{end}": f"collect_set(centroidid_{end}) FILTER (WHERE zoning = '{zoning}')"
        for zoning in ("old", "new")
        for end in "od"
    }
    legs = summarize(
        rows.repartition("flow", "objectid"), ["flow", "objectid"], **zone_id_aggs
    )
    endpoints = legs.selectExpr(
        "flow",
        "stack(2, 'start', old_o, new_o, 'end', old_d, new_d) AS (endpoint, olds, news)",
    )
    moves = extend(
        extend(endpoints, old_centroidid="explode_outer(olds)"),
        new_centroidid="explode_outer(news)",
    )
    return summarize(
        moves,
        ["flow", "endpoint", "old_centroidid", "new_centroidid"],
        moves="count(*)",
        trip_ends="sum(1 / greatest(size(olds), 1) / greatest(size(news), 1))",
    )
