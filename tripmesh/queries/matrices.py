"""Queries that build OD tables and matrices."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.numbers import whole_number
from tripmesh.operators import matrix, od, overlay
from tripmesh.plans import ingest
from tripmesh.queries.inputs import Study
from tripmesh.schemas import FLOWS
from tripmesh.session import materialize, run_concurrently, work_folder
from tripmesh.sources.matrix_csv import write_matrix_lines
from tripmesh.sources.outputs import VersionedOutput, publish_table

# Zero-based row labels to look up by default.
DEFAULT_LABELS = (28, 56705, 56706, 56707, 56708, 56709, 56710)


def od_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each flow's legs and assign their origin and destination zones."""
    study = Study(spark, data_dir)
    numbered_legs, index = run_concurrently(
        spark, partial(od.number_legs, study["legs"]), study.index
    )
    return od.build_ordered_od_rows(numbered_legs, index)


def od_table_zone_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OD rows on the revised zoning, enriched with origin and destination name, district and households."""
    study = Study(spark, data_dir)
    layers = ingest.import_zone_layers(
        study.layer_delivery(), work_folder(spark, "zone_layers")
    )
    zone_attributes = layers.zones.join(layers.records, "feature_id").selectExpr(
        "feature_id",
        "feature_id AS feature",
        "centroidid",
        "attributes.ZoneName AS zone_name",
        "attributes.District AS district",
        f"{whole_number('attributes.Households')} AS households",
    )
    located_legs = od.locate_legs(
        od.number_legs(study["legs"]), od.index_flow_zones(layers.zones)
    )
    attribute_cols = (
        f"{name}_{suffix}" for suffix in "od" for name in zone_attributes.columns[1:]
    )
    return od.with_zone_attributes(located_legs, zone_attributes).select(
        "flow", "objectid", "leg_id", *attribute_cols
    )


def leg_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's start time, 15-minute bucket and Pacific time label."""
    return od.time_buckets(Study(spark, data_dir).spread("legs"))


def od_matrix_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per flow, zone pair and 15-minute interval, as one sparse table."""
    return matrix.with_interval_labels(
        matrix.count_trips(Study(spark, data_dir).trips())
    )


def od_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flow's matrix with one column per 15-minute interval, and return the numbered CSV lines."""
    lines = matrix.to_wide_csv_lines(
        materialize(matrix.count_trips(Study(spark, data_dir).trips()))
    )
    with VersionedOutput(
        spark, work_folder(spark, "wide_matrices")
    ).publish() as folder:
        write_matrix_lines(lines, folder)
    return lines


def od_matrix_dated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flow's matrix as a table with one typed column per dated 15-minute interval; describe those columns."""
    cells = materialize(matrix.count_trips(Study(spark, data_dir).trips()))
    output_dir = work_folder(spark, "dated_tables")

    def write_and_describe(flow: str) -> DataFrame:
        published = publish_table(
            matrix.pivot_dated_intervals(cells, flow), f"{output_dir}/{flow}"
        )
        return matrix.describe_interval_columns(published).selectExpr(
            f"'{flow}' AS flow", "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(write_and_describe, flow) for flow in FLOWS)),
    )


def od_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily matrices into one table with 96 interval columns, so the schema is stable as days are added."""
    return matrix.pivot_days(Study(spark, data_dir).trips())


def od_matrix_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix without double counting by splitting each leg's weight across the zones it matches."""
    study = Study(spark, data_dir)
    return matrix.count_weighted_trips(
        od.locate_legs(study.spread("legs"), study.index())
    )


def od_matrix_analysis_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one regional matrix of all flows on the finer-grained travel analysis zones."""
    return matrix.with_interval_labels(
        matrix.count_trips(Study(spark, data_dir).analysis_trips(), by=())
    )


def od_matrix_rezoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate demand from analysis zones to internal zones, weighted by overlap area."""
    study = Study(spark, data_dir)
    trips, weights = run_concurrently(
        spark,
        lambda: materialize(matrix.pair_totals(study.analysis_trips())),
        lambda: materialize(overlay.area_weights(study["zones"])),
    )
    return matrix.rezone(trips, weights)


def multi_zone_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that match more than once because zones overlap."""
    study = Study(spark, data_dir)
    return od.find_multi_zone_legs(study["legs"], study.index())


def od_row_lookup(
    spark: SparkSession, data_dir: str, labels: Sequence[int] = DEFAULT_LABELS
) -> DataFrame:
    """Return all OD rows with the given row labels, to debug a reported mismatch."""
    study = Study(spark, data_dir)
    return od.lookup_rows(study["legs"], study.index(), labels)
