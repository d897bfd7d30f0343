"""Zoning jobs: build Voronoi cells from start points, clip them to the city limits and publish them as zone layers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmesh import schemas
from tripmesh.functions import rings
from tripmesh.functions.numbers import whole_number
from tripmesh.functions.sql import extend
from tripmesh.operators import od
from tripmesh.operators.zone_geometry import get_city_limits
from tripmesh.plans import ingest
from tripmesh.session import materialize, run_concurrently
from tripmesh.sources import leg_csv, shapefiles
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.outputs import VersionedOutput, publish_table
from tripmesh.sources.tables import read_validated_table
from tripmesh.voronoi.clipping import clip_cells, measure_cells
from tripmesh.voronoi.diagram import build_diagram
from tripmesh.voronoi.merging import merge_cells
from tripmesh.voronoi.sites import find_sites, find_legs_without_site

log = logging.getLogger(__name__)


def build_city_cells(legs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Build the Voronoi cells of all sites, clipped to the city limits."""
    return clip_cells(build_diagram(find_sites(legs)), get_city_limits(boundaries))


def run_zoning(
    spark: SparkSession, legs_path: str, boundaries_path: str, output_dir: str
) -> DataFrame:
    """Publish the clipped cells as `zones`, along with `legs_without_site`, and return each cell's area and centroid."""
    legs = read_validated_table(spark, legs_path, schemas.LEGS_SCHEMA)
    return _publish_cells(
        legs,
        read_validated_table(spark, boundaries_path, schemas.BOUNDARIES_SCHEMA),
        output_dir,
    )


def run_zoning_on_files(
    leg_files: Delivery, boundary_files: Delivery, output_dir: str
) -> DataFrame:
    """Like `run_zoning`, but on leg CSV files and boundary shapefiles. The result includes each site's `x` and `y`.

    Legs are numbered by file name and line number. The city limits are the first valid record with a geometry, ordered
    by file name and position. That record is written to `boundary_used`, which is empty if there is none.
    """
    raw_legs, boundary_layers = run_concurrently(
        leg_files.spark,
        lambda: ingest.load_leg_csv(leg_csv.parse_delivery(leg_files), output_dir),
        lambda: ingest.import_zone_layers(boundary_files, f"{output_dir}/boundaries"),
    )
    numbered = od.number_legs(extend(raw_legs, arrival_no="struct(file_name, line_no)"))
    legs = materialize(extend(numbered, arrival_no="objectid").drop("objectid"))
    boundaries = boundary_layers.zones.filter("geometry IS NOT NULL").withColumnRenamed(
        "feature_id", "boundary_id"
    )
    selected_boundary = boundary_layers.records.join(
        get_city_limits(boundaries), "feature_id", "left_semi"
    )
    if publish_table(selected_boundary, f"{output_dir}/boundary_used").isEmpty():
        log.warning("no boundary record can be used, so there are no zones")
    cells = _publish_cells(legs, boundaries, output_dir)
    return find_sites(legs).join(cells.drop("legs"), "site_id")


def export_shapefiles(cells: DataFrame, output_dir: str) -> DataFrame:
    """Publish clipped cells as `shapefiles`, then read them back and return a summary of each record."""
    layer = materialize(extend(cells, layer="'voronoi_zones'", feature_id="site_id"))
    with VersionedOutput(
        cells.sparkSession, f"{output_dir}/shapefiles"
    ).publish() as folder:
        shapefiles.write_zones(layer, {"CentroidID": "site_id", "legs": "legs"}, folder)
    records = shapefiles.read_zones(
        shapefiles.read_delivery(Delivery.in_folder(cells.sparkSession, folder))
    )
    return extend(
        records, areas=f"transform(rings, ring -> -{rings.signed_area('ring')})"
    ).selectExpr(
        "centroidid",
        f"{whole_number('attributes.legs')} AS legs",
        "size(filter(areas, area -> area > 0)) AS n_shells",
        "size(filter(areas, area -> area < 0)) AS n_holes",
        f"{rings.array_sum('areas')} AS area",
        "file_name",
    )


def publish_merged_zones(
    cells: DataFrame, output_dir: str, num_zones: int = 16
) -> DataFrame:
    """Publish merged cells as `zones`, along with their `members`, and return each zone's demand, size and shape."""
    merged = merge_cells(cells, num_zones)
    zones, _ = run_concurrently(
        cells.sparkSession,
        lambda: materialize(merged.zones),
        lambda: publish_table(merged.members, f"{output_dir}/members"),
    )
    _publish_layer(zones, "centroidid", output_dir)
    return zones.drop("geometry")


def _publish_cells(
    legs: DataFrame, boundaries: DataFrame, output_dir: str
) -> DataFrame:
    cells, _ = run_concurrently(
        legs.sparkSession,
        lambda: materialize(build_city_cells(legs, boundaries)),
        lambda: publish_table(
            find_legs_without_site(legs), f"{output_dir}/legs_without_site"
        ),
    )
    _publish_layer(cells, "site_id", output_dir)
    return measure_cells(cells)


def _publish_layer(shapes: DataFrame, id_col: str, output_dir: str) -> None:
    """Write shapes as an internal zone layer, which the OD job can use in place of the delivered one."""
    layer = shapes.selectExpr(
        f"{id_col} AS feature_id",
        "'internal' AS layer",
        f"{id_col} AS centroidid",
        "bigint(NULL) AS objectid",
        "geometry",
    )
    publish_table(schemas.with_srid(layer), f"{output_dir}/zones")
