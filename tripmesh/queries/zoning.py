"""Queries that derive new zonings from leg data."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import density
from tripmesh.plans import zoning_job
from tripmesh.queries.inputs import Study
from tripmesh.session import run_concurrently, work_folder
from tripmesh.sources.outputs import publish_table
from tripmesh.voronoi import cells, clipping, nearest, sites


def voronoi_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start points of legs within the city, with their leg counts."""
    return Study(spark, data_dir).sites()


def voronoi_site_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sites' centre, padded map bounds and default radius for closing unbounded cells."""
    return sites.compute_site_extent(Study(spark, data_dir).sites())


def voronoi_ridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridges of the Voronoi diagram with their endpoints."""
    return cells.extract_ridges(Study(spark, data_dir).diagram())


def voronoi_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's Voronoi neighbours and whether its cell is bounded."""
    return cells.find_neighbors(Study(spark, data_dir).diagram())


def voronoi_finite_cells(
    spark: SparkSession, data_dir: str, radius: float | None = None
) -> DataFrame:
    """Return each cell's vertices in counter-clockwise order, closing unbounded cells with distant vertices."""
    return cells.explode_cell_vertices(
        cells.close_cells(Study(spark, data_dir).diagram(), radius)
    )


def voronoi_cell_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the closed, unclipped cells as polygons and return their geometry metrics."""
    polygons = cells.build_cell_polygons(
        cells.close_cells(Study(spark, data_dir).diagram())
    )
    return publish_table(polygons, work_folder(spark, "cell_polygons")).drop("geometry")


def voronoi_zoning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells, clipped to the city limits, as a zone layer; return their areas and centroids."""
    study = Study(spark, data_dir)
    return zoning_job.run_zoning(
        spark,
        study.path("legs"),
        study.path("boundaries"),
        work_folder(spark, "zoning"),
    )


def voronoi_zoning_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zoning job on raw files, reading start points from leg CSVs and city limits from a shapefile."""
    study = Study(spark, data_dir)
    deliveries = run_concurrently(
        spark,
        lambda: study.csv_delivery(["int_int"]),
        lambda: study.layer_delivery(["boundary"]),
    )
    return zoning_job.run_zoning_on_files(*deliveries, work_folder(spark, "zoning"))


def voronoi_cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exterior rings of the cells after clipping to the city limits."""
    return clipping.extract_cell_outlines(Study(spark, data_dir).cells())


def voronoi_shapefile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clipped cells as shapefiles for desktop GIS tools, then read them back and summarize the records."""
    return zoning_job.export_shapefiles(
        Study(spark, data_dir).cells(), work_folder(spark, "zone_export")
    )


def voronoi_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips within the city per 15-minute interval, using the Voronoi cells as zones."""
    return nearest.build_site_matrix(Study(spark, data_dir)["legs"])


def merge_cells_into_zones(
    spark: SparkSession, data_dir: str, zones: int = 16
) -> DataFrame:
    """Merge the clipped cells into contiguous, compact zones of similar demand and write them as a layer.

    Returns one row per zone with its cell count, leg count, area, polygon count, perimeter and compactness.
    """
    return zoning_job.publish_merged_zones(
        Study(spark, data_dir).cells(), work_folder(spark, "merged_zones"), zones
    )


def centroidal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 64 demand-weighted zone centres using ten iterations of Lloyd's algorithm."""
    return nearest.compute_centroidal_zones(Study(spark, data_dir).sites())


def demand_balanced_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an adaptive grid of square zones, with smaller zones where demand is dense."""
    return density.build_balanced_grid(Study(spark, data_dir)["legs"])
