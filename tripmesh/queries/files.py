"""Queries that load, validate and reconcile delivered files and archived runs."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import reconcile, zone_shapes
from tripmesh.operators.zone_geometry import measure_records
from tripmesh.plans import comparison, ingest
from tripmesh.queries.inputs import Study
from tripmesh.session import work_folder
from tripmesh.sources import leg_csv
from tripmesh.sources.tables import Dataset


def read_leg_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into a typed table, quarantining malformed lines."""
    parsed = leg_csv.parse_files(Dataset(spark, data_dir)["leg_csv_files"])
    return ingest.load_leg_csv(parsed, work_folder(spark, "csv_legs"))


def leg_csv_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and status of each delivered CSV file."""
    return leg_csv.summarize_files(Dataset(spark, data_dir)["leg_csv_files"])


def read_leg_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legs stored as shapefiles, restoring their truncated column names."""
    files = Dataset(spark, data_dir).spread("leg_shapefiles")
    return ingest.load_leg_shapefiles(files, work_folder(spark, "shapefile_legs"))


def read_zone_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load polygon shapefiles into a zone table, and return one row per ring vertex."""
    files = Dataset(spark, data_dir).spread("zone_shapefiles")
    return zone_shapes.explode_ring_points(
        ingest.load_zone_shapefiles(files, work_folder(spark, "zone_records"))
    )


def reproject_zone_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject polygon shapefiles to the coordinate system of the legs, rejecting files that cannot be converted."""
    files = Dataset(spark, data_dir).spread("zone_shapefiles")
    return ingest.reproject_zone_shapefiles(
        files, work_folder(spark, "reprojected_zones")
    )


def import_zone_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the internal and external shapefiles as a zone table, and return geometry metrics per written record."""
    layers = ingest.import_zone_layers(
        Study(spark, data_dir).layer_delivery(), work_folder(spark, "zone_layers")
    )
    zone_records = layers.zones.join(layers.records, "feature_id")
    return measure_records(
        zone_records.select(
            "feature_id",
            "layer",
            *zone_shapes.RECORD_KEY,
            "centroidid",
            "objectid",
            "geometry"
        )
    )


def validate_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rings and ids of every delivered polygon, and quarantine invalid records."""
    files = Dataset(spark, data_dir).spread("zone_shapefiles")
    validated = ingest.screen_zone_shapes(files, work_folder(spark, "screened_zones"))
    return validated.select(*zone_shapes.RECORD_KEY, "centroidid", "status")


def lot_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leg starts and ends per lot in a very large polygon layer."""
    dataset = Dataset(spark, data_dir)
    return ingest.count_lot_trip_ends(
        dataset.spread("zone_shapefiles"), dataset["legs"], work_folder(spark, "lots")
    )


def read_od_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived OD tables, casting zone ids to numbers regardless of their original format."""
    return ingest.load_od_tables(
        Dataset(spark, data_dir)["od_archive"], work_folder(spark, "archived_tables")
    )


def read_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot archived wide matrices into a single long-format table of typed cells."""
    return ingest.load_matrices(
        Dataset(spark, data_dir)["matrix_archive"],
        work_folder(spark, "archived_matrices"),
    )


def reconcile_od_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all differences between the actual and expected OD tables of each archived run."""
    archive = Dataset(spark, data_dir)["od_archive"]
    return comparison.compare_archived_tables(
        archive, work_folder(spark, "table_comparison")
    ).differences


def reconcile_od_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells that differ between the actual and expected matrices of each archived run."""
    archive = Dataset(spark, data_dir)["matrix_archive"]
    return comparison.compare_archived_matrices(
        archive, work_folder(spark, "matrix_comparison")
    ).differences


def archived_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived run's expected and actual dimensions and its verdict. An incomplete comparison fails."""
    dataset = Dataset(spark, data_dir)
    return comparison.compare_archives(
        dataset["od_archive"],
        dataset["matrix_archive"],
        work_folder(spark, "comparisons"),
    )


def matrix_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit metrics between the actual and expected matrices of each archived run."""
    return reconcile.matrix_fit_metrics(
        comparison.load_archived_cells(Dataset(spark, data_dir)["matrix_archive"]),
        ["run_id"],
    )
