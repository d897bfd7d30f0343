"""Column names, table schemas and the coordinate system shared by all jobs."""

from pyspark.sql import DataFrame

FLOWS = ("int_int", "int_ext", "ext_int")
LAYERS = ("internal", "external", "analysis", "boundary")

START_COLUMNS = ("start_node_lng", "start_node_lat")
END_COLUMNS = ("end_node_lng", "end_node_lat")
COORDINATE_COLUMNS = (
    "start_node_lat",
    "start_node_lng",
    "end_node_lat",
    "end_node_lng",
)
LEG_COLUMNS = ("leg_id", "start_time", *COORDINATE_COLUMNS)
ZONE_PAIR = ("centroidid_o", "centroidid_d")
OD_COLUMNS = ("objectid", *LEG_COLUMNS, *ZONE_PAIR)
MATRIX_CELL_KEY = (*ZONE_PAIR, "bucket_utc")

WGS84 = 4326
WEB_MERCATOR = 3857

POINT = "struct<x:double,y:double>"
RINGS_TYPE = f"array<array<{POINT}>>"
GEOMETRY = f"array<{RINGS_TYPE}>"

COORDINATE_FIELDS = ", ".join(f"{name} double" for name in COORDINATE_COLUMNS)
LEG_FIELDS = f"leg_id bigint, start_time string, {COORDINATE_FIELDS}"
ZONE_PAIR_FIELDS = "centroidid_o bigint, centroidid_d bigint"

LEGS_SCHEMA = f"arrival_no bigint, flow string, {LEG_FIELDS}"
OD_TABLE_SCHEMA = f"objectid bigint, {LEG_FIELDS}, {ZONE_PAIR_FIELDS}"
LEG_REVISIONS_SCHEMA = (
    "leg_id bigint, revision_id bigint, revised_at timestamp_ntz, withdrawn boolean, "
    f"flow string, start_time string, {COORDINATE_FIELDS}"
)
ZONES_SCHEMA = f"feature_id bigint, layer string, centroidid bigint, objectid bigint, geometry {GEOMETRY}"
BOUNDARIES_SCHEMA = f"boundary_id bigint, area_name string, geometry {GEOMETRY}"
LEG_CSV_FILES_SCHEMA = "file_name string, flow string, csv_text string"
LEG_SHAPEFILES_SCHEMA = (
    "file_name string, flow string, shp binary, shx binary, dbf binary"
)
ZONE_SHAPEFILES_SCHEMA = (
    "file_name string, srid int, shp binary, shx binary, dbf binary"
)
LAYER_SHAPEFILES_SCHEMA = "file_name string, layer string, shp binary, shx binary, dbf binary, prj string, cpg string"
OD_ARCHIVE_SCHEMA = f"run_id bigint, side string, objectid bigint, {LEG_FIELDS}, centroidid_o string, centroidid_d string"
MATRIX_ARCHIVE_SCHEMA = "file_name string, run_id bigint, side string, csv_text string"


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type or coordinate system."""


def require_columns(
    columns: list[str], required: tuple[str, ...], source_name: str
) -> None:
    """Raise `SchemaError` if a required column is missing. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")


def with_srid(features: DataFrame, srid: int = WGS84) -> DataFrame:
    """Set the EPSG code in the `geometry` column's metadata, which is preserved when writing Parquet."""
    return features.withMetadata("geometry", {"srid": srid})


def require_wgs84(features: DataFrame) -> None:
    """Raise `SchemaError` if the geometry is tagged with an SRID other than WGS84, which the legs use."""
    srid = features.schema["geometry"].metadata.get("srid", WGS84)
    if srid != WGS84:
        raise SchemaError(
            f"geometry is in EPSG:{srid}, but legs are in EPSG:{WGS84}; reproject it first"
        )
