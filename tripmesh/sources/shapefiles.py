"""Read and write shapefiles. A shapefile table has one row per shapefile, with its component files as binary columns."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmesh.functions import rings
from tripmesh.functions.numbers import decimal_number, whole_number
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.kernels import shapefile
from tripmesh.operators.ordering import with_running_total
from tripmesh.schemas import RINGS_TYPE, WEB_MERCATOR, WGS84, require_wgs84
from tripmesh.session import get_parallelism
from tripmesh.sources.delivery import (
    SHAPEFILE_EXTENSIONS,
    Delivery,
    case_insensitive_glob,
    normalized_path_sql,
    write_delivery,
)
from tripmesh.sources.filesystem import write_files

# Field names are truncated to ten characters on export. This maps them back to the full coordinate column names.
TRUNCATED_COLUMN_NAMES = {
    "start_node": "start_node_lat",
    "start_no00": "start_node_lng",
    "end_node_l": "end_node_lat",
    "end_node00": "end_node_lng",
}

# Contents of the .prj file for EPSG:4326.
WGS84_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433],AUTHORITY["EPSG",4326]]'
)

# Supported coordinate reference systems, keyed by the first name in the .prj file.
_SRID_BY_CRS_NAME = {
    "GCS_WGS_1984": WGS84,
    "WGS 84": WGS84,
    "WGS_1984_Web_Mercator_Auxiliary_Sphere": WEB_MERCATOR,
}

_SHAPE_TYPE_NAMES = {
    shapefile.NULL_SHAPE: "none",
    shapefile.POINT: "point",
    shapefile.POLYLINE: "polyline",
    shapefile.POLYGON: "polygon",
}
_MIN_FILE_BYTES = 256 << 10
_RECORD_FIELDS = f"record_no bigint, shape_type int, rings {RINGS_TYPE}, attributes map<string,binary>, reason string"


def read_delivery(delivery: Delivery) -> DataFrame:
    """Read a delivery into a shapefile table, grouping component files whose paths differ only in extension.

    `srid` is derived from the .prj file: null if the file is missing, and 0 if the CRS is not recognised.
    """
    contents_df = delivery.spark.read.load(
        delivery.patterns(),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{case_insensitive_glob(SHAPEFILE_EXTENSIONS)}",
    )
    # The file listing supplies the names, as well as the empty component files that the scan skips.
    listing_df = delivery.files().selectExpr(
        "path", "struct(left(file_name, length(file_name) - 4), flow) AS name"
    )
    combined_df = listing_df.unionByName(
        contents_df.selectExpr(f"{normalized_path_sql()} AS path", "content"),
        allowMissingColumns=True,
    )
    components_df = extend(
        combined_df, member="lower(substring_index(path, '.', -1))"
    ).where(f"member IN {SHAPEFILE_EXTENSIONS}")
    files_df = summarize(
        components_df,
        ["left(path, length(path) - 4) AS stem"],
        names="collect_set(name)",
        **{
            ext: f"max(coalesce(content, X'')) FILTER (WHERE member = '{ext}')"
            for ext in SHAPEFILE_EXTENSIONS
        },
    ).selectExpr("inline(names) AS (file_name, flow)", *SHAPEFILE_EXTENSIONS)
    crs_name = """regexp_extract(string(prj), '"([^"]*)"', 1)"""
    srid = f"IF(prj IS NULL, NULL, int(coalesce({literal(_SRID_BY_CRS_NAME)}[{crs_name}], 0)))"
    return extend(files_df, srid=srid, cpg="string(cpg)").drop("prj")


def unpack_files(files_df: DataFrame, output_dir: str, subfolder: str = "flow") -> int:
    """Write a shapefile table out as a delivery directory. A shapefile with no components is kept as an empty .shx."""
    content_exprs = {
        f".{ext}": ext for ext in SHAPEFILE_EXTENSIONS if ext in files_df.columns
    }
    return write_delivery(
        files_df, subfolder, content_exprs | {".shx": "coalesce(shx, X'')"}, output_dir
    )


def read_records(files_df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return one row per non-deleted record with its `rings` and trimmed `attributes`, or a `reason` per corrupt file.

    One task only splits a file into records, which are then repartitioned so that large files are processed in parallel.

    If the table has a `cpg` column, text is decoded as UTF-8 where declared and as ISO-8859-1 otherwise; undecodable
    values become null. Without the column, text is decoded as UTF-8 whenever it is valid UTF-8.
    """
    encoding_columns = ["cpg"] if "cpg" in files_df.columns else []
    passthrough_schema = files_df.select(
        "file_name", *passthrough_columns, *encoding_columns
    ).schema
    output_ddl = f"{passthrough_schema.toDDL()}, {_RECORD_FIELDS}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _split_file_into_records(
                    batch.slice(i, 1).to_pylist()[0], arrow_schema
                )

    records_df = files_df.select(*passthrough_schema.names, "shp", "dbf").mapInArrow(
        split_files, output_ddl
    )
    is_utf8 = "cpg = 'UTF-8'" if encoding_columns else "is_valid_utf8(string(raw))"
    decoded_text = (
        f"IF({is_utf8}, try_validate_utf8(string(raw)), decode(raw, 'ISO-8859-1'))"
    )
    return extend(
        records_df.repartition(
            get_parallelism(files_df.sparkSession), "file_name", "record_no"
        ),
        attributes=rf"transform_values(attributes, (name, raw) -> nullif(btrim({decoded_text}, ' \u0000'), ''))",
    )


def read_legs(files_df: DataFrame) -> DataFrame:
    """Read leg records with their full column names and a summary of each shape. Corrupt files get a `reason`."""
    records = extend(read_records(files_df, ["flow"]), points="flatten(rings)")
    return records.selectExpr(
        "file_name",
        "record_no",
        "flow",
        f"{whole_number(_attribute_sql('leg_id'))} AS leg_id",
        f"{_attribute_sql('start_time')} AS start_time",
        *(
            f"{decimal_number(_attribute_sql(truncated))} AS {name}"
            for truncated, name in TRUNCATED_COLUMN_NAMES.items()
        ),
        f"{literal(_SHAPE_TYPE_NAMES)}[shape_type] AS shape_type",
        "bigint(size(points)) AS n_points",
        "try_element_at(points, -1).x AS last_x",
        "try_element_at(points, -1).y AS last_y",
        "reason",
    )


def read_zones(files_df: DataFrame) -> DataFrame:
    """Read polygon records with `srid`, `centroidid`, `attributes` and raw `rings`. Corrupt files get a `reason`."""
    return read_records(files_df, ["srid"]).selectExpr(
        "file_name",
        "record_no",
        f"coalesce(srid, {WGS84}) AS srid",
        f"{whole_number(_attribute_sql('CentroidID'))} AS centroidid",
        "attributes",
        "IF(size(rings) > 0, rings, NULL) AS rings",
        "reason",
    )


def write_zones(
    zones_df: DataFrame,
    attributes: dict[str, str],
    output_dir: str,
    file_bytes: int = 64 << 20,
) -> None:
    """Write zone records to `<output_dir>/<layer>/<layer>_00000.shp`, ... in files of up to about `file_bytes` each.

    Args:
        attributes: Maps each shapefile field name to the integer column stored in it.
    """
    require_wgs84(zones_df)
    records = zones_df.selectExpr(
        "layer",
        "feature_id",
        f"struct({', '.join(f'{column} AS {field}' for field, column in attributes.items())}) AS attributes",
        f"transform({rings.oriented_rings('geometry')}, ring -> reverse(ring)) AS rings",
        "52 + 4 * size(flatten(geometry)) + 16L * size(flatten(flatten(geometry))) AS bytes",
    )
    # Use smaller files for medium-sized layers so that every core has a file to encode.
    num_tasks = get_parallelism(zones_df.sparkSession)
    target_bytes = f"least({file_bytes}, greatest(group_total div {num_tasks} + 1, {_MIN_FILE_BYTES}))"
    assigned_df = extend(
        with_running_total(records, ["layer"], ["feature_id"], "bytes", "end_offset"),
        file_no=f"int((end_offset - bytes) div {target_bytes})",
    )
    files_df = (
        assigned_df.repartitionById(num_tasks, "file_no")
        .groupBy("layer", "file_no")
        .applyInArrow(
            _encode_file,
            "layer string, file_name string, shp binary, shx binary, dbf binary",
        )
    )
    content_exprs = {
        "shp": "shp",
        "shx": "shx",
        "dbf": "dbf",
        "prj": f"binary({literal(WGS84_PRJ)})",
    }
    stack_args = ", ".join(
        f"file_name || '.{ext}', {expr}" for ext, expr in content_exprs.items()
    )
    write_files(
        files_df.selectExpr(
            "layer AS subfolder", f"stack(4, {stack_args}) AS (file_name, content)"
        ),
        output_dir,
    )


def _attribute_sql(name: str) -> str:
    return f"attributes['{name}']"


def _encode_file(records: pa.Table) -> pa.Table:
    records = records.sort_by("feature_id")
    shapes, attributes = (
        records[name].combine_chunks() for name in ("rings", "attributes")
    )
    components = shapefile.encode(
        shapes, pa.Table.from_struct_array(attributes).to_pydict()
    )
    layer, file_no = (records[name][0].as_py() for name in ("layer", "file_no"))
    return pa.Table.from_pylist(
        [{"layer": layer, "file_name": f"{layer}_{file_no:05d}", **components}]
    )


def _split_file_into_records(
    file_row: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    try:
        for columns in shapefile.decode(file_row["shp"], file_row["dbf"]):
            for field in schema:
                if field.name not in columns:
                    value = pa.scalar(file_row.get(field.name), field.type)
                    columns[field.name] = pa.repeat(value, len(columns["record_no"]))
            yield pa.record_batch(columns, schema=schema)
    except shapefile.DamagedFile as error:
        yield pa.RecordBatch.from_pylist([{**file_row, "reason": str(error)}], schema)
