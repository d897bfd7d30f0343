"""Read and write origin-destination (OD) tables as nine-column CSV."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.numbers import (
    decimal_number,
    is_blank,
    nan_as_null,
    whole_number,
)
from tripmesh.functions.sql import evaluate_once, extend
from tripmesh.schemas import (
    COORDINATE_COLUMNS,
    LEG_COLUMNS,
    OD_COLUMNS,
    OD_TABLE_SCHEMA,
    ZONE_PAIR,
    require_columns,
)
from tripmesh.sources.filesystem import HadoopDirectory, escape_glob

CSV_COLUMNS = ("OBJECTID", *LEG_COLUMNS, "CentroidID_O", "CentroidID_D")

_NONCHARACTER = chr(0xFFFE)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# These formats cover nearly all numbers. A matching field is either parseable or empty, and cannot overflow.
_PLAIN_INTEGER_PATTERN = "[0-9]{0,18}+"
_PLAIN_DECIMAL_PATTERN = r"(?:-?+[0-9]++\.?+[0-9]*+)?+"


def write_od_csv(od_df: DataFrame, output_dir: str) -> None:
    """Write OD rows as UTF-8 part files, each with a header, preserving row order."""
    od_df.select(*OD_COLUMNS).toDF(*CSV_COLUMNS).write.csv(output_dir, **_CSV_OPTIONS)


def read_od_csv_strict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_od_csv` losslessly, failing on malformed input."""
    # Use a null marker that never occurs, so that a quoted empty start time stays distinct from a missing one.
    return spark.read.csv(
        input_dir,
        OD_TABLE_SCHEMA,
        mode="FAILFAST",
        multiLine=True,
        nullValue=_NONCHARACTER,
        **_CSV_OPTIONS,
    )


def read_od_tables_by_flow(
    spark: SparkSession, paths_by_flow: Mapping[str, str]
) -> DataFrame:
    """Read each flow's OD table and union them into one DataFrame with a `flow` column."""
    flow_dfs = (
        read_od_csv_strict(spark, path).selectExpr(f"'{flow}' AS flow", "*")
        for flow, path in paths_by_flow.items()
    )
    return reduce(DataFrame.union, flow_dfs)


def read_od_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an OD table produced by any tool, resolving columns by name.

    Unparseable numbers become null. Rows with such a number or with the wrong field count get a `reason`. A single
    file is read in splits, so multiline quoted fields are supported only in part files.
    """
    options = {
        "multiLine": bool(HadoopDirectory(spark, path).names("part-")),
        "columnNameOfCorruptRecord": "_broken",
        **_CSV_OPTIONS,
    }
    header_schema = spark.read.csv(escape_glob(path), **options).schema
    require_columns(header_schema.names, OD_COLUMNS, path)
    id_columns = ("objectid", "leg_id", *ZONE_PAIR)
    # Fast path: one regex validates a typical row. Only rows that fail it are checked field by field.
    numeric_fields = ", ".join(
        f"coalesce({name}, '')" for name in (*id_columns, *COORDINATE_COLUMNS)
    )
    plain_row_pattern = ",".join(
        [_PLAIN_INTEGER_PATTERN] * len(id_columns)
        + [_PLAIN_DECIMAL_PATTERN] * len(COORDINATE_COLUMNS)
    )
    cast_exprs = {
        name: f"IF(_plain, try_cast({name} AS bigint), {whole_number(name)})"
        for name in id_columns
    }
    cast_exprs |= {
        name: f"IF(_plain, try_cast({name} AS double), {decimal_number(name)})"
        for name in COORDINATE_COLUMNS
    }
    error_clauses = (
        f"WHEN {expr} IS NULL AND trim({name}) NOT IN ('', 'NaN') THEN 'bad_{name}'"
        for name, expr in cast_exprs.items()
    )
    raw_df = spark.read.csv(
        escape_glob(path), header_schema.add("_broken", "string"), **options
    )
    return extend(
        raw_df,
        _plain=evaluate_once(
            rf"concat_ws(',', {numeric_fields}) RLIKE r'^{plain_row_pattern}\z'"
        ),
    ).selectExpr(
        *(f"{cast_exprs.get(name, name)} AS {name}" for name in OD_COLUMNS),
        f"CASE WHEN _broken IS NOT NULL THEN 'field_count' WHEN _plain THEN NULL {' '.join(error_clauses)} END AS reason",
    )


def coerce_zone_ids(od_df: DataFrame) -> DataFrame:
    """Cast both zone ids from strings to integers, and replace NaN coordinates with null.

    An id that is neither blank nor a whole number becomes null. Its row gets a `reason` and retains the
    original ids in `centroidid_o_text` and `centroidid_d_text`.
    """
    require_columns(od_df.columns, OD_COLUMNS, "the OD table")
    bad_zone_id = " OR ".join(
        f"({whole_number(name)} IS NULL AND NOT {is_blank(name)})" for name in ZONE_PAIR
    )
    return extend(
        extend(od_df, reason=f"IF({bad_zone_id}, 'bad_zone_id', NULL)"),
        **{f"{name}_text": f"IF(reason IS NULL, NULL, {name})" for name in ZONE_PAIR},
        **{name: whole_number(name) for name in ZONE_PAIR},
        **{name: nan_as_null(name) for name in COORDINATE_COLUMNS},
    )
