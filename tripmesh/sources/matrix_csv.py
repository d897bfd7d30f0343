"""Read and write wide-format matrices as CSV with three header lines.

,,count,count
dt_15,,2022-11-06 01:30:00-07:00,2022-11-06 01:30:00-08:00
CentroidID_O,CentroidID_D,,
1,4,2,0
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tripmesh.functions.numbers import INTEGER_PATTERN
from tripmesh.functions.sql import evaluate_once, extend, collect_aggregates
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing, label_to_utc
from tripmesh.operators import matrix
from tripmesh.schemas import MATRIX_CELL_KEY, SchemaError
from tripmesh.session import materialize
from tripmesh.sources import text_lines
from tripmesh.sources.filesystem import HadoopDirectory, escape_glob

UNREADABLE_HEADER = "unreadable_header"

_HEADER_PATTERN = "^(,(,[A-Za-z_]++)++|dt_15,,.*|CentroidID_O,CentroidID_D,*)$"


def write_matrix_csv(
    cells_df: DataFrame, output_dir: str, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> None:
    """Write one flow's sparse cells as part files that form the wide matrix when concatenated in name order."""
    # Zero-fill after the sort so that only the sparse rows are shuffled.
    matrix.to_wide_rows(cells_df, bucketing).orderBy(*matrix.LINE_ORDER).selectExpr(
        matrix.LINE_TEXT
    ).write.text(output_dir)


def write_matrix_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the output of `matrix.to_wide_csv_lines` in the `write_matrix_csv` format, partitioned by `flow`."""
    lines_df.sortWithinPartitions("flow", "line_no").select(
        "flow", "line_text"
    ).write.partitionBy("flow").text(output_dir)


def read_matrix_csv(spark: SparkSession, path: str, zeros: bool = True) -> DataFrame:
    """Read the cells of one wide matrix of any size from a single file or from part files.

    Each line is accepted or rejected as a whole. A rejected line yields one row with its raw `line` and a `reason`.

    Raises:
        SchemaError: If there is not exactly one line of valid labels. Completely empty input is allowed only for part files.
    """
    lines_df = (
        spark.read.text(escape_glob(path))
        .selectExpr("value AS line")
        .filter("line != ''")
    )
    labels_df = lines_df.filter("startswith(line, 'dt_15,,')").selectExpr(
        "posexplode(split(substr(line, 8), ',')) AS (at, dt_15)"
    )
    buckets_df = materialize(
        extend(labels_df, bucket_utc=label_to_utc("dt_15", any_clock=True))
    )
    num_buckets, is_valid = collect_aggregates(
        buckets_df,
        width="count(*)",
        valid="count_if(at = 0) = 1 AND count(bucket_utc) = count(*)",
    )
    if not is_valid and not (
        HadoopDirectory(spark, path).names("part-") and lines_df.isEmpty()
    ):
        raise SchemaError(
            f"{path} does not have exactly one line of valid interval labels"
        )

    validated_df = _validate_lines(
        lines_df.filter(f"line NOT RLIKE '{_HEADER_PATTERN}'"), str(num_buckets), "true"
    )
    cells_df = validated_df.selectExpr("*", "posexplode_outer(counts) AS (at, trips)")
    filtered_df = cells_df if zeros else cells_df.filter("NOT trips <=> 0")
    # Safe to broadcast: the number of labels is bounded by the matrix's date range.
    return filtered_df.join(broadcast(buckets_df), "at", "left").select(
        *MATRIX_CELL_KEY, "dt_15", "trips", "line", "reason"
    )


def parse_matrix_files(
    files_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse a table of files into one row per cell, plus a row with a `reason` per rejected line or unreadable file."""
    chunks_df = extend(
        text_lines.split_into_chunks(files_df, passthrough_columns, header_line=2),
        labels="split(substr(header, 8), ',')",
    )
    timestamped_df = extend(
        chunks_df, instants=f"transform(labels, label -> {label_to_utc('label')})"
    )
    header_checked_df = extend(
        timestamped_df,
        readable="coalesce(startswith(header, 'dt_15,,') AND forall(instants, at -> at IS NOT NULL), false)",
    )
    lines_df = text_lines.explode_chunks(header_checked_df).filter(
        "IF(readable, line_no > 3 AND line != '', line_no = 1)"
    )
    validated_df = _validate_lines(lines_df, "size(labels)", "readable")
    cells_df = validated_df.selectExpr(
        "*", "posexplode_outer(arrays_zip(instants, labels, counts)) AS (at, cell)"
    )
    return cells_df.selectExpr(
        "file_name",
        *passthrough_columns,
        "line_no",
        "at + 1L AS interval_no",
        "centroidid_o",
        "centroidid_d",
        "cell.instants AS bucket_utc",
        "cell.labels AS dt_15",
        "cell.counts AS trips",
        "line",
        "reason",
    )


def _validate_lines(
    lines_df: DataFrame, num_buckets_sql: str, header_valid_sql: str
) -> DataFrame:
    """Parse both zone ids and `counts` from each line, or set a `reason` if any is missing or not an integer.

    The raw text is retained only for rejected lines.
    """
    all_integers = rf"line RLIKE r'^{INTEGER_PATTERN}(?:,{INTEGER_PATTERN})*+\z'"
    numbers = (
        r"try_cast(split(regexp_replace(line, r'\.0*', ''), ',') AS array<bigint>)"
    )
    # Nulls sort first, so the first sorted element is null if any value overflowed.
    reason = f"""CASE
        WHEN NOT {header_valid_sql} THEN '{UNREADABLE_HEADER}'
        WHEN regexp_count(line, ',') != {num_buckets_sql} + 1 THEN 'field_count'
        WHEN get(sort_array(numbers), 0) IS NULL THEN 'not_whole_numbers'
    END"""
    return extend(
        extend(
            extend(
                lines_df, numbers=evaluate_once(f"IF({all_integers}, {numbers}, NULL)")
            ),
            reason=reason,
        ),
        centroidid_o="get(numbers, 0)",
        centroidid_d="get(numbers, 1)",
        counts=f"IF(reason IS NULL, slice(numbers, 3, {num_buckets_sql}), NULL)",
        line="IF(reason IS NULL, NULL, line)",
    )
