"""Read text files as numbered lines, from a table with one row per file or from a delivery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripmesh.functions.sql import extend, summarize
from tripmesh.session import materialize, get_parallelism
from tripmesh.sources.delivery import Delivery, normalized_path_sql

LINES_PER_CHUNK = 1_000
MAX_BROADCAST_SPLITS = 500_000


def split_into_chunks(
    files_df: DataFrame, passthrough_columns: Sequence[str], header_line: int = 1
) -> DataFrame:
    """Split each `csv_text` into chunks of `lines` and repartition them so that large files are processed in parallel.

    Every chunk includes the file name, the passthrough columns and the file's `header`, which is null for an empty file.
    """
    text_without_bom = "coalesce(IF(startswith(csv_text, '\N{BYTE ORDER MARK}'), substr(csv_text, 2), csv_text), '')"
    split_df = extend(files_df, lines=rf"split({text_without_bom}, r'\r?\n')")
    chunk_starts = f"sequence(1, size(lines), {LINES_PER_CHUNK})"
    chunks_df = split_df.selectExpr(
        "file_name",
        *passthrough_columns,
        f"IF(lines = array(''), NULL, get(lines, {header_line - 1})) AS header",
        "lines",
    ).selectExpr(
        "file_name",
        *passthrough_columns,
        "header",
        f"posexplode(transform({chunk_starts}, at -> slice(lines, at, {LINES_PER_CHUNK}))) AS (chunk_no, lines)",
    )
    return chunks_df.repartition(
        get_parallelism(files_df.sparkSession), "file_name", "chunk_no"
    )


def explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode the output of `split_into_chunks` into one row per `line`, with a 1-based `line_no`."""
    lines_df = chunks_df.selectExpr("*", "posexplode(lines) AS (line_no, line)")
    return extend(
        lines_df, line_no=f"chunk_no * {LINES_PER_CHUNK}L + line_no + 1"
    ).drop("lines", "chunk_no")


def read_delivery_lines(
    delivery: Delivery, parse_header: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the `file_name`, `flow`, `line_no` and `line` of every line in a delivery.

    Files are read in splits and can be of any size. An empty file yields one empty line and has a null header.

    Args:
        parse_header: Derives additional columns from `header`. It is evaluated once per split, not once per line.
    """
    split_key = ["file_path", "file_block_start"]
    lines_df = delivery.spark.read.text(
        delivery.patterns(), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        *(f"_metadata.{name}" for name in split_key),
        "monotonically_increasing_id() AS position",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    # Positions are consecutive within a split and stable across scans, so the lines do not need to be sorted.
    split_stats_df = summarize(
        lines_df,
        split_key,
        size="count(*)",
        start="min(position)",
        first_line="min_by(line, position)",
    )
    file_window = "OVER (PARTITION BY file_path ORDER BY file_block_start)"
    split_offsets_df = split_stats_df.selectExpr(
        *split_key,
        f"{normalized_path_sql('file_path')} AS path",
        f"first(first_line) {file_window} AS header",
        f"sum(size) {file_window} - size + 1 - start AS shift",
    )
    splits_df = materialize(
        parse_header(
            delivery.files().join(split_offsets_df, "path", "left").drop("path")
        )
    )
    lookup_df = (
        broadcast(splits_df)
        if splits_df.count() <= MAX_BROADCAST_SPLITS
        else splits_df.hint("merge")
    )
    numbered_df = extend(
        lines_df.join(lookup_df, split_key), line_no="position + shift"
    )
    empty_files_df = extend(
        splits_df.filter("file_path IS NULL"), line_no="1L", line="''"
    )
    return numbered_df.unionByName(empty_files_df, allowMissingColumns=True).drop(
        *split_key, "position", "shift"
    )
