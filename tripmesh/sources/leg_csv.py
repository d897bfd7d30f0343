"""Parse and validate delivered leg CSV files.

Spark's CSV reader applies one column order to all files and does not expose line numbers. Column order
varies between delivered files, so this module splits the lines and resolves columns from each file's header.
"""

from pyspark.sql import DataFrame

from tripmesh.functions.numbers import decimal_number, integer, is_blank
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators.lookup import salted_join
from tripmesh.schemas import COORDINATE_COLUMNS, LEG_COLUMNS, LEG_FIELDS
from tripmesh.session import materialize
from tripmesh.sources import text_lines
from tripmesh.sources.delivery import Delivery, write_delivery

VALIDATED_LINES_SCHEMA = f"file_name string, line_no bigint, flow string, {LEG_FIELDS}, line string, reason string"

# A field is quoted only if it starts with a quote. Possessive quantifiers avoid a regex stack overflow on long text.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'\G({_QUOTED_FIELD_PATTERN}[^,]*|(?!")[^,]*),'


def parse_files(files: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame with one row per file (`file_name`, `flow`, `csv_text`).

    Returns each file's first line and all other non-empty lines, with the typed leg columns, the
    file's `status` and `n_columns`, and a `reason` if the line or its file is rejected.
    """
    return _parse_lines(
        text_lines.explode_chunks(
            _parse_header(text_lines.split_into_chunks(files, ["flow"]))
        )
    )


def parse_delivery(delivery: Delivery) -> DataFrame:
    """Parse delivered files of any size, with the same output as `parse_files`."""
    return _parse_lines(text_lines.read_delivery_lines(delivery, _parse_header))


def select_validated_lines(parsed_df: DataFrame) -> DataFrame:
    """Select valid legs, plus rejected lines and files with their raw text and reason, as `VALIDATED_LINES_SCHEMA`."""
    return parsed_df.filter("line_no > 1 OR status != 'ok'").selectExpr(
        "file_name",
        "line_no",
        "flow",
        *LEG_COLUMNS,
        "IF(reason IS NULL, NULL, line) AS line",
        "reason",
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Return each file's status and counts, and the name of the file it duplicates, if any."""
    stats_df = summarize(
        parse_files(files),
        ["file_name", "status", "bigint(n_columns) AS n_columns"],
        n_rows="count_if(line_no > 1)",
        accepted_rows="count_if(line_no > 1 AND reason IS NULL)",
        rejected_rows="count_if(line_no > 1 AND reason IS NOT NULL)",
    )
    digests_df = materialize(
        files.selectExpr("file_name", "sha2(coalesce(csv_text, ''), 256) AS digest")
    )
    originals_df = salted_join(
        digests_df,
        summarize(digests_df, ["digest"], original="min(file_name)"),
        ["digest"],
    )
    return stats_df.join(originals_df, "file_name").selectExpr(
        *stats_df.columns,
        "IF(n_rows > 0, nullif(original, file_name), NULL) AS same_as",
    )


def unpack_files(files: DataFrame, output_dir: str) -> int:
    """Write a table with one row per file back out as a delivery directory, and return the file count."""
    return write_delivery(files, "flow", {"": "coalesce(csv_text, '')"}, output_dir)


def _fields(line: str) -> str:
    """Build SQL that splits a line into fields, preserving quotes and stopping before any unclosed quoted field."""
    return f"""IF(contains({line}, '"'), regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}', 1), split({line}, ','))"""


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(regexp_replace({field}, r'^{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def _parse_header(rows: DataFrame) -> DataFrame:
    header_df = extend(
        rows, names=f"transform({_fields('header')}, name -> {_unquote_sql('name')})"
    )
    column_indexes = f"transform({literal(list(LEG_COLUMNS))}, name -> int(array_position(names, name)) - 1)"
    return extend(
        header_df,
        places=column_indexes,
        n_columns="IF(header IS NULL, 0, size(names))",
        status=f"IF(header IS NULL, 'empty', IF(array_min({column_indexes}) < 0, 'missing_columns', 'ok'))",
    ).drop("header", "names")


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    fields_df = extend(
        lines_df.filter("line_no = 1 OR line != ''"), fields=_fields("line")
    )
    unquoted_df = extend(
        fields_df,
        **{
            f"{name}_text": _unquote_sql(f"get(fields, places[{i}])")
            for i, name in enumerate(LEG_COLUMNS)
        },
    )
    typed_df = extend(
        unquoted_df,
        leg_id=integer("leg_id_text"),
        start_time="nullif(start_time_text, '')",
        **{name: decimal_number(f"{name}_text") for name in COORDINATE_COLUMNS},
    )
    bad_coordinate = " OR ".join(
        f"({name} IS NULL AND trim({name}_text) NOT IN ('', 'NaN'))"
        for name in COORDINATE_COLUMNS
    )
    reason = f"""CASE
        WHEN status != 'ok' THEN status
        WHEN line_no = 1 THEN NULL
        WHEN contains(line, '"') AND array_join(fields, ',') != line THEN 'open_quote'
        WHEN size(fields) != n_columns THEN 'field_count'
        WHEN leg_id IS NULL AND NOT {is_blank("leg_id_text")} THEN 'bad_leg_id'
        WHEN {bad_coordinate} THEN 'bad_coordinate'
    END"""
    return typed_df.selectExpr(
        "file_name",
        "line_no",
        "flow",
        *LEG_COLUMNS,
        "line",
        "status",
        "n_columns",
        f"{reason} AS reason",
    )
