"""Jobs that reconcile actual against expected outputs and write the differences and pass/fail verdicts."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.sql import extend, literal, create_local_df, summarize
from tripmesh.operators import reconcile
from tripmesh.schemas import (
    MATRIX_CELL_KEY,
    OD_COLUMNS,
    OD_TABLE_SCHEMA,
    ZONE_PAIR_FIELDS,
    SchemaError,
)
from tripmesh.session import (
    materialize,
    run_concurrently,
    row_limit_write_options,
    store,
)
from tripmesh.sources.matrix_csv import (
    UNREADABLE_HEADER,
    parse_matrix_files,
    read_matrix_csv,
)
from tripmesh.sources.od_csv import coerce_zone_ids, read_od_csv
from tripmesh.sources.outputs import publish_table

log = logging.getLogger(__name__)

_RUN, _FLOW = ["run_id"], ["flow"]
_SIDES_SCHEMA = "flow string, side string, unreadable boolean, rejected bigint"


class FlowFiles(NamedTuple):
    """Paths to a flow's OD table and wide matrix, each a single CSV file or a folder of part files."""

    od_table: str
    od_matrix: str

    @classmethod
    def in_folder(cls, folder: str, flow: str) -> "FlowFiles":
        """Return the default file paths for a flow within a folder."""
        return cls(f"{folder}/{flow}_OD.csv", f"{folder}/{flow}_OD_col_15.csv")


class ComparisonResult(NamedTuple):
    """The published tables of a comparison: per-run differences and the output of `reconcile.verdicts`."""

    differences: DataFrame
    verdicts: DataFrame


def compare_archived_tables(
    archive: DataFrame, output_dir: str, **options
) -> ComparisonResult:
    """Write `differences` and `verdicts` for every archived run. A row with an invalid zone id fails its run.

    Args:
        options: Columns to compare and tolerances, passed to `reconcile.od_differences`.
    """
    od_rows = coerce_zone_ids(archive)
    agg_exprs = {
        "n_rows": "count(*)",
        "n_columns": literal(len(OD_COLUMNS)),
        "rejected": "count(reason)",
    }
    differences, side_stats = run_concurrently(
        archive.sparkSession,
        lambda: publish_table(
            reconcile.od_differences(od_rows, _RUN, **options),
            f"{output_dir}/differences",
        ),
        lambda: materialize(summarize(od_rows, [*_RUN, "side"], **agg_exprs)),
    )
    read_status = side_stats.selectExpr(
        *_RUN, "side", "false AS unreadable", "rejected"
    )
    verdicts = reconcile.verdicts(
        read_status, side_stats.drop("rejected"), differences, _RUN
    )
    return ComparisonResult(
        differences, publish_table(verdicts, f"{output_dir}/verdicts")
    )


def load_archived_cells(archive: DataFrame) -> DataFrame:
    """Parse archived matrix files once, then store and return the valid cells, including zeros."""
    return store(
        _parse_archive(archive).filter("reason IS NULL").drop("reason"),
        **row_limit_write_options(),
    )


def compare_archived_matrices(archive: DataFrame, output_dir: str) -> ComparisonResult:
    """Write `differences` and `verdicts` for every archived run. An unreadable file or line fails its run."""
    parsed = publish_table(
        _parse_archive(archive), f"{output_dir}/cells", **row_limit_write_options()
    )
    cells = parsed.filter("reason IS NULL")
    differences, shapes = run_concurrently(
        archive.sparkSession,
        lambda: publish_table(
            reconcile.diff_matrices(cells, _RUN), f"{output_dir}/differences"
        ),
        lambda: materialize(reconcile.matrix_shapes(cells, _RUN)),
    )
    is_unreadable = f"reason = '{UNREADABLE_HEADER}'"
    parse_errors = parsed.filter("reason IS NOT NULL").selectExpr(
        *_RUN, "side", is_unreadable, f"bigint(NOT {is_unreadable})"
    )
    read_status = archive.selectExpr(
        *_RUN, "side", "false AS unreadable", "0L AS rejected"
    ).union(parse_errors)
    return ComparisonResult(
        differences,
        publish_table(
            reconcile.verdicts(read_status, shapes, differences, _RUN),
            f"{output_dir}/verdicts",
        ),
    )


def compare_archives(
    od_archive: DataFrame, matrix_archive: DataFrame, output_dir: str
) -> DataFrame:
    """Reconcile the OD table and matrix archives, and return one verdict per `artifact` and run."""
    table_verdicts, matrix_verdicts = run_concurrently(
        od_archive.sparkSession,
        lambda: compare_archived_tables(od_archive, f"{output_dir}/od_table").verdicts,
        lambda: compare_archived_matrices(
            matrix_archive, f"{output_dir}/od_matrix"
        ).verdicts,
    )
    return table_verdicts.selectExpr("'od_table' AS artifact", "*").union(
        matrix_verdicts.selectExpr("'od_matrix'", "*")
    )


def compare_flows(
    spark: SparkSession,
    expected: Mapping[str, FlowFiles],
    actual: Mapping[str, FlowFiles],
    output_dir: str,
    zones_only: bool = False,
) -> DataFrame:
    """Write and return one verdict per flow and artifact. Also write the mismatched and rejected rows and cells.

    A missing, unreadable or partly rejected file fails only its own verdict. A matrix cell missing from one side is
    treated as 0.

    Args:
        zones_only: Count the legs whose zone pairs differ, instead of the rows that differ in any column.
    """
    files = {
        (flow, side): paths[flow]
        for side, paths in zip(reconcile.SIDES, (expected, actual))
        for flow in actual
    }

    def compare_tables() -> DataFrame:
        schema_ddl = (
            f"objectid bigint, {ZONE_PAIR_FIELDS}" if zones_only else OD_TABLE_SCHEMA
        )
        paths = {key: flow_files.od_table for key, flow_files in files.items()}
        rows, read_status = _read_sides(
            spark, paths, read_od_csv, schema_ddl, f"{output_dir}/rejected_rows"
        )
        diff_fn = (
            reconcile.zoning_differences if zones_only else reconcile.od_differences
        )
        differences = publish_table(
            diff_fn(rows, _FLOW), f"{output_dir}/differing_rows"
        )
        empty_shapes = read_status.filter("NOT unreadable").selectExpr(
            "flow", "side", "0L", literal(len(OD_COLUMNS))
        )
        shapes = reconcile.od_shapes(rows, _FLOW).union(empty_shapes)
        return reconcile.verdicts(
            read_status,
            shapes,
            (
                differences.select("flow", "objectid").distinct()
                if zones_only
                else differences
            ),
            _FLOW,
        )

    def compare_matrices() -> DataFrame:
        schema_ddl = (
            f"{ZONE_PAIR_FIELDS}, bucket_utc timestamp_ntz, trips bigint, line string"
        )
        paths = {key: flow_files.od_matrix for key, flow_files in files.items()}
        rows, read_status = _read_sides(
            spark,
            paths,
            partial(read_matrix_csv, zeros=False),
            schema_ddl,
            f"{output_dir}/rejected_lines",
        )
        cells = rows.filter("reason IS NULL")
        mismatched_cells = reconcile.pair_cells(cells, _FLOW).filter(
            "nvl(expected_trips, 0) != nvl(actual_trips, 0)"
        )
        differences = publish_table(mismatched_cells, f"{output_dir}/differing_cells")
        return reconcile.verdicts(
            read_status, reconcile.matrix_shapes(cells, _FLOW), differences, _FLOW
        )

    table_verdicts, matrix_verdicts = (
        verdicts.selectExpr("flow", f"'{artifact}' AS artifact", "* EXCEPT (flow)")
        for artifact, verdicts in zip(
            FlowFiles._fields, run_concurrently(spark, compare_tables, compare_matrices)
        )
    )
    return publish_table(
        table_verdicts.union(matrix_verdicts), f"{output_dir}/verdicts"
    )


def _parse_archive(archive: DataFrame) -> DataFrame:
    return parse_matrix_files(archive, [*_RUN, "side"]).select(
        *_RUN, "side", *MATRIX_CELL_KEY, "trips", "reason"
    )


def _read_sides(
    spark: SparkSession,
    paths: Mapping[tuple[str, str], str],
    read_fn: Callable[[SparkSession, str], DataFrame],
    schema_ddl: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Read each (flow, side) file independently. Return all rows and the read status for `reconcile.verdicts`."""
    empty_df = create_local_df(
        spark, [], f"flow string, side string, {schema_ddl}, reason string"
    )

    def try_read(flow: str, side: str, path: str) -> tuple[DataFrame, tuple]:
        try:
            rows = extend(read_fn(spark, path), flow=literal(flow), side=literal(side))
            return store(rows.select(*empty_df.columns), **row_limit_write_options()), (
                flow,
                side,
                False,
                0,
            )
        except (SchemaError, PySparkException, Py4JJavaError) as error:
            is_missing = "PATH_NOT_FOUND" in str(error)
            if not (
                is_missing
                or isinstance(error, SchemaError)
                or "FAILED_READ_FILE" in str(error)
            ):
                raise
            log.error(
                "%s: the %s files cannot be read: %s",
                flow,
                side,
                str(error).partition("\n")[0],
            )
            return empty_df, (flow, None if is_missing else side, True, 0)

    dfs, status_rows = zip(
        *run_concurrently(
            spark, *(partial(try_read, *key, path) for key, path in paths.items())
        )
    )
    rows = reduce(DataFrame.union, dfs)
    rejected = publish_table(
        rows.filter("reason IS NOT NULL"), quarantine_path
    ).selectExpr("flow", "side", "false", "1L")
    return rows, create_local_df(spark, status_rows, _SIDES_SCHEMA).union(rejected)
