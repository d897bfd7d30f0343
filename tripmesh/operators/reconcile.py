"""Reconcile actual OD tables and matrices against expected ones.

Each input holds both versions in one table, with `side` set to 'expected' or 'actual', so any
number of runs can be compared in one pass. Differences are returned as rows; a mismatch never raises.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators.matrix import matrix_shape
from tripmesh.schemas import (
    MATRIX_CELL_KEY,
    COORDINATE_COLUMNS,
    LEG_COLUMNS,
    OD_COLUMNS,
    ZONE_PAIR,
)
from tripmesh.session import estimate_num_partitions

SIDES = ("expected", "actual")
COMPARED_COLUMNS = (*LEG_COLUMNS, *ZONE_PAIR)

# Default tolerances for coordinates: |expected - actual| <= ABSOLUTE + RELATIVE * |actual|.
RELATIVE_TOLERANCE = 1e-5
ABSOLUTE_TOLERANCE = 1e-8

# By traffic engineering convention, a modelled count with a GEH statistic at or above this is a poor fit.
GEH_THRESHOLD = 5


def od_differences(
    rows: DataFrame,
    run: Sequence[str],
    columns: Sequence[str] = COMPARED_COLUMNS,
    rtol: float = RELATIVE_TOLERANCE,
    atol: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Return the OD rows that are 'missing', 'extra' or 'changed', with the names of the changed columns.

    Rows with the same `objectid` are sorted by value before pairing, so input order does not affect the result.
    """

    def column_matches_sql(name: str) -> str:
        is_equal = f"expected.{name} <=> actual.{name}"
        is_close = f"abs(expected.{name} - actual.{name}) <= {literal(atol)} + {literal(rtol)} * abs(actual.{name})"
        return f"{is_equal} OR {is_close}" if name in COORDINATE_COLUMNS else is_equal

    changed_sql = ", ".join(
        f"IF({column_matches_sql(name)}, NULL, '{name}')"
        for name in COMPARED_COLUMNS
        if name in columns
    )
    compared = extend(
        _align_row_ranges(rows, [*run, "objectid"]),
        kind="CASE WHEN actual IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra' ELSE 'changed' END",
        changed_columns=f"IF(actual IS NULL OR expected IS NULL, NULL, concat_ws(',', {changed_sql}))",
    )
    return compared.filter("kind != 'changed' OR changed_columns != ''").selectExpr(
        *run,
        "objectid",
        "explode(sequence(first_no, last_no)) AS match_no",
        "kind",
        "changed_columns",
    )


def zoning_differences(rows: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return each leg's zone pairs whose row counts differ between the two sides.

    The input is counted first to choose a partition count that bounds the rows per task.
    """
    count_exprs = {f"{side}_rows": f"count_if(side = '{side}')" for side in SIDES}
    group_keys = [*run, "objectid", *ZONE_PAIR]
    partitioned = rows.repartition(
        estimate_num_partitions(rows.sparkSession, rows.count()), *group_keys
    )
    return summarize(partitioned, group_keys, **count_exprs).filter(
        "expected_rows != actual_rows"
    )


def pair_cells(cells: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return `expected_trips` and `actual_trips` per matrix cell, null where a side lacks the cell.

    The input is counted first to bound the cells per task, then partitioned by run and zone pair.
    """
    trip_sums = {
        f"{side}_trips": f"sum(trips) FILTER (WHERE side = '{side}')" for side in SIDES
    }
    partitioned = cells.repartition(
        estimate_num_partitions(cells.sparkSession, cells.count()), *run, *ZONE_PAIR
    )
    return summarize(partitioned, [*run, *MATRIX_CELL_KEY], **trip_sums)


def diff_matrices(cells: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return changed, missing and extra cells, noting whether a side lacks the zone pair or just the interval."""
    # Cells are aggregated first, so a window partition holds at most one row per interval of a zone pair.
    pair_window = f"OVER (PARTITION BY {', '.join([*run, *ZONE_PAIR])})"
    on_both_sides = " AND ".join(
        f"count({side}_trips) {pair_window} > 0" for side in SIDES
    )
    paired = extend(
        pair_cells(cells, run), lacking=f"IF({on_both_sides}, 'interval', 'pair')"
    )
    kind_sql = """CASE
        WHEN actual_trips IS NULL THEN 'missing_' || lacking
        WHEN expected_trips IS NULL THEN 'extra_' || lacking
        ELSE 'changed'
    END"""
    mismatches = paired.filter("NOT expected_trips <=> actual_trips")
    return mismatches.selectExpr(
        *run, *MATRIX_CELL_KEY, f"{kind_sql} AS kind", "expected_trips", "actual_trips"
    )


def matrix_fit_metrics(cells: DataFrame, run: Sequence[str]) -> DataFrame:
    """Compute the root mean squared error and GEH statistics for each run that has cells on both sides."""
    filled = extend(
        pair_cells(cells, run),
        e="coalesce(expected_trips, 0)",
        a="coalesce(actual_trips, 0)",
    )
    squared_errors = extend(
        filled, square="pow(double(a) - e, 2)", together="double(a) + e"
    )
    metrics = summarize(
        extend(squared_errors, geh="IF(together > 0, sqrt(2 * square / together), 0D)"),
        run,
        cells="count(*)",
        expected_trips="sum(expected_trips)",
        actual_trips="sum(actual_trips)",
        differing_cells="count_if(e != a)",
        rmse="sqrt(avg(square))",
        max_geh="max(geh)",
        poor_cells=f"count_if(geh >= {GEH_THRESHOLD})",
    )
    return metrics.filter("expected_trips IS NOT NULL AND actual_trips IS NOT NULL")


def od_shapes(rows: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `n_columns` for each side's OD table."""
    return summarize(
        rows, [*run, "side"], n_rows="count(*)", n_columns=literal(len(OD_COLUMNS))
    )


def matrix_shapes(cells: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return `n_rows` (zone pairs) and `n_columns` (intervals) for each side's matrix."""
    group_keys = [*run, "side"]
    return matrix_shape(cells, group_keys).selectExpr(
        *group_keys, "zone_pairs AS n_rows", "intervals AS n_columns"
    )


def verdicts(
    side_status: DataFrame,
    shapes: DataFrame,
    differences: DataFrame,
    run: Sequence[str],
) -> DataFrame:
    """Summarize each run with both shapes, `differences` and `rejected` counts, a `reason` and a `passed` flag.

    Only a fully compared run can pass, so identical input errors on both sides still fail it.

    Args:
        side_status: One row per run and existing `side`, with an `unreadable` flag and a `rejected` row count.
            A run with neither side is listed with a null `side`.
    """
    combined = side_status.unionByName(shapes, allowMissingColumns=True).unionByName(
        differences.selectExpr(*run, "true AS differs"), allowMissingColumns=True
    )
    # min/max on the `side` string forces a sort-based aggregation, so pre-aggregate to one row per side.
    per_side = summarize(
        combined,
        [*run, "side"],
        n_rows="max(n_rows)",
        n_columns="max(n_columns)",
        unreadable="bool_or(unreadable)",
        rejected="sum(rejected)",
        differences="count(differs)",
    )
    shape_exprs = {
        f"{side}_{axis}": f"coalesce(max(n_{axis}) FILTER (WHERE side = '{side}'), 0)"
        for axis in ("rows", "columns")
        for side in SIDES
    }
    reason_sql = """CASE
        WHEN min(side) <=> max(side) THEN 'missing_side'
        WHEN bool_or(unreadable) THEN 'unreadable_file'
        WHEN sum(rejected) > 0 THEN 'rejected_rows'
        WHEN sum(differences) > 0 THEN 'different'
        ELSE 'equal'
    END"""
    per_run = summarize(
        per_side,
        run,
        **shape_exprs,
        differences="nvl(sum(differences), 0)",
        rejected="nvl(sum(rejected), 0)",
        reason=reason_sql,
    )
    return extend(per_run, passed="reason = 'equal'")


def _align_row_ranges(rows: DataFrame, leg_keys: Sequence[str]) -> DataFrame:
    """Return each leg's row ranges, `first_no` to `last_no`, over which `expected` and `actual` are constant.

    Duplicates are collapsed into counts before the shuffle, so they add nothing to the sort.
    """
    partition_clause = f"PARTITION BY {', '.join(leg_keys)}"
    values_struct = f"struct({', '.join([*ZONE_PAIR, *LEG_COLUMNS])})"
    deduplicated = extend(
        summarize(rows, [*leg_keys, "side", *COMPARED_COLUMNS], copies="count(*)"),
        values=values_struct,
    )
    ranked = extend(
        deduplicated.repartition(*leg_keys),
        last_no=f"sum(copies) OVER ({partition_clause}, side ORDER BY values)",
    )
    desc_window = f"{partition_clause} ORDER BY last_no DESC"
    ranges = ranked.selectExpr(
        *leg_keys,
        f"lead(last_no, 1, 0) OVER ({desc_window}) + 1 AS first_no",
        "last_no",
        *(
            f"last(IF(side = '{side}', values, NULL), true) OVER ({desc_window}) AS {side}"
            for side in SIDES
        ),
    )
    return ranges.filter("first_no <= last_no")
