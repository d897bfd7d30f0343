"""Helpers for using SQL expression strings with DataFrames."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def summarize(rows: DataFrame, by: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by SQL expressions and compute named aggregates."""
    return rows.groupBy(*map(F.expr, by)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def collect_aggregates(rows: DataFrame, /, **aggregates: str) -> Row:
    """Compute named aggregates over all rows and collect the result to the driver."""
    return summarize(rows, [], **aggregates).collect()[0]


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression in a single-row generator so that downstream filters do not re-evaluate it."""
    return f"explode(array({expr}))"


def literal(
    value: bool | int | float | str | date | list | Row | dict | None,
    kind: str | None = None,
) -> str:
    """Convert a Python value to a lossless SQL literal. Lists become arrays, Rows become structs and dicts become maps.

    Args:
        kind: The SQL type to cast to, for a value that may be null or empty.
    """
    if kind:
        return f"CAST({literal(value)} AS {kind})"
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, dict):
        return f"map({', '.join(literal(part) for item in value.items() for part in item)})"
    return f"{'struct' if isinstance(value, Row) else 'array'}({', '.join(map(literal, value))})"


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples without starting a Python worker."""
    rows_literal = literal([Row(*row) for row in rows], f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).selectExpr(f"inline({rows_literal})")
