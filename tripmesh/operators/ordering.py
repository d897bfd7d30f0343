"""Row numbers and running aggregates that avoid shuffling an entire group to a single task.

Rows are range-partitioned by sort key into blocks of similar size. Each block is aggregated, the small aggregates
are accumulated into offsets, and a window within each block computes the final values. The block boundaries are
literals in the query plan, so a retried task assigns every row to the same block.

Blocks are split on the first order column. If that column has many ties, order by a struct of several columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.session import materialize, get_parallelism

ROWS_PER_BLOCK = 4_000_000
MAX_BLOCKS = 65_536
MAX_BROADCAST_SUMMARIES = 1_000_000

_SAMPLES_PER_BLOCK = 100
_MAX_SAMPLES = 1_000_000


def cut_points(
    rows: DataFrame, column: str, blocks: int, count: int | None = None
) -> list:
    """Return up to `blocks - 1` ascending boundaries that split a column into ranges with similar row counts.

    Boundaries come from a sample of bounded size. Sampling affects only block balance, not correctness.

    Args:
        count: The row count, if already known.
    """
    sample_size = min(_SAMPLES_PER_BLOCK * blocks, _MAX_SAMPLES)
    sampled = rows.select(column).sample(
        min(sample_size / max(count or rows.count(), 1), 1.0), seed=0
    )
    values = sorted(
        (row[0] for row in sampled.collect() if row[0] is not None), key=_sort_key
    )
    return list(
        dict.fromkeys(
            values[len(values) * block // blocks]
            for block in range(blocks if values else 0)
        )
    )[1:]


def with_block_id(
    rows: DataFrame, column: str, blocks: int, output_col: str, count: int | None = None
) -> tuple[DataFrame, int]:
    """Add the 0-based id of the block that contains each value. Return the DataFrame and the number of blocks."""
    boundaries = cut_points(rows, column, blocks, count) if blocks > 1 else []
    df = extend(
        rows,
        **{
            output_col: "0",
            "_cuts": literal(boundaries, f"array<{dict(rows.dtypes)[column]}>"),
        },
    )
    # Binary search unrolled into one projection per step, which unlike a lambda supports whole-stage codegen.
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        df = extend(
            df,
            **{
                output_col: f"{output_col} + IF({column} >= get(_cuts, {output_col} + {step - 1}), {step}, 0)"
            },
        )
    return df.drop("_cuts"), len(boundaries) + 1


@dataclass(frozen=True)
class Blocks:
    """Rows range-partitioned into `count` blocks. `spans` holds the row number range of each group in each block."""

    rows: DataFrame
    count: int
    spans: DataFrame
    groups: Sequence[str]
    order: Sequence[str]

    @classmethod
    def cut(
        cls, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Blocks":
        """Split rows into blocks by `order_cols`, which together must be unique within a group."""
        block_rows, count = _assign_blocks(rows, order_cols)
        spans = extend(
            summarize(block_rows, [*group_cols, "_block"], _size="count(*)"),
            first_position=f"sum(_size) {_over_clause(group_cols, '_block')} - _size + 1",
            last_position=f"sum(_size) {_over_clause(group_cols, '_block')}",
            group_size=f"sum(_size) {_over_clause(group_cols)}",
        )
        return cls(block_rows, count, spans, group_cols, order_cols)

    def measured(self) -> "Blocks":
        """Return a copy with `spans` materialised, so that several jobs can reuse it."""
        return replace(self, spans=materialize(self.spans))

    def numbered(
        self, output_col: str, max_groups: int, wanted: str | None = None
    ) -> DataFrame:
        """Add row numbers within each group. See `with_row_number`."""
        keys = [*self.groups, "_block"]
        spans = self.spans.filter(wanted or "true")
        if max_groups * self.count <= MAX_BROADCAST_SUMMARIES:
            spans = broadcast(spans)
        partitioned = self.rows.join(spans, keys).repartitionById(self.count, "_block")
        row_number = f"first_position - 1 + row_number() {_over_clause(keys, *self.order)} AS {output_col}"
        return partitioned.selectExpr(
            *self.rows.drop("_block").columns, row_number, "group_size"
        )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    *,
    max_groups: int,
    wanted: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and the `group_size`.

    `order_cols` together must be unique within a group. The result is range-partitioned in ascending order,
    so a group can be written in order without another sort.

    Args:
        max_groups: An upper bound on the number of groups, used to decide whether to broadcast block offsets.
        wanted: A SQL predicate on `first_position`, `last_position` and `group_size`. Blocks that fail it
            are pruned before the shuffle, for callers that need only some row numbers.
    """
    return Blocks.cut(rows, group_cols, order_cols).numbered(
        output_col, max_groups, wanted
    )


def with_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, and the group's overall sum as `group_total`."""
    block_rows, _ = _assign_blocks(rows, order_cols)
    keys = [*group_cols, "_block"]
    offsets = summarize(block_rows, keys, _sum=f"sum({value})").selectExpr(
        *keys,
        f"sum(_sum) {_over_clause(group_cols, '_block')} - _sum AS _before",
        f"sum(_sum) {_over_clause(group_cols)} AS group_total",
    )
    running_total = (
        f"_before + sum({value}) {_over_clause(keys, *order_cols)} AS {output_col}"
    )
    return block_rows.join(offsets, keys).selectExpr(
        *rows.columns, running_total, "group_total"
    )


def with_running_max(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of `value` within each group, including the current row and ignoring nulls."""
    block_rows, _ = _assign_blocks(rows, order_cols)
    keys = [*group_cols, "_block"]
    preceding_max = summarize(block_rows, keys, _max=f"max({value})").selectExpr(
        *keys,
        f"max(_max) {_over_clause(group_cols, '_block', until='1 PRECEDING')} AS _before",
    )
    running_max = f"greatest(_before, max({value}) {_over_clause(keys, *order_cols)}) AS {output_col}"
    return block_rows.join(preceding_max, keys).selectExpr(*rows.columns, running_max)


def _sort_key(value: Any) -> Any:
    """Return a Python sort key that matches Spark's struct ordering: field by field, nulls first."""
    return (
        [(field is not None, field) for field in value]
        if isinstance(value, Row)
        else value
    )


def _assign_blocks(rows: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add `_block`, aiming for enough blocks to keep each small and for at least one per task."""
    count = rows.count()
    blocks = max(get_parallelism(rows.sparkSession), count // ROWS_PER_BLOCK + 1)
    return with_block_id(rows, order_cols[0], min(blocks, MAX_BLOCKS), "_block", count)


def _over_clause(
    keys: Sequence[str], *order_cols: str, until: str = "CURRENT ROW"
) -> str:
    frame = (
        f" ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND {until}"
        if order_cols
        else ""
    )
    return f"OVER ({'PARTITION BY ' if keys else ''}{', '.join(keys)}{frame})"
