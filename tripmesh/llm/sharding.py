"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key's hash. If
that node's shard is full, the row overflows clockwise to the next shard with spare capacity. Overflow depends only on
the row count per node, so it is computed on a fixed-size table and then applied to the rows by rank.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, struct, xxhash64

from tripmesh.functions.sql import extend, summarize
from tripmesh.llm.findings import unpack_rows
from tripmesh.llm.texts import splitmix64
from tripmesh.session import materialize

# Each node's rows are split into cells (window partitions) for ranking. The target cell size is the larger of
# this row count and this fraction of all rows.
MIN_CELL_ROWS = 10_000
_CELL_FRACTION = 1e-5


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring whose existing nodes keep their positions when shards are added or removed."""

    shards: int
    virtual_nodes: int = 256

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1:
            raise ValueError(
                "a ring needs at least one shard and one virtual node per shard"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in clockwise order, and the shard that owns each node."""
        owners, replicas = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        positions = splitmix64((owners << 32 | replicas).astype(np.uint64)).view(
            np.int64
        )
        order = np.argsort(positions)
        return positions[order], owners[order]

    def next_node(self, position: Column) -> Column:
        """Return the index of the first node at or after a 64-bit ring position."""
        positions, _ = self.nodes()

        @arrow_udf("bigint")
        def search(key_hashes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(positions, key_hashes.to_numpy()) % len(positions)
            )

        return search(position)


def assign_shards(
    rows: DataFrame, ring: HashRing, key: str = "doc_id", slack: float = 0.0
) -> DataFrame:
    """Add each row's `shard`, its `slot` in that shard (contiguous from 0), and the `home_shard` its key hashes to.

    The result depends only on row values. Null keys are hashed like any other key, and rows with duplicate keys
    overflow normally, so the load bound always holds. The input is read several times and must be deterministic.

    Args:
        slack: Fraction by which a shard's row count may exceed the mean. With 0, counts differ by at most one.
            Higher values keep more rows in their home shard, so fewer move when the ring changes.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    spark = rows.sparkSession
    node = ring.next_node(xxhash64(key)).alias("node")
    node_counts = summarize(rows.select(node), ["node"], size="count(*)").toArrow()
    total = int(node_counts["size"].to_numpy().sum())
    # Rows with the same key all map to one node, so scale each node's cell count with its size to handle skew.
    cell_rows = max(MIN_CELL_ROWS, int(total * _CELL_FRACTION))
    cells_per_node_df = spark.createDataFrame(node_counts).selectExpr(
        "node", f"size div {cell_rows} + 1 AS cells"
    )
    hashed_df = extend(
        rows.select(struct("*").alias("row"), node),
        draw="xxhash64(CAST(row AS string))",
    )
    hashed_df = extend(
        hashed_df.join(broadcast(cells_per_node_df), "node"), cell="pmod(draw, cells)"
    )

    cells = _count_rows_per_cell(hashed_df)
    if any(size > 2 * cell_rows for *_, size in cells):
        hashed_df = _salt_duplicate_rows(hashed_df, cell_rows)
        cells = _count_rows_per_cell(hashed_df)
    allocations_df = spark.createDataFrame(
        _admit(ring, cells, _compute_shard_capacities(total, ring.shards, slack))
    )
    ranked_df = extend(
        hashed_df, rank="row_number() OVER (PARTITION BY node, cell ORDER BY draw) - 1"
    )
    assigned_df = ranked_df.join(broadcast(allocations_df), ["node", "cell"])
    assigned_df = assigned_df.filter("rank >= first_rank AND rank < first_rank + size")
    output_exprs = {
        "shard": "int(shard)",
        "slot": "first_slot + rank - first_rank",
        "home_shard": "int(home)",
    }
    return unpack_rows(
        assigned_df, {name: F.expr(expr) for name, expr in output_exprs.items()}
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot.

    A shard may span multiple files, whose names sort in slot order.
    """
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _count_rows_per_cell(hashed_df: DataFrame) -> list[tuple[int, int, int]]:
    return sorted(summarize(hashed_df, ["node", "cell"], size="count(*)").collect())


def _salt_duplicate_rows(hashed_df: DataFrame, cell_rows: int) -> DataFrame:
    """Salt rows with enough duplicates to fill a cell, spreading them across new cells with negative IDs.

    Duplicates have identical values, so the salt is derived from row position, and the result is materialized so that
    retried tasks see the same cells. At most one in `cell_rows` rows can have that many duplicates, which bounds the
    broadcast size.
    """
    skewed_df = summarize(
        hashed_df, ["draw"], parts=f"count(*) div {cell_rows} + 1"
    ).filter("parts > 1")
    salt = "pmod(xxhash64(monotonically_increasing_id()), parts)"
    salted_cell = f"-1 - shiftleft(shiftrightunsigned(draw, 22), 20) - {salt}"
    return materialize(
        extend(
            hashed_df.join(broadcast(skewed_df), "draw", "left"),
            cell=f"coalesce({salted_cell}, cell)",
        )
    )


def _compute_shard_capacities(total: int, shards: int, slack: float) -> list[int]:
    base, remainder = divmod(total, shards)
    return [
        max(base + (shard < remainder), math.floor(total / shards * (1 + slack)))
        for shard in range(shards)
    ]


def _admit(
    ring: HashRing, cells: list[tuple[int, int, int]], capacities: list[int]
) -> pa.Table:
    """Allocate the rank ranges of each cell, given as (node, cell ID, size), to slot ranges in the shards.

    All cells advance clockwise in lockstep, so rows in their home shard take priority over overflow from other shards.
    """
    owners = ring.nodes()[1].tolist()
    loads = [0] * ring.shards
    allocations = []
    steps = 0
    pending = [(*cell, 0) for cell in cells]
    while pending:
        overflow = []
        for node, cell, size, rank in pending:
            shard = owners[(node + steps) % len(owners)]
            if num_assigned := min(size - rank, capacities[shard] - loads[shard]):
                allocations.append(
                    (node, cell, rank, num_assigned, shard, loads[shard], owners[node])
                )
                loads[shard] += num_assigned
            if rank + num_assigned < size:
                overflow.append((node, cell, size, rank + num_assigned))
        pending, steps = overflow, steps + 1
    columns = ["node", "cell", "first_rank", "size", "shard", "first_slot", "home"]
    return pa.table(
        list(np.array(allocations, np.int64).reshape(-1, len(columns)).T), columns
    )
