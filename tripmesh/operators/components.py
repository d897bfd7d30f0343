"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmesh.functions.sql import extend, summarize
from tripmesh.operators.lookup import lookup_join
from tripmesh.session import store

MAX_LINKS_IN_MEMORY = 1_000_000


def connected_components(
    links: DataFrame, max_links_in_memory: int = MAX_LINKS_IN_MEMORY
) -> DataFrame:
    """Return each linked `node` with its `component`, the lowest node id that it is connected to.

    Tasks label their links in chunks of bounded size. When a node gets different labels in different chunks, those
    labels are linked to form a smaller graph, and the process repeats until no such links remain. Links without a tile
    are partitioned by the endpoint with the lower hash, reseeded on each pass, so a chain of any length takes a
    logarithmic number of passes. No step needs to hold a whole component or all links of a node in memory.

    Args:
        links: Node ids `a` and `b`, and optionally a `tile` partition key shared by nearby links.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _label_chunk_components, _chunk_batches(batches, max_links_in_memory)
        )

    links, labels_by_pass = store(links), []
    while (n_links := links.count()) or not labels_by_pass:
        if "tile" not in links.columns:
            links = extend(
                links,
                tile=f"least(xxhash64(a, {len(labels_by_pass)}), xxhash64(b, {len(labels_by_pass)}))",
            )
        # Larger chunks leave fewer cross-chunk links, so avoid splitting further than needed to keep all cores busy.
        n_partitions = max(
            n_links // max_links_in_memory + 1,
            links.sparkSession.sparkContext.defaultParallelism,
        )
        # Sort on all columns so that a retried task produces the same chunks.
        sorted_links = (
            links.hint("rebalance", "tile")
            .sortWithinPartitions("tile", "a", "b")
            .select("a", "b")
        )
        labelled = sorted_links.coalesce(n_partitions).mapInArrow(
            label_partition, "node bigint, label bigint"
        )
        labels_by_pass.append(
            store(
                summarize(
                    labelled, ["node"], labels="sort_array(collect_set(label))"
                ).coalesce(n_partitions)
            )
        )
        cross_chunk_links = labels_by_pass[-1].selectExpr(
            "labels[0] AS a", "explode(slice(labels, 2, size(labels))) AS b"
        )
        links = store(cross_chunk_links.distinct().coalesce(n_partitions))

    components = labels_by_pass.pop().selectExpr("node", "labels[0] AS component")
    for pass_labels in reversed(labels_by_pass):
        joined = lookup_join(
            pass_labels.selectExpr("node", "labels[0] AS a"),
            components.toDF("a", "component"),
            ["a"],
            "left",
        )
        components = joined.selectExpr("node", "coalesce(component, a) AS component")
    return components


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _label_chunk_components(links: pa.Table) -> pa.RecordBatch:
    """Label the components of one chunk using vectorized union-find.

    Attach each root to its lowest adjacent root and compress paths, until no link joins two different trees.
    """
    nodes, endpoint_indices = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    low, high = np.sort(endpoint_indices.reshape(2, -1), axis=0)
    while (unmerged := low != high).any():
        np.minimum.at(root, high[unmerged], low[unmerged])
        while (root != root[root]).any():
            root = root[root]
        low, high = np.sort([root[low[unmerged]], root[high[unmerged]]], axis=0)
    return pa.record_batch({"node": nodes, "label": nodes[root]})
