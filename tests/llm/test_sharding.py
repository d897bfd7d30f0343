import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    read_document_texts,
)
from tripmesh.llm import queries, sharding
from tripmesh.llm.sharding import HashRing, assign_shards, write_shards


def count_rows_per_shard(rows, num_shards):
    """Return the row count of each shard, asserting that shard IDs are in range and slots are contiguous."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def test_stored_documents_are_sharded_evenly_with_sizes_and_checksums(
    spark, larger_dir
):
    assignments = collect_by_doc_id(queries.shard_assignments(spark, larger_dir))
    assert count_rows_per_shard(assignments.values(), 40) == [25] * 40
    for doc_id, text in read_document_texts(larger_dir).items():
        assert (assignments[doc_id]["size"], assignments[doc_id]["text_crc32"]) == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
        )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_clockwise_probing_skips_only_full_shards(spark, slack):
    ring = HashRing(10, virtual_nodes=4)
    df = spark.range(5003).select(
        col("id").alias("doc_id"), ring.next_node(xxhash64("id")).alias("node")
    )
    assignments = collect_by_doc_id(assign_shards(df, ring, slack=slack))
    assert assignments == collect_by_doc_id(
        assign_shards(df.repartition(5), ring, slack=slack)
    )
    counts = count_rows_per_shard(assignments.values(), 10)
    node_shards = ring.nodes()[1].tolist()
    capacity = int(500.3 * (1 + slack))
    assert max(counts) == max(capacity, 501)
    for row in assignments.values():
        probe_order = node_shards[row["node"] :] + node_shards
        assert probe_order[0] == row["home_shard"]
        assert all(
            counts[skipped_shard] >= capacity
            for skipped_shard in probe_order[: probe_order.index(row["shard"])]
        )


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_doc_id(assign_shards(df, HashRing(num_shards)))
        for num_shards in (40, 41)
    )
    assert all(
        after[doc_id]["home_shard"] in (row["home_shard"], 40)
        for doc_id, row in before.items()
    )
    assert (
        sum(after[doc_id]["shard"] != row["shard"] for doc_id, row in before.items())
        < 0.08 * 20_000
    )


def test_shards_stay_balanced_with_hot_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_CELL_ROWS", 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "x" * 2_000_000),
        *[(7, "same")] * 300,
        *((None, str(i)) for i in range(300)),
    ]
    assignments = (
        assign_shards(make_documents_df(spark, rows), HashRing(7)).toArrow().to_pylist()
    )
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(rows)
    assert set(count_rows_per_shard(assignments, 7)) == {86, 87}
    assert_columns_preserved(assignments)


def test_duplicate_rows_are_ranked_across_multiple_cells(spark, monkeypatch):
    original_admit, cell_sizes = sharding._admit, []

    def spy_admit(ring, cells, capacities):
        cell_sizes.extend(size for *_, size in cells)
        return original_admit(ring, cells, capacities)

    monkeypatch.setattr(sharding, "MIN_CELL_ROWS", 100)
    monkeypatch.setattr(sharding, "_admit", spy_admit)
    df = spark.range(6000).selectExpr("IF(id < 2000, 7, id) AS doc_id")
    first, second = (
        sorted(assign_shards(df.repartition(num_partitions), HashRing(6)).collect())
        for num_partitions in (1, 5)
    )
    assert max(cell_sizes) <= 200
    assert count_rows_per_shard(first, 6) == [1000] * 6
    assert first == second


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = collect_by_doc_id(
        assign_shards(make_documents_df(spark, ["a"] * count), HashRing(5))
    )
    assert (
        sorted(count_rows_per_shard(assignments.values(), 5))
        == [0] * (5 - count) + [1] * count
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(900).toDF("doc_id"), HashRing(3)),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(300))
