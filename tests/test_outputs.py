"""Tests for versioned outputs, the tables built on them and file writes."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.builders import table
from tests.compare import assert_same_rows
from tripmesh.sources import outputs
from tripmesh.sources.filesystem import HadoopDirectory, write_files
from tripmesh.sources.outputs import (
    MergeOnReadTable,
    AppendOnlyTable,
    VersionedOutput,
    PartitionedTable,
    publish_table,
)


def superseded(spark, path):
    return [
        Path(version_dir).name
        for version_dir in VersionedOutput(spark, path).superseded()
    ]


def test_only_completed_publish_replaces_current_version(spark, tmp_path, stop):
    path = str(tmp_path / "result")
    publish_table(spark.range(1), path)
    stop("result", lambda: publish_table(spark.range(2), path))
    assert (
        spark.read.parquet(VersionedOutput(spark, path).folder()).count() == 1
        and superseded(spark, path) == []
    )
    assert publish_table(spark.range(3), path).count() == 3 and superseded(
        spark, path
    ) == ["v000001", "v000002"]


def test_append_is_idempotent_and_retains_all_versions(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for step in (0, 1, 1, 0):
        append_table.append(spark.range(step, step + 1), step)
    assert_same_rows(append_table.read(), [(0,), (1,)])
    assert superseded(spark, str(tmp_path)) == []


def test_caches_version_listing_until_another_writer_publishes(
    spark, tmp_path, monkeypatch
):
    original_names = HadoopDirectory.names
    list_calls = []
    monkeypatch.setattr(
        HadoopDirectory,
        "names",
        lambda directory, prefix: list_calls.append(prefix)
        or original_names(directory, prefix),
    )
    output = VersionedOutput(spark, str(tmp_path))
    for step in range(20):
        with output.publish({"step": step}):
            pass
        assert output.note() == {"step": step}
    assert len(list_calls) == 1
    with VersionedOutput(spark, str(tmp_path)).publish({"step": "elsewhere"}):
        pass
    assert output.note() == {"step": "elsewhere"} and output.folder().endswith(
        "v000021"
    )


def test_overwrites_and_clears_partitions_independently(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), "id bigint", "id % 2")
    partitioned_table.replace([], spark.range(4))
    partitioned_table.replace(["1"], spark.range(5, 6))
    partitioned_table.replace(["1"], spark.range(0))
    assert_same_rows(partitioned_table.read(), [(0,), (2,)])
    assert superseded(spark, str(tmp_path)) == ["v000002"]


@pytest.mark.parametrize("broadcast_keys", [100, 0])
def test_deltas_upsert_by_key_and_are_compacted(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(outputs, "MAX_DELTAS", 2)
    monkeypatch.setattr(outputs, "MAX_BROADCAST_KEYS", broadcast_keys)
    merge_table, expected, layer_sizes = (
        MergeOnReadTable(spark, str(tmp_path), "step int, id bigint", "id"),
        {},
        [],
    )
    for step, keys in enumerate(
        [[None, 0, 0, *range(1, 8)], [0], [0, 1, 1], [1, 9], range(3, 11)]
    ):
        merge_table.replace(
            table(spark, [(step, key) for key in keys], merge_table.schema)
        )
        expected |= {key: [(step, key)] * keys.count(key) for key in keys}
        assert_same_rows(
            merge_table.read(), [row for rows in expected.values() for row in rows]
        )
        layer_sizes.append(list(merge_table.note()["layers"].values()))
        assert not merge_table.note()["layers"].keys() & set(
            superseded(spark, str(tmp_path))
        )
    assert layer_sizes == [[10], [10, 1], [10, 1, 3], [10, 3], [12]]


def test_write_files_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_files(
            spark.sql("SELECT 'a' AS subfolder, 'b' AS file_name, X'00' AS content"),
            str(tmp_path),
        )


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost, as far as this test is concerned")

    files_df = spark.range(0, 40, 1, 2).selectExpr(
        "'a' AS subfolder", "string(id) AS file_name", "X'07' AS content"
    )
    assert (
        write_files(
            files_df.mapInArrow(fail_first_attempt, files_df.schema), str(tmp_path)
        )
        == 40
    )
    assert [path.read_bytes() for path in (tmp_path / "a").glob("[0-9]*")] == [
        b"\x07"
    ] * 40
