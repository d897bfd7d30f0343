"""Tests for row numbers and running aggregates computed over range-partitioned blocks."""

import random
from itertools import accumulate

import pytest

from tests.builders import table
from tests.compare import assert_same_rows
from tripmesh.operators import ordering

SCHEMA = "g string, key bigint, value bigint"


@pytest.fixture(scope="module")
def groups():
    """Return skewed groups: one holds nearly all rows, with dense keys between two extreme outliers."""
    rng = random.Random(1)
    keys_by_group = {
        "big": [-(2**63), *range(1_000), 2**63 - 1],
        "small": [5, 700, 10**12],
    }
    return {
        name: [(name, key, rng.randrange(100)) for key in keys]
        for name, keys in keys_by_group.items()
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    return table(
        spark, [row for group in groups.values() for row in reversed(group)], SCHEMA
    ).repartition(5, "value")


def test_row_numbers_are_consecutive_ordered_and_spread_across_partitions(rows, groups):
    numbered_df = ordering.with_row_number(rows, ["g"], ["key"], "n", max_groups=2)
    actual = numbered_df.selectExpr("*", "spark_partition_id() AS task").collect()
    for name, group in groups.items():
        assert [row[:5] for row in actual if row.g == name] == [
            (*row, n, len(group)) for n, row in enumerate(group, 1)
        ]
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 5


def test_block_count_scales_with_row_count(rows, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 25)
    blocks = ordering.Blocks.cut(rows, ["g"], ["key"])
    assert (
        blocks.count == 41
        and blocks.spans.filter("last_position - first_position >= 26").isEmpty()
    )


def test_prunes_blocks_that_do_not_match_predicate(rows):
    numbered_df = ordering.with_row_number(
        rows, ["g"], ["key"], "n", max_groups=2, wanted="last_position = group_size"
    )
    row_numbers = [row.n for row in numbered_df.filter("g = 'big'").collect()]
    assert row_numbers[-1] == 1_002 and len(row_numbers) < 200


def test_orders_struct_keys_with_strings_and_nulls(spark):
    keys = [
        (None, 1),
        ("B", 2),
        ("a'b", 1),
        ("a'b", 2),
        ("é", 1),
        (chr(0xFFFF), 1),
        ("😀", 1),
    ]
    df = table(
        spark, [(key,) for key in reversed(keys)], "key struct<name:string,line:bigint>"
    )
    numbered_df = ordering.with_row_number(df, [], ["key"], "n", max_groups=10**9)
    assert [(tuple(row.key), row.n) for row in numbered_df.collect()] == list(
        zip(keys, range(1, 8))
    )


def test_running_total_and_maximum(rows, groups):
    totals_df = ordering.with_running_total(rows, ["g"], ["key"], "value", "total")
    result_df = ordering.with_running_max(totals_df, ["g"], ["key"], "value", "most")
    expected = []
    for group in groups.values():
        values = [value for *_, value in group]
        running_aggregates = zip(group, accumulate(values), accumulate(values, max))
        expected += [
            (*row, running_total, sum(values), running_max)
            for row, running_total, running_max in running_aggregates
        ]
    assert_same_rows(result_df, expected)
