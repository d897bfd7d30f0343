"""Joins and shuffles that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripmesh.functions.sql import create_local_df
from tripmesh.session import get_parallelism, estimate_num_partitions, store

MAX_BROADCAST_ROWS = 1_000_000

# A key is hot if its row count exceeds both half the average partition size and this minimum.
_MIN_HOT_KEY_ROWS = 64
# Expected number of sampled rows for a key that is exactly at the hot-key threshold.
_SAMPLED_HOT_KEY_ROWS = 32
# Salts are hash-partitioned, so keep each salt bucket small enough that a few can collide in one partition.
_SAMPLED_ROWS_PER_SALT = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, counting it first to choose between a broadcast join and a salted join."""
    lookup_df = store(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Join on `keys`, salting hot keys to spread them across tasks, with or without adaptive query execution.

    Hot keys are detected by sampling `df`, which should therefore be cheap to rescan. There are at most about two
    per partition, and only their rows in `lookup_df` are replicated.

    Args:
        how: The join type: inner, left, semi or anti.
        spread: Columns hashed into the salt, which should vary among the rows of a key. Defaults to all columns.
        partitions: If set, use a shuffle hash join with this many partitions. It avoids sorting, but each task
            holds its partition of `lookup_df` in memory.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if partitions:
            left = left.repartition(partitions, *on)
            right = right.repartition(partitions, *on).hint("shuffle_hash")
        return left.join(right, on, how)

    key_hash = xxhash64(*keys)
    hot_keys = _find_hot_keys(
        df, key_hash, df.count() // (partitions or get_parallelism(df.sparkSession))
    )
    if not hot_keys:
        return join(df, lookup_df, list(keys))

    hot_keys = broadcast(
        create_local_df(df.sparkSession, hot_keys, "_hot_key bigint, _salts bigint")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    row_salt = pmod(xxhash64(*spread or "*"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return join(
        add_salt(df, row_salt), add_salt(lookup_df, all_salts), [*keys, "_salt"]
    ).drop("_salt")


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], fanout: int = 1
) -> DataFrame:
    """Repartition by `keys` into partitions of bounded size, for a downstream step that ignores duplicates.

    Rows with hot keys are deduplicated before the shuffle. `df` should be cheap to rescan.

    Args:
        fanout: The number of rows that the downstream step produces per input row.
    """
    key_hash = xxhash64(*keys)
    row_count = df.count()
    partitions = estimate_num_partitions(df.sparkSession, row_count * fanout)
    if hot_keys := _find_hot_keys(df, key_hash, row_count // partitions):
        is_hot = key_hash.isin([hot_key for hot_key, _ in hot_keys])
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())
    return df.repartition(partitions, *keys)


def _find_hot_keys(
    df: DataFrame, key_hash: Column, rows_per_partition: int
) -> list[Row]:
    """Detect hot keys by sampling, and return each `_hot_key` with the number of `_salts` it needs."""
    threshold = max(rows_per_partition // 2, _MIN_HOT_KEY_ROWS)
    sampled = (
        df.select(key_hash.alias("_hot_key"))
        .sample(_SAMPLED_HOT_KEY_ROWS / threshold, seed=0)
        .groupBy("_hot_key")
    )
    hot_keys = sampled.count().filter(f"count > {_SAMPLED_HOT_KEY_ROWS}")
    return hot_keys.selectExpr(
        "_hot_key", f"count div {_SAMPLED_ROWS_PER_SALT} AS _salts"
    ).collect()
