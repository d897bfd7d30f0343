"""Spark session setup, the shared working directory and fault-tolerant materialization."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Target number of narrow rows for one task to sort or hold in a hash table.
ROWS_PER_TASK = 1_000_000

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if the next operator could otherwise reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat similar plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints that a long-running stream no longer needs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any externally created session."""
    builder = SparkSession.builder.appName("tripmesh").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for explicit repartitioning."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    # Spark's default of 200 suits a cluster whose executors have not registered yet, but not local mode.
    shuffle_partitions = (
        spark.conf.get(conf_key, "1") if _is_local(spark) else spark.conf.get(conf_key)
    )
    return max(sc.defaultParallelism, int(shuffle_partitions))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count with at most `ROWS_PER_TASK` rows per partition and at least one partition per core.

    By default Spark sizes partitions by compressed bytes, which packs too many narrow rows into each.
    """
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def row_limit_write_options() -> dict[str, int]:
    """Return write options for a narrow table that limit each read task to `4 * ROWS_PER_TASK` rows.

    Spark packs input splits by compressed size, but by default with at most 32 files, however small they are.
    """
    return {"maxRecordsPerFile": 4 * ROWS_PER_TASK // 32}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="tripmesh-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory, for runs without an explicit output location."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, **options) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Prefer this to `materialize` for results read repeatedly.

    A checkpoint keeps even empty partitions, as well as its plan's size estimate, which joins square on each iteration.
    A Parquet table supports column pruning, and its read parallelism reflects its actual size.

    Args:
        options: Options passed to the Parquet writer.
    """
    path = work_folder(rows.sparkSession, "state")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with_inherited_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_inherited_properties(action)) for action in actions]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
