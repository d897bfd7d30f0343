"""Base class for streaming jobs, and helpers to read stored tables as streams."""

import math
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmesh.session import get_parallelism
from tripmesh.sources.filesystem import HadoopDirectory


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory and resumes from it on restart."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query; `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest first, using the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, order_col: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as micro-batches in ascending `order_col` order by staging it as files in a new directory."""
    spark = df.sparkSession
    df.repartitionByRange(
        num_batches * get_parallelism(spark), order_col
    ).write.parquet(folder)
    staging_dir = HadoopDirectory(spark, folder)
    files = staging_dir.names("part-")
    first_mtime = int(time.time()) - len(files)
    for mtime, name in enumerate(
        sorted(files, key=lambda name: int(name.split("-")[1])), start=first_mtime
    ):
        staging_dir.set_modified(name, mtime * 1_000)
    return read_parquet_stream(
        spark, folder, df.schema.toDDL(), math.ceil(len(files) / num_batches)
    )
