"""Streaming jobs that store records: zone assignment, deduplication, revision upserts and CSV ingestion."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmesh import schemas
from tripmesh.functions.sql import extend, summarize
from tripmesh.operators import od
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.plans.stores import get_unapplied_revisions
from tripmesh.session import materialize
from tripmesh.sources import leg_csv
from tripmesh.sources.delivery import Delivery, normalized_path_sql
from tripmesh.sources.outputs import (
    MergeOnReadTable,
    filter_accepted,
    publish_table,
    with_outcome,
)
from tripmesh.streaming.job import StreamJob

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class OdTableStream(StreamJob):
    """Assigns zones to incoming legs and appends them to `od_table`, partitioned by flow."""

    def __init__(self, spark: SparkSession, output: str, index: ZoneIndex) -> None:
        super().__init__(spark, output)
        self._index = index

    def result(self) -> DataFrame:
        schema = f"{schemas.LEGS_SCHEMA}, {schemas.ZONE_PAIR_FIELDS}"
        od_table = self.spark.read.schema(schema).parquet(f"{self.output}/od_table")
        return od_table.select(
            "arrival_no", "flow", *schemas.LEG_COLUMNS, *schemas.ZONE_PAIR
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return _build_append_writer(
            od.assign_zones(stream, self._index), f"{self.output}/od_table"
        ).partitionBy("flow")


class DeduplicatedLegsStream(StreamJob):
    """Deduplicates records over the stream's full history and appends them to `legs`. Records without an id are all kept.

    State must never expire, so there is no watermark. The state has one row per distinct record with an id, and is
    kept on disk in RocksDB.
    """

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the RocksDB state store.

        A query copies the session config when it starts, so the override applies to this query only.
        """
        previous_provider = self.spark.conf.get(_STATE_STORE_PROVIDER_KEY)
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(stream, **trigger)
        finally:
            self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"flow string, {schemas.LEG_FIELDS}").parquet(
            f"{self.output}/legs"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        records = od.nan_to_null(stream).select("flow", *schemas.LEG_COLUMNS)
        with_id = records.filter("leg_id IS NOT NULL").mapInArrow(
            _deduplicate_per_batch, records.schema
        )
        return _build_append_writer(
            with_id.dropDuplicates().union(records.filter("leg_id IS NULL")),
            f"{self.output}/legs",
        )


class LatestRevisionsStream(StreamJob):
    """Upserts each leg's latest revision into `revisions`, tolerating out-of-order and duplicate arrivals."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._table = MergeOnReadTable(
            spark, f"{output}/revisions", schemas.LEG_REVISIONS_SCHEMA, "leg_id"
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._upsert)

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch has no newer revisions, so this is idempotent without checking `batch_id`.
        new_revisions = materialize(get_unapplied_revisions(self._table.read(), batch))
        if not new_revisions.isEmpty():
            self._table.replace(new_revisions)


class CsvIngestStream(StreamJob):
    """Ingests each CSV file that arrives under `<folder>/<flow>/` into `legs` once, quarantining invalid records."""

    def __init__(self, spark: SparkSession, output: str, folder: str) -> None:
        super().__init__(spark, output)
        self._folder = folder
        self._delivery = Delivery.in_folder(spark, folder)

    def deliveries(self, files_per_batch: int = 1_000) -> DataFrame:
        """Stream the input directory with one row per file. Each file must be under Spark's 2 GB limit per value."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        files = reader.text(self._folder, wholetext=True, recursiveFileLookup=True)
        return self._delivery.with_names(
            files.selectExpr(f"{normalized_path_sql()} AS path", "value AS csv_text")
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available files and publish `files_without_lines`, since Spark streams no rows for empty files."""
        summary = super().catch_up(stream)
        empty_files = (
            self._delivery.files()
            .drop("path")
            .join(
                self._lines().select("file_name", "flow").distinct(),
                ["file_name", "flow"],
                "left_anti",
            )
        )
        publish_table(
            extend(empty_files, reason="'no_lines'"),
            f"{self.output}/files_without_lines",
        )
        return summary

    def result(self) -> DataFrame:
        """Return the leg counts and the range of start time buckets for each ingested file."""
        return summarize(
            od.with_bucket(filter_accepted(self._lines())),
            ["file_name", "flow"],
            legs="count(*)",
            untimed_legs="count_if(bucket_utc IS NULL)",
            first_bucket_utc="min(bucket_utc)",
            last_bucket_utc="max(bucket_utc)",
        )

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(
            f"{leg_csv.VALIDATED_LINES_SCHEMA}, outcome string"
        ).parquet(f"{self.output}/legs")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = with_outcome(
            leg_csv.select_validated_lines(leg_csv.parse_files(stream))
        )
        return _build_append_writer(lines, f"{self.output}/legs").partitionBy("outcome")


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch statelessly before the shuffle, so heavily duplicated records do not cause skew."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer for Spark's Parquet file sink, whose metadata log provides exactly-once output."""
    return stream.writeStream.format("parquet").option("path", path)
