"""Streaming jobs, run by replaying the stored tables in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.queries.inputs import Study
from tripmesh.session import run_concurrently, work_folder
from tripmesh.sources import leg_csv
from tripmesh.streaming import counts, records
from tripmesh.streaming.job import replay_as_stream

_REPLAY_BATCHES = 3


def stream_od_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the OD table by assigning zones to legs as they arrive."""
    legs, index = _prepare_stream_inputs(Study(spark, data_dir))
    return records.OdTableStream(
        spark, work_folder(spark, "live_od_table"), index
    ).catch_up(legs)


def stream_od_matrix_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the matrices of all flows from the leg stream, accepting arbitrarily late data."""
    legs, index = _prepare_stream_inputs(Study(spark, data_dir))
    return counts.MatrixStream(
        spark, work_folder(spark, "live_matrix"), index
    ).catch_up(legs)


def stream_closed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit origin demand once per 15-minute window, and report trips that arrived after their window closed."""
    legs, index = _prepare_stream_inputs(Study(spark, data_dir))
    job = counts.ClosedIntervalsStream(
        spark, work_folder(spark, "closed_intervals"), index
    )
    job.catch_up(legs)
    return job.close_all()


def stream_rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each internal zone's departures in one-hour windows that slide every 15 minutes."""
    legs, index = _prepare_stream_inputs(Study(spark, data_dir))
    return counts.RollingDemandStream(
        spark, work_folder(spark, "rolling_demand"), index
    ).catch_up(legs)


def stream_dedupe_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the leg stream by dropping records that were resent unchanged."""
    legs = _replay_table(Study(spark, data_dir), "legs", "arrival_no")
    return records.DeduplicatedLegsStream(
        spark, work_folder(spark, "first_sightings")
    ).catch_up(legs)


def stream_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each leg from a stream with duplicate and out-of-order revisions."""
    revisions = _replay_table(Study(spark, data_dir), "leg_revisions", "revision_id")
    return records.LatestRevisionsStream(
        spark, work_folder(spark, "latest_revisions")
    ).catch_up(revisions)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered CSV file exactly once and return a per-file summary of the resulting table."""
    delivery_dir = work_folder(spark, "delivery")
    num_files = leg_csv.unpack_files(
        Study(spark, data_dir)["leg_csv_files"], delivery_dir
    )
    job = records.CsvIngestStream(spark, work_folder(spark, "csv_ingest"), delivery_dir)
    return job.catch_up(job.deliveries(max(math.ceil(num_files / _REPLAY_BATCHES), 1)))


def _replay_table(study: Study, table: str, order_col: str) -> DataFrame:
    return replay_as_stream(
        study[table], order_col, work_folder(study.spark, "replay"), _REPLAY_BATCHES
    )


def _prepare_stream_inputs(study: Study) -> tuple[DataFrame, ZoneIndex]:
    return tuple(
        run_concurrently(
            study.spark, lambda: _replay_table(study, "legs", "arrival_no"), study.index
        )
    )
