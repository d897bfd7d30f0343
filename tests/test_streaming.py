"""Tests that streaming jobs match batch results across restarts and replayed micro-batches."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_legs_df,
    make_random_legs,
    make_revision,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tripmesh import schemas
from tripmesh.operators import matrix, od
from tripmesh.sources.outputs import VersionedOutput
from tripmesh.streaming import counts, records
from tripmesh.streaming.job import read_parquet_stream

LEGS = make_random_legs(200, seed=8)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes rows to the input directory and runs a job on them as a newly started query."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_run(job, rows, schema=schemas.LEGS_SCHEMA):
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return job.catch_up(read_parquet_stream(spark, str(input_dir), schema))

    return write_and_run


def uncommit_last_batch(tmp_path):
    """Delete the last commit log entry to simulate a crash after the sink write, so that Spark replays the batch."""
    commits_dir = tmp_path / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink()


def run_with_restarts(job, feed, tmp_path):
    feed(job, LEGS[:120])
    uncommit_last_batch(tmp_path)
    feed(job, [])
    return feed(job, LEGS[120:])


@pytest.fixture(scope="module")
def od_rows(spark, town_index):
    return od.assign_zones(make_legs_df(spark, LEGS), town_index)


def test_od_table_stream_matches_batch(spark, town_index, od_rows, feed, tmp_path):
    job = records.OdTableStream(spark, str(tmp_path), town_index)
    assert_same_rows(run_with_restarts(job, feed, tmp_path), od_rows)


def test_deduplicates_only_legs_with_ids(spark, feed, tmp_path):
    rows = to_sorted_tuples(
        od.nan_to_null(make_legs_df(spark, LEGS)).drop("arrival_no")
    )
    expected = [
        *{row for row in rows if row[1] is not None},
        *(row for row in rows if row[1] is None),
    ]
    assert len(expected) < len(rows)
    assert_same_rows(
        run_with_restarts(
            records.DeduplicatedLegsStream(spark, str(tmp_path)), feed, tmp_path
        ),
        expected,
    )


def test_deduplication_keeps_one_rocksdb_state_row_per_distinct_record_with_id(
    spark, tmp_path
):
    make_legs_df(spark, LEGS).write.parquet(str(tmp_path / "inbox"))
    legs_stream = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.LEGS_SCHEMA
    )
    query = records.DeduplicatedLegsStream(spark, str(tmp_path)).start(
        legs_stream, availableNow=True
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == len(
        set(
            to_sorted_tuples(
                od.nan_to_null(make_legs_df(spark, LEGS))
                .drop("arrival_no")
                .dropna(subset="leg_id")
            )
        )
    )
    assert "rocksdbSstFileSize" in state_operator.customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_matrix_stream_matches_batch(spark, town_index, od_rows, feed, tmp_path):
    job = counts.MatrixStream(spark, str(tmp_path), town_index)
    assert_same_rows(
        run_with_restarts(job, feed, tmp_path),
        matrix.with_interval_labels(matrix.count_trips(od.trips(od_rows))),
    )
    assert job.untimed_legs().read().count() == sum(
        row[3] in (None, "unknown") for row in LEGS
    )


def test_rolling_demand_counts_trips_per_sliding_window(
    spark, town_index, od_rows, feed, tmp_path
):
    windows = [
        (
            trip.flow,
            trip.centroidid_o,
            trip.bucket_utc - timedelta(minutes=offset_minutes),
        )
        for trip in od.trips(od_rows).filter("flow != 'ext_int'").collect()
        for offset_minutes in (0, 15, 30, 45)
    ]
    expected = [
        (*key, n, windows.count(("int_ext", *key)))
        for key, n in Counter(row[1:] for row in windows).items()
    ]
    job = counts.RollingDemandStream(spark, str(tmp_path), town_index)
    assert_same_rows(run_with_restarts(job, feed, tmp_path), expected)


def test_closed_intervals_are_published_exactly_once(
    spark, town_index, od_rows, feed, tmp_path, stop
):
    def is_late(trip):
        prior_start_times = (
            row[3] for row in LEGS if row[1] == trip.flow and row[0] < trip.arrival_no
        )
        close_time = trip.bucket_utc + timedelta(minutes=75)
        return any(
            datetime.fromisoformat(time) >= close_time
            for time in prior_start_times
            if time not in (None, "unknown")
        )

    trips = od.trips(od_rows).collect()
    trip_counts = Counter(
        (trip.flow, trip.centroidid_o, trip.bucket_utc, is_late(trip)) for trip in trips
    )
    expected = [
        (*key, trip_counts[*key, False], trip_counts[*key, True])
        for key in {key[:3] for key in trip_counts}
    ]
    assert any(row[3] for row in expected) and any(row[4] for row in expected)

    job = counts.ClosedIntervalsStream(spark, str(tmp_path), town_index)
    feed(job, LEGS[:120])
    initially_published = set(to_sorted_tuples(job.published().read()))
    stop("open", lambda: feed(job, LEGS[120:]))
    feed(job, [])
    job.close_all()
    assert_same_rows(job.close_all(), expected)
    published = to_sorted_tuples(job.published().read())
    assert (
        initially_published
        and initially_published < set(published)
        and len({row[:3] for row in published}) == len(published)
    )


def test_out_of_order_batch_is_rejected(spark, town_index, feed, tmp_path):
    job = counts.ClosedIntervalsStream(spark, str(tmp_path), town_index)
    rows_before = to_sorted_tuples(feed(job, LEGS[120:]))
    with pytest.raises(Exception, match="legs must come in order"):
        feed(job, LEGS[:120])
    assert to_sorted_tuples(job.result()) == rows_before


def test_keeps_latest_revision_per_leg(spark, feed, tmp_path):
    job = records.LatestRevisionsStream(spark, str(tmp_path))
    latest = [
        make_revision(2, 1, hour=5, withdrawn=True),
        make_revision(4, 2, hour=1, time="t"),
    ]
    feed(
        job,
        [latest[0], make_revision(3, 2, hour=1, flow="int_int")],
        schemas.LEG_REVISIONS_SCHEMA,
    )
    assert_same_rows(
        feed(
            job,
            [make_revision(9, 1, hour=4), latest[1], latest[1]],
            schemas.LEG_REVISIONS_SCHEMA,
        ),
        latest,
    )
    assert_same_rows(feed(job, latest, schemas.LEG_REVISIONS_SCHEMA), latest)
    assert VersionedOutput(spark, str(tmp_path / "revisions")).note()["layers"] == {
        "v000001": 2,
        "v000002": 1,
    }


def test_csv_files_are_loaded_exactly_once(spark, tmp_path):
    flow_dir = tmp_path / "delivery" / "int_ext"
    flow_dir.mkdir(parents=True)
    job = records.CsvIngestStream(spark, str(tmp_path), str(flow_dir.parent))
    for file_name in ("first.csv", "resent.csv"):
        (flow_dir / file_name).write_text(
            ",".join(schemas.LEG_COLUMNS)
            + "\n1,2022-03-09 10:20:00,1,2,3,4\n2,,1,2,3,4\nx\n"
        )
        (flow_dir / "empty.csv").touch()
        summary_df = job.catch_up(job.deliveries())
    bucket = datetime(2022, 3, 9, 10, 15)
    assert_same_rows(
        summary_df,
        [
            (file_name, "int_ext", 2, 1, bucket, bucket)
            for file_name in ("first.csv", "resent.csv")
        ],
    )
    assert (
        spark.read.parquet(str(tmp_path / "legs"))
        .filter("reason = 'field_count'")
        .count()
        == 2
    )
    empty_files_df = spark.read.parquet(
        VersionedOutput(spark, str(tmp_path / "files_without_lines")).folder()
    )
    assert_same_rows(empty_files_df.select("file_name"), [("empty.csv",)])
