"""Streaming jobs that maintain demand counts. None of them drops late-arriving legs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmesh import schemas
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import matrix, od
from tripmesh.operators.demand import STARTS_IN_CITY
from tripmesh.operators.quality import with_latest_start
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.plans.stores import MatrixStore
from tripmesh.session import materialize, run_concurrently
from tripmesh.sources.outputs import (
    AppendOnlyTable,
    VersionedOutput,
    PartitionedTable,
    read_parquet_dirs,
)
from tripmesh.streaming.job import StreamJob


class _ZoneIndexedStream(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        output: str,
        index: ZoneIndex,
        clock: TimeBucketing = PACIFIC_BUCKETING,
    ) -> None:
        super().__init__(spark, output)
        self.index = index
        self.clock = clock


class MatrixStream(_ZoneIndexedStream):
    """Adds each micro-batch to the stored `matrix` and quarantines legs with invalid start times in `untimed_legs`.

    Legs can arrive arbitrarily late, so totals are stored in the table to avoid unbounded streaming state.
    """

    def result(self) -> DataFrame:
        return matrix.with_interval_labels(self._store().cells(), self.clock)

    def untimed_legs(self) -> AppendOnlyTable:
        """Return the table of legs whose start time cannot be parsed."""
        return AppendOnlyTable(
            self.spark, f"{self.output}/untimed_legs", schemas.LEGS_SCHEMA
        )

    def _store(self) -> MatrixStore:
        return MatrixStore(self.spark, f"{self.output}/matrix", self.index, self.clock)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def _add(self, legs: DataFrame, batch_id: int) -> None:
        store = self._store()
        if batch_id > store.progress().get("batch", -1):
            cells, _ = run_concurrently(
                self.spark,
                lambda: materialize(store.count(legs)),
                lambda: self.untimed_legs().append(
                    legs.filter(f"{self.clock.parse('start_time')} IS NULL"), batch_id
                ),
            )
            store.add(cells, batch=batch_id)


class RollingDemandStream(_ZoneIndexedStream):
    """Maintains `periods`: departures per city zone in one-hour windows that slide by one interval.

    The state has one row per zone and window, so it grows with time but not with the number of legs.
    """

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> PartitionedTable:
        schema = "centroidid bigint, period_start_utc timestamp_ntz, trips bigint, leaving_trips bigint"
        return PartitionedTable(
            self.spark,
            f"{self.output}/periods",
            schema,
            "trunc(date(period_start_utc), 'week')",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trips = od.trips(
            od.assign_zones(stream.filter(STARTS_IN_CITY), self.index), self.clock
        )
        periods = summarize(
            trips,
            [
                "centroidid_o",
                f"window(bucket_utc, '1 hour', '{self.clock.minutes} minutes') AS period",
            ],
            trips="count(*)",
            leaving_trips="count_if(flow = 'int_ext')",
        ).selectExpr(
            "centroidid_o AS centroidid",
            "period.start AS period_start_utc",
            "trips",
            "leaving_trips",
        )
        return periods.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        # Rows hold full totals rather than deltas, so replaying a batch is idempotent.
        table = self._table()
        updates = materialize(updates)
        weeks = table.partitions_of(updates)
        unchanged = table.read(weeks).join(
            updates, ["centroidid", "period_start_utc"], "left_anti"
        )
        table.replace(weeks, unchanged.unionByName(updates), batch=batch_id)


class ClosedIntervalsStream(_ZoneIndexedStream):
    """Appends each interval's origin counts to `published` once, and routes late-arriving legs to `late_legs`.

    A flow's interval closes when one of its legs arrives that starts an hour or more after the interval's
    end. Spark's watermark is shared by all flows and advances only between batches, so this job tracks its own
    per flow and per leg, which makes the result independent of batch boundaries. A flow's legs must arrive
    in `arrival_no` order: an out-of-order batch fails the stream before any of its rows are published.
    """

    _KEY = ("flow", "centroidid_o", "bucket_utc")
    _COUNTS = "flow string, centroidid_o bigint, bucket_utc timestamp_ntz, trips bigint"

    def published(self) -> AppendOnlyTable:
        """Return the table of counts for closed intervals."""
        return AppendOnlyTable(self.spark, f"{self.output}/published", self._COUNTS)

    def late_legs(self) -> AppendOnlyTable:
        """Return the table of OD rows for legs that arrived after their interval had closed."""
        schema = f"{schemas.LEGS_SCHEMA}, bucket_utc timestamp_ntz, {schemas.ZONE_PAIR_FIELDS}"
        return AppendOnlyTable(self.spark, f"{self.output}/late_legs", schema)

    def result(self) -> DataFrame:
        """Return published and late trip counts per flow, origin and interval."""
        late = (
            self.late_legs()
            .read()
            .filter(od.IS_ZONED)
            .selectExpr(*self._KEY, "0L AS trips", "1L AS late_trips")
        )
        combined = extend(self.published().read(), late_trips="0L").union(late)
        return summarize(
            combined, self._KEY, trips="sum(trips)", late_trips="sum(late_trips)"
        )

    def close_all(self) -> DataFrame:
        """Publish all intervals still open at the end of the feed and return the `result`."""
        state = self._open().note()
        if state.get("step", 1) % 2 == 0:
            delay = self._closing_delay()
            watermarks = {
                flow: str(datetime.fromisoformat(ts) + delay)
                for flow, ts in state["marks"].items()
            }
            self._close(
                self._open_counts(), watermarks, state["arrived"], state["step"] + 1
            )
        return self.result()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Batches use even step numbers, reserving the odd step after each for `close_all`.
        return stream.writeStream.foreachBatch(
            lambda legs, batch_id: self._advance(legs, 2 * batch_id)
        )

    def _advance(self, legs: DataFrame, step: int) -> None:
        state = self._open().note()
        if step <= state.get("step", -1):
            return
        watermarks = state.get("marks", {})
        max_arrivals = _get_max_arrival_by_flow(legs, state.get("arrived", {}))
        watermarked = extend(
            with_latest_start(legs, self.clock).filter("start_utc IS NOT NULL"),
            bucket_utc=self.clock.bucket("start_utc"),
            latest_utc=f"greatest(latest_utc, {_flow_watermark_sql(watermarks)})",
        )
        od_rows = materialize(
            od.assign_zones(watermarked, self.index).drop("start_utc")
        )
        is_late = self._is_closed("latest_utc")
        on_time = od_rows.filter(f"{od.IS_ZONED} AND NOT {is_late}").selectExpr(
            *self._KEY, "1L AS trips"
        )
        counts, new_watermarks, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                summarize(
                    self._open_counts().union(on_time), self._KEY, trips="sum(trips)"
                )
            ),
            summarize(od_rows, ["flow"], mark="string(max(latest_utc))").collect,
            lambda: self.late_legs().append(
                od_rows.filter(is_late).drop("latest_utc"), step
            ),
        )
        self._close(counts, watermarks | dict(new_watermarks), max_arrivals, step)

    def _close(
        self,
        counts: DataFrame,
        watermarks: dict[str, str],
        max_arrivals: dict[str, int],
        step: int,
    ) -> None:
        """Publish the intervals closed by the watermarks.

        The open counts are committed last, so an interrupted step is rerun in full.
        """
        is_closed = self._is_closed(_flow_watermark_sql(watermarks))
        with self._open().publish(
            {"step": step, "marks": watermarks, "arrived": max_arrivals}
        ) as folder:
            run_concurrently(
                self.spark,
                lambda: self.published().append(counts.filter(is_closed), step),
                lambda: counts.filter(f"NOT {is_closed}").write.parquet(folder),
            )

    def _is_closed(self, watermark_sql: str) -> str:
        return f"({watermark_sql} >= bucket_utc + INTERVAL {self._closing_delay().seconds} SECONDS)"

    def _closing_delay(self) -> timedelta:
        return timedelta(hours=1, minutes=self.clock.minutes)

    def _open(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.output}/open")

    def _open_counts(self) -> DataFrame:
        snapshot = self._open()
        return read_parquet_dirs(
            self.spark, [snapshot.folder()] if snapshot.exists() else [], self._COUNTS
        )


def _get_max_arrival_by_flow(
    legs: DataFrame, previous_max: dict[str, int]
) -> dict[str, int]:
    """Return each flow's highest `arrival_no` so far, raising if the batch does not strictly follow earlier ones."""
    arrival_ranges = summarize(
        legs, ["flow"], first="min(arrival_no)", last="max(arrival_no)"
    ).collect()
    for flow, first, _ in arrival_ranges:
        if flow in previous_max and first <= previous_max[flow]:
            raise ValueError(
                f"{flow}: arrival {first} came after arrival {previous_max[flow]}; legs must come in order"
            )
    return previous_max | {flow: last for flow, _, last in arrival_ranges}


def _flow_watermark_sql(watermarks: dict[str, str]) -> str:
    return f"{literal(watermarks, 'map<string,timestamp_ntz>')}[flow]"
