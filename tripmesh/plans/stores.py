"""Stored OD tables and matrices that are updated incrementally with late-arriving legs and revisions.

An update writes only the affected legs or daily partitions, and commits its progress atomically with the data.
Updates are therefore idempotent and safe to rerun after an interruption at any point.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tripmesh import schemas
from tripmesh.functions.sql import extend, summarize, collect_aggregates
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import matrix, od
from tripmesh.operators.lookup import salted_join
from tripmesh.operators.revisions import (
    IS_CURRENT,
    apply_revisions,
    get_latest_revisions,
)
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.session import materialize
from tripmesh.sources.outputs import (
    MAX_BROADCAST_KEYS,
    MergeOnReadTable,
    PartitionedTable,
)

_CELL_KEY = ["flow", *schemas.MATRIX_CELL_KEY]
_CELL_FIELDS = f"flow string, {schemas.ZONE_PAIR_FIELDS}, bucket_utc timestamp_ntz"
_CHANGES_SCHEMA = (
    f"{_CELL_FIELDS}, trips_before bigint, trips_after bigint, delta bigint"
)


def get_unapplied_revisions(applied: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each leg, unless it or a newer one has already been applied."""
    latest = materialize(get_latest_revisions(revisions))
    applied_versions = _filter_revised_legs(
        latest,
        applied.selectExpr("leg_id", "struct(revised_at, revision_id) AS applied"),
    )
    joined = latest.join(applied_versions, "leg_id", "left")
    return joined.filter(
        "applied IS NULL OR struct(revised_at, revision_id) > applied"
    ).drop("applied")


def _filter_revised_legs(revisions: DataFrame, df: DataFrame) -> DataFrame:
    """Semi-join `df` to materialized revisions on `leg_id`. Small key sets are broadcast to avoid a shuffle."""
    leg_ids = revisions.select("leg_id")
    if leg_ids.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(leg_ids), "leg_id", "left_semi")
    return salted_join(df, leg_ids, ["leg_id"], "left_semi")


class OdStore:
    """OD rows keyed by leg id. Each revised leg also has a version row, which remains as a tombstone after a delete."""

    _COLUMNS = (
        "arrival_no",
        "revision_id",
        "flow",
        "leg_id",
        "start_time",
        *schemas.ZONE_PAIR,
    )
    _SCHEMA = (
        "arrival_no bigint, revision_id bigint, flow string, leg_id bigint, start_time string, "
        f"{schemas.ZONE_PAIR_FIELDS}, revised_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str, index: ZoneIndex) -> None:
        self._table = MergeOnReadTable(spark, path, self._SCHEMA, "leg_id")
        self._index = index

    def rows(self) -> DataFrame:
        """Return the OD rows of the current legs."""
        return self._table.read().filter("revised_at IS NULL").select(*self._COLUMNS)

    def create(self, legs: DataFrame) -> None:
        """Initialize the table with the OD rows of the unrevised legs, unless it already exists."""
        if not self._table.exists():
            self._table.replace(self._zone(extend(legs, revision_id="bigint(NULL)")))

    def revise(self, legs: DataFrame, revisions: DataFrame) -> None:
        """Upsert or delete the rows of revised legs. `legs` supplies the values that a revision leaves unchanged."""
        unapplied = materialize(
            get_unapplied_revisions(
                self._table.read().filter("revised_at IS NOT NULL"), revisions
            )
        )
        if not unapplied.isEmpty():
            current_legs = apply_revisions(
                materialize(_filter_revised_legs(unapplied, legs)), unapplied
            ).filter(IS_CURRENT)
            version_rows = unapplied.select("leg_id", "revision_id", "revised_at")
            self._table.replace(
                self._zone(current_legs)
                .unionByName(version_rows, allowMissingColumns=True)
                .hint("rebalance")
            )

    def _zone(self, legs: DataFrame) -> DataFrame:
        return od.assign_zones(legs, self._index).select(*self._COLUMNS)


class MatrixStore:
    """Non-zero matrix cells, partitioned by flow and local date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: ZoneIndex,
        clock: TimeBucketing = PACIFIC_BUCKETING,
    ) -> None:
        partition_expr = f"concat(flow, '_', {clock.local_date('bucket_utc')})"
        self._table = PartitionedTable(
            spark,
            path,
            f"{_CELL_FIELDS}, trips bigint",
            partition_expr,
            **asdict(clock),
        )
        self._index = index
        self._clock = clock

    def cells(self) -> DataFrame:
        """Return all stored cells."""
        return self._table.read()

    def progress(self) -> dict:
        """Return the progress metadata recorded by committed updates."""
        return self._table.note()

    def count(self, legs: DataFrame) -> DataFrame:
        """Aggregate legs into cell counts without storing them."""
        return matrix.count_trips(
            od.trips(od.assign_zones(legs, self._index), self._clock)
        )

    def add(self, cells: DataFrame, **progress) -> None:
        """Add counts, which may be negative, to their daily partitions. `cells` must be stored or materialized."""
        partitions = self._table.partitions_of(cells)
        self._table.replace(
            partitions,
            _merge_cell_counts(self._table.read(partitions), cells),
            **progress,
        )

    def backfill(self, legs: DataFrame, cuts: Sequence[int] = ()) -> None:
        """Load the legs past the `arrival_no` high-water mark, committing a batch at each boundary in `cuts`."""
        max_arrival_no = collect_aggregates(legs, last="max(arrival_no)").last
        if max_arrival_no is None:
            return
        for batch_end in sorted(
            {min(cut, max_arrival_no) for cut in (*cuts, max_arrival_no)}
        ):
            if batch_end > self.progress().get("loaded_through", -math.inf):
                is_loaded = self._is_loaded()
                batch = legs.filter(f"arrival_no <= {batch_end} AND NOT ({is_loaded})")
                self.add(
                    materialize(self._count_load(legs.filter(is_loaded), batch)),
                    loaded_through=batch_end,
                )

    def revise(self, legs: DataFrame, revisions: DataFrame) -> DataFrame:
        """Recount only the revised legs, and return the cells changed by the last update that applied revisions."""
        applied = self._applied_revisions()
        unapplied = materialize(get_unapplied_revisions(applied, revisions))
        if not unapplied.isEmpty():
            affected_legs = materialize(
                _filter_revised_legs(unapplied, legs.filter(self._is_loaded()))
            )
            superseded = materialize(applied.join(unapplied, "leg_id", "left_semi"))
            deltas = self._recount(
                apply_revisions(affected_legs, superseded),
                apply_revisions(affected_legs, unapplied),
            )
            self._apply(
                materialize(deltas),
                applied.join(unapplied, "leg_id", "left_anti").unionByName(unapplied),
            )
        return self._table.read_attachment("changes", _CHANGES_SCHEMA)

    def manifest(self) -> DataFrame:
        """Return the size and time range of each stored partition (flow and local date)."""
        return summarize(
            self.cells(),
            ["flow", f"{self._clock.local_date('bucket_utc')} AS local_date"],
            cells="count(*)",
            zone_pairs="count(DISTINCT centroidid_o, centroidid_d)",
            intervals="count(DISTINCT bucket_utc)",
            trips="sum(trips)",
            first_bucket_utc="min(bucket_utc)",
            last_bucket_utc="max(bucket_utc)",
        )

    def _apply(self, deltas: DataFrame, active_revisions: DataFrame) -> None:
        """Commit the cell deltas and the applied revisions atomically, so that no revision is applied twice."""
        partitions = self._table.partitions_of(deltas)
        stored = self._table.read(partitions)
        changes = deltas.join(
            stored.withColumnRenamed("trips", "stored"), _CELL_KEY, "left"
        ).selectExpr(
            *_CELL_KEY,
            "nvl(stored, 0) AS trips_before",
            "nvl(stored, 0) + trips AS trips_after",
            "trips AS delta",
        )
        self._table.replace(
            partitions,
            _merge_cell_counts(stored, deltas),
            {"changes": changes, "revisions": active_revisions},
            revised=True,
        )

    def _is_loaded(self) -> str:
        high_water_mark = self.progress().get("loaded_through")
        return (
            "false" if high_water_mark is None else f"arrival_no <= {high_water_mark}"
        )

    def _count_load(self, loaded_legs: DataFrame, batch: DataFrame) -> DataFrame:
        """Compute the cell deltas for a batch, accounting for revisions applied before their legs arrived."""
        if "revised" not in self.progress():
            return self.count(batch)
        early_revisions = materialize(
            self._applied_revisions().join(batch, "leg_id", "left_semi")
        )
        same_id_legs = loaded_legs.join(early_revisions, "leg_id", "left_semi")
        return self._recount(
            apply_revisions(same_id_legs, early_revisions),
            apply_revisions(same_id_legs.unionByName(batch), early_revisions),
        )

    def _recount(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Compute the non-zero trip count delta per cell between two versions of a set of legs."""
        signed_legs = extend(before, sign="-1").unionByName(extend(after, sign="1"))
        trips = od.trips(
            od.assign_zones(signed_legs.filter(IS_CURRENT), self._index), self._clock
        )
        return matrix.count_trips(extend(trips, trips="trips * sign")).filter(
            "trips != 0"
        )

    def _applied_revisions(self) -> DataFrame:
        return self._table.read_attachment("revisions", schemas.LEG_REVISIONS_SCHEMA)


def _merge_cell_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    return matrix.count_trips(stored.unionByName(deltas)).filter("trips != 0")
