"""The main job, which builds each flow's OD table and demand matrix from legs and zones.

For each flow, the job publishes the following under its output folder:

    <flow>_OD           the nine-column OD table as CSV, sorted by OBJECTID
    <flow>_OD_col_15    the wide matrix as CSV
    <flow>_OD_counts    row counts of the written table per zone pair and interval (Parquet)
    <flow>_untimed      the rows whose start time cannot be parsed (Parquet)
    <flow>_check        differences from the expected files and verdicts, if expected files were provided

The `summary` is written last and marks the run as complete. Restarting an incomplete run on the same inputs
keeps the finished outputs and writes only the rest. Once a run is complete, a new run replaces all outputs.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from tripmesh import schemas
from tripmesh.functions.sql import (
    extend,
    create_local_df,
    summarize,
    collect_aggregates,
)
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import matrix, od
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.plans import ingest
from tripmesh.plans.comparison import FlowFiles, compare_flows
from tripmesh.session import materialize, run_concurrently
from tripmesh.sources import leg_csv, shapefiles
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.filesystem import HadoopDirectory
from tripmesh.sources.matrix_csv import write_matrix_csv
from tripmesh.sources.od_csv import read_od_tables_by_flow, write_od_csv
from tripmesh.sources.outputs import VersionedOutput, publish_table
from tripmesh.sources.tables import read_validated_table

log = logging.getLogger(__name__)

_COUNTS = (
    f"flow string, {schemas.ZONE_PAIR_FIELDS}, bucket_utc timestamp_ntz, "
    "untimed_objectid bigint, untimed_text string, trips bigint, first_objectid bigint"
)
_SUMMARY_SCHEMA = (
    "flow string, legs bigint, od_rows bigint, unzoned_rows bigint, untimed_rows bigint, "
    "trips bigint, zone_pairs bigint, intervals bigint, elapsed_s double"
)
_IS_CELL = f"{od.IS_ZONED} AND bucket_utc IS NOT NULL"

# Legs sorted by `objectid`, and the leg count per flow.
_NumberedLegs = tuple[DataFrame, dict[str, int]]


@dataclass(frozen=True)
class OdJob:
    """Writes the outputs of the selected flows to one folder, and reads the results back.

    Every `run_on_*` method accepts `zones` as a table path or a shapefile delivery, and returns the run summary.

    Attributes:
        output: Output folder. Also receives quarantined input records and the zones imported from shapefiles.
        expected: Expected files to compare the outputs with, for any subset of the flows. Mismatches are reported
            but do not fail the job.
    """

    spark: SparkSession
    output: str
    flows: Sequence[str] = schemas.FLOWS
    clock: TimeBucketing = PACIFIC_BUCKETING
    expected: Mapping[str, FlowFiles] | None = None

    def __post_init__(self) -> None:
        if not self.flows or not set(self.flows) <= set(schemas.FLOWS):
            raise ValueError(f"flows must be among {', '.join(schemas.FLOWS)}")

    def run_on_table(self, legs_path: str, zones: str | Delivery) -> DataFrame:
        """Run on a Parquet table of legs."""
        legs = read_validated_table(self.spark, legs_path, schemas.LEGS_SCHEMA)
        return self._run([legs_path], zones, lambda: od.number_and_count_legs(legs))

    def run_on_csv_files(self, delivery: Delivery, zones: str | Delivery) -> DataFrame:
        """Run on CSV files, numbering legs by file name and line number."""

        def read_legs() -> _NumberedLegs:
            legs = ingest.load_leg_csv(leg_csv.parse_delivery(delivery), self.output)
            return od.number_and_count_legs(
                extend(legs, arrival_no="struct(file_name, line_no)")
            )

        return self._run([delivery], zones, read_legs)

    def run_on_shapefiles(self, delivery: Delivery, zones: str | Delivery) -> DataFrame:
        """Run on leg shapefiles, numbering legs by file name and record number."""

        def read_legs() -> _NumberedLegs:
            legs = ingest.load_leg_shapefiles(
                shapefiles.read_delivery(delivery), self.output
            )
            return od.number_and_count_legs(
                extend(legs, arrival_no="struct(file_name, record_no)")
            )

        return self._run([delivery], zones, read_legs)

    def run_on_od_tables(
        self, table_paths: Mapping[str, str], zones: str | Delivery
    ) -> DataFrame:
        """Run on the per-flow OD tables of another run. Legs are deduplicated and keep their `objectid`."""

        def read_legs() -> _NumberedLegs:
            rows = read_od_tables_by_flow(self.spark, table_paths).drop(
                *schemas.ZONE_PAIR
            )
            legs = materialize(
                rows.repartitionByRange("flow", "objectid")
                .distinct()
                .sortWithinPartitions("objectid")
            )
            return legs, dict(summarize(legs, ["flow"], legs="count(*)").collect())

        return self._run(list(table_paths.values()), zones, read_legs)

    def files(self, flow: str) -> FlowFiles:
        """Return the paths to a flow's current CSV outputs."""
        return FlowFiles(
            self._output(f"{flow}_OD").folder(),
            self._output(f"{flow}_OD_col_15").folder(),
        )

    def written_matrix(self, flow: str) -> DataFrame:
        """Return the non-zero cells of a flow's wide matrix, read from the stored counts it was built from."""
        return matrix.with_interval_labels(
            self._counts(flow)
            .filter(_IS_CELL)
            .select(*schemas.MATRIX_CELL_KEY, "trips"),
            self.clock,
        )

    def written_tables(self) -> DataFrame:
        """Read the published OD tables of all the job's flows."""
        return self._tables(self.flows)

    def written_cells(self) -> DataFrame:
        """Return the matrix cells of all the job's flows, each with its lowest `objectid` as `first_objectid`."""
        cells = reduce(DataFrame.union, map(self._counts, self.flows)).filter(_IS_CELL)
        return matrix.with_interval_labels(
            cells.select("flow", *schemas.MATRIX_CELL_KEY, "trips", "first_objectid"),
            self.clock,
        )

    def _run(
        self,
        sources: Sequence[str | Delivery],
        zones: str | Delivery,
        read_legs: Callable[[], _NumberedLegs],
    ) -> DataFrame:
        start_time = time.monotonic()
        inputs = (
            HadoopDirectory(self.spark, source) if isinstance(source, str) else source
            for source in (*sources, zones)
        )
        run = {
            "run": self._output("summary").note().get("run", 0) + 1,
            "inputs": [source.fingerprint() for source in inputs],
            "clock": asdict(self.clock),
        }
        (legs, leg_counts), index = run_concurrently(
            self.spark, read_legs, lambda: od.index_flow_zones(self._zones(zones))
        )
        for flow in leg_counts.keys() - set(schemas.FLOWS):
            log.warning(
                "%d legs are in the unknown flow %s, and in no output",
                leg_counts[flow],
                flow,
            )
        flow_metrics = run_concurrently(
            self.spark,
            *(partial(self._run_flow, flow, legs, index, run) for flow in self.flows),
        )
        elapsed = time.monotonic() - start_time
        rows = [
            (flow, leg_counts.get(flow, 0), *metrics, elapsed)
            for flow, metrics in zip(self.flows, flow_metrics)
        ]
        return publish_table(
            create_local_df(self.spark, rows, _SUMMARY_SCHEMA),
            f"{self.output}/summary",
            note=run,
        )

    def _zones(self, zones: str | Delivery) -> DataFrame:
        if isinstance(zones, Delivery):
            return ingest.import_zone_layers(zones, self.output).zones
        return read_validated_table(self.spark, zones, schemas.ZONES_SCHEMA)

    def _run_flow(
        self, flow: str, all_legs: DataFrame, index: ZoneIndex, run: dict
    ) -> Row:
        """Write the flow's outputs that this run has not published yet, and return its row count metrics."""

        def publish_if_stale(suffix: str, write_fn: Callable[[str], None]) -> None:
            output = self._output(f"{flow}_{suffix}")
            if output.note() != run:
                with output.publish(run) as folder:
                    write_fn(folder)

        legs = all_legs.filter(f"flow = '{flow}'")
        publish_if_stale(
            "OD",
            lambda folder: write_od_csv(od.build_ordered_od_rows(legs, index), folder),
        )
        publish_if_stale(
            "OD_counts", self._count_rows(self._tables([flow])).write.parquet
        )

        counts = self._counts(flow)
        untimed = counts.filter("bucket_utc IS NULL").selectExpr(
            "untimed_objectid AS objectid",
            "untimed_text AS start_time",
            *schemas.ZONE_PAIR,
            "trips AS od_rows",
        )
        metrics, *_ = run_concurrently(
            self.spark,
            lambda: _summarize_row_counts(counts),
            lambda: publish_if_stale(
                "OD_col_15",
                lambda folder: write_matrix_csv(
                    counts.filter(_IS_CELL), folder, self.clock
                ),
            ),
            lambda: publish_if_stale("untimed", untimed.write.parquet),
        )
        log.info("%s: %s", flow, metrics.asDict())
        if self.expected and flow in self.expected:
            self._check(flow)
        return metrics

    def _count_rows(self, od_rows: DataFrame) -> DataFrame:
        """Count all rows in a single pass, grouping those with an unparseable start time separately for reporting."""
        untimed_keys = (
            f"IF(bucket_utc IS NULL, {column}, NULL) AS {alias}"
            for column, alias in (
                ("objectid", "untimed_objectid"),
                ("start_time", "untimed_text"),
            )
        )
        group_keys = ["flow", *schemas.MATRIX_CELL_KEY, *untimed_keys]
        return summarize(
            od.with_bucket(od_rows, self.clock),
            group_keys,
            trips="count(*)",
            first_objectid="min(objectid)",
        )

    def _check(self, flow: str) -> None:
        verdicts = compare_flows(
            self.spark,
            self.expected,
            {flow: self.files(flow)},
            f"{self.output}/{flow}_check",
        )
        for verdict in verdicts.collect():
            log.log(
                logging.INFO if verdict.passed else logging.WARNING,
                "%s",
                verdict.asDict(),
            )

    def _output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.output}/{name}")

    def _counts(self, flow: str) -> DataFrame:
        return self.spark.read.schema(_COUNTS).parquet(
            self._output(f"{flow}_OD_counts").folder()
        )

    def _tables(self, flows: Sequence[str]) -> DataFrame:
        return read_od_tables_by_flow(
            self.spark, {flow: self._output(f"{flow}_OD").folder() for flow in flows}
        )


def run_acceptance_check(
    spark: SparkSession,
    legs_path: str,
    zones_path: str,
    expected: Mapping[str, FlowFiles],
    output: str,
) -> DataFrame:
    """Run the flows that have files from an earlier workflow, and report whether each output's zoning matches."""
    job = OdJob(spark, output, tuple(expected))
    job.run_on_table(legs_path, zones_path)
    actual = {flow: job.files(flow) for flow in expected}
    return compare_flows(
        spark, expected, actual, f"{output}/acceptance", zones_only=True
    )


def _summarize_row_counts(counts: DataFrame) -> Row:
    metric_filters = {
        "od_rows": "true",
        "unzoned_rows": f"NOT ({od.IS_ZONED})",
        "untimed_rows": f"{od.IS_ZONED} AND bucket_utc IS NULL",
        "trips": _IS_CELL,
    }
    return collect_aggregates(
        counts,
        **{
            name: f"coalesce(sum(trips) FILTER (WHERE {condition}), 0)"
            for name, condition in metric_filters.items()
        },
        zone_pairs=f"count(DISTINCT centroidid_o, centroidid_d) FILTER (WHERE {_IS_CELL})",
        intervals=f"count(DISTINCT bucket_utc) FILTER (WHERE {_IS_CELL})",
    )
