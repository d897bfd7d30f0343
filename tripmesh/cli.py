"""Command-line interface."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmesh import schemas
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import od
from tripmesh.plans import ingest, zoning_job
from tripmesh.plans.comparison import FlowFiles
from tripmesh.plans.migration import change_zoning
from tripmesh.plans.od_job import OdJob
from tripmesh.plans.stores import MatrixStore
from tripmesh.queries.catalog import list_analyses
from tripmesh.session import build_session
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.outputs import publish_table
from tripmesh.sources.tables import read_validated_table
from tripmesh.streaming import counts, records
from tripmesh.streaming.job import read_parquet_stream

_LAYERS = ("internal", "external")
_COUNTING_STREAMS = {
    "matrix": counts.MatrixStream,
    "rolling-demand": counts.RollingDemandStream,
    "closed-intervals": counts.ClosedIntervalsStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    provided_options = {name for name, value in vars(options).items() if value}
    for alternatives in options.one_of:
        if sum(bool(provided_options & set(names)) for names in alternatives) != 1:
            choices = (
                " ".join(f"--{name.replace('_', '-')}" for name in names)
                for names in alternatives
            )
            parser.error(f"give either {' or '.join(choices)}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripmesh").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.run(spark, options).show(truncate=False)


def _run_od(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write each flow's OD table and demand matrix."""
    delivery = (
        Delivery.in_folder(spark, options.legs)
        if options.legs
        else _build_delivery(spark, options, schemas.FLOWS)
    )
    flows = options.flows or (schemas.FLOWS if options.legs else tuple(delivery.paths))
    expected_files = options.expected and {
        flow: FlowFiles.in_folder(options.expected, flow) for flow in flows
    }
    job = OdJob(spark, options.output, flows, _clock(options), expected_files)
    zones = options.zones or _build_delivery(spark, options, _LAYERS)
    input_format = options.format
    if options.legs and input_format in (None, "parquet"):
        return job.run_on_table(options.legs, zones)
    return (
        job.run_on_shapefiles(delivery, zones)
        if input_format == "shapefile"
        else job.run_on_csv_files(delivery, zones)
    )


def _run_rezone(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Move the OD tables and matrices of an earlier run to other zones."""
    previous_job = OdJob(spark, options.earlier, options.flows or schemas.FLOWS)
    od_table_paths = {
        flow: previous_job.files(flow).od_table for flow in previous_job.flows
    }
    zone_moves_df = change_zoning(
        spark,
        od_table_paths,
        options.zones or _build_delivery(spark, options, _LAYERS),
        options.output,
        _clock(options),
    )
    return publish_table(zone_moves_df, f"{options.output}/zone_moves")


def _run_update_matrix(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add newly arrived legs, and any corrections, to a store of daily matrices."""
    legs_df = read_validated_table(spark, options.legs, schemas.LEGS_SCHEMA)
    index = od.index_flow_zones(
        read_validated_table(spark, options.zones, schemas.ZONES_SCHEMA)
    )
    store = MatrixStore(spark, options.output, index, _clock(options))
    store.backfill(legs_df)
    if options.revisions:
        store.revise(
            legs_df,
            read_validated_table(
                spark, options.revisions, schemas.LEG_REVISIONS_SCHEMA
            ),
        )
    return store.manifest().orderBy("local_date", "flow", ascending=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a table current while Parquet files of legs arrive in a folder."""
    index = od.index_flow_zones(
        read_validated_table(spark, options.zones, schemas.ZONES_SCHEMA)
    )
    if options.table in _COUNTING_STREAMS:
        job = _COUNTING_STREAMS[options.table](
            spark, options.output, index, _clock(options)
        )
    else:
        job = records.OdTableStream(spark, options.output, index)
    legs_df = read_parquet_stream(spark, options.legs, schemas.LEGS_SCHEMA)
    if options.every:
        job.start(legs_df, processingTime=options.every).awaitTermination()
        return job.result()
    return job.catch_up(legs_df)


def _run_import_zones(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Make a zone table from polygon shapefiles."""
    delivery = (
        Delivery.in_folder(spark, options.shapefiles)
        if options.shapefiles
        else _build_delivery(spark, options, _LAYERS)
    )
    return (
        ingest.import_zone_layers(delivery, options.output)
        .zones.groupBy("layer")
        .count()
    )


def _run_zoning(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Make a zone table from the Voronoi cells of the start points."""
    if options.legs:
        return zoning_job.run_zoning(
            spark, options.legs, options.boundaries, options.output
        )
    deliveries = (
        _build_delivery(spark, options, [name]) for name in ("int_int", "boundary")
    )
    return zoning_job.run_zoning_on_files(*deliveries, options.output)


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made analysis and write its result as Parquet."""
    return publish_table(
        list_analyses()[options.name](spark, options.data),
        f"{options.output}/{options.name}",
    )


def _build_delivery(
    spark: SparkSession, options: argparse.Namespace, names: Sequence[str]
) -> Delivery:
    """Build a `Delivery` from the paths passed for the named flows or layers."""
    return Delivery(
        spark, {name: paths for name in names if (paths := getattr(options, name))}
    )


def _clock(options: argparse.Namespace) -> TimeBucketing:
    return TimeBucketing(options.minutes, options.time_zone, options.time_pattern)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripmesh", description="Origin-destination demand analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., DataFrame], *one_of: Sequence[Sequence[str]]
    ) -> argparse.ArgumentParser:
        """Register a subcommand. Each `one_of` entry lists option groups, exactly one of which must be used."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(run=handler, one_of=one_of)
        return subparser

    def add_path_options(
        subparser: argparse.ArgumentParser, names: Sequence[str], help_text: str
    ) -> None:
        for name in names:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                nargs="+",
                metavar="PATH",
                help=f"{help_text}, or folders of them",
            )

    zones_or_layers = (["zones"], _LAYERS)
    od_command = add_command("od", _run_od, (["legs"], schemas.FLOWS), zones_or_layers)
    rezone_command = add_command("rezone", _run_rezone, zones_or_layers)
    update_command = add_command("update-matrix", _run_update_matrix)
    stream_command = add_command("stream", _run_stream)
    for command in (od_command, rezone_command, update_command, stream_command):
        accepts_files = command in (od_command, rezone_command)
        if command is not rezone_command:
            command.add_argument(
                "--legs", required=not accepts_files, help="table of legs"
            )
        command.add_argument(
            "--zones",
            required=not accepts_files,
            help="table with the internal and external zones",
        )
        if accepts_files:
            add_path_options(
                command, _LAYERS, "instead of --zones: this layer's .shp files"
            )
            command.add_argument("--flows", nargs="+", choices=schemas.FLOWS)
        command.add_argument(
            "--minutes",
            type=int,
            default=PACIFIC_BUCKETING.minutes,
            help="length of an interval",
        )
        command.add_argument(
            "--time-zone",
            default=PACIFIC_BUCKETING.zone,
            help="time zone of labels and dates",
        )
        command.add_argument(
            "--time-pattern",
            help="Spark datetime pattern, if start times are not ISO text",
        )
    add_path_options(od_command, schemas.FLOWS, "instead of --legs: this flow's files")
    od_command.add_argument(
        "--expected",
        help="folder with <flow>_OD.csv and <flow>_OD_col_15.csv to compare with",
    )
    od_command.add_argument(
        "--format",
        choices=("parquet", "csv", "shapefile"),
        help="by default --legs is Parquet and a flow's files are CSV; otherwise --legs has one subfolder per flow",
    )
    rezone_command.add_argument(
        "--earlier", required=True, help="output folder of the earlier od command"
    )
    update_command.add_argument("--revisions", help="table of corrections")
    stream_command.add_argument("table", choices=("od-table", *_COUNTING_STREAMS))
    stream_command.add_argument(
        "--every",
        help="keep running at a pace like '1 minute'; by default, catch up once",
    )

    import_command = add_command(
        "import-zones", _run_import_zones, (["shapefiles"], _LAYERS)
    )
    import_command.add_argument(
        "--shapefiles", help="folder with one subfolder per layer"
    )
    add_path_options(
        import_command, _LAYERS, "instead of --shapefiles: this layer's .shp files"
    )

    tables_or_files = (["legs", "boundaries"], ["int_int", "boundary"])
    zoning_command = add_command(
        "zoning",
        _run_zoning,
        tables_or_files,
        (["legs"], ["int_int"]),
        (["boundaries"], ["boundary"]),
    )
    zoning_command.add_argument("--legs", help="table of legs")
    zoning_command.add_argument(
        "--boundaries", help="table whose lowest id is the city limits"
    )
    add_path_options(
        zoning_command,
        ["int_int"],
        "instead of --legs: CSV files of legs within the city",
    )
    add_path_options(
        zoning_command,
        ["boundary"],
        "instead of --boundaries: .shp files that begin with the city limits",
    )

    analyse_command = add_command("analyse", _run_analysis)
    analyse_command.add_argument(
        "name",
        choices=sorted(list_analyses()),
        metavar="name",
        help="one of: %(choices)s",
    )
    analyse_command.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    return parser
