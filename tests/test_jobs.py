"""Tests for the OD job's output files, restart behaviour and CLI."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import NOON_PACIFIC_IN_UTC, make_arrow_table, make_box, make_leg
from tests.compare import assert_same_rows, published
from tripmesh import cli, schemas
from tripmesh.operators import ordering
from tripmesh.operators.matrix import to_wide_csv_lines
from tripmesh.plans import od_job
from tripmesh.plans.comparison import FlowFiles, compare_flows
from tripmesh.plans.od_job import OdJob
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.matrix_csv import write_matrix_lines
from tripmesh.sources.outputs import VersionedOutput

# The last three start times are deliberate CSV edge cases: special characters, empty string and null.
LEGS = [
    make_leg(1, (3, 3), (7, 2), "2022-11-06 09:31:00"),
    make_leg(2, (9, 3), (3, 3), "2022-11-06 08:50:00"),
    make_leg(3, (3, 3), (4, 2), ' a "quoted",\nbroken time '),
    make_leg(4, (3, 3), (3, 3), ""),
    make_leg(5, (3, 3), (3, 3), None),
]
MATRIX_CSV = """,,count,count
dt_15,,2022-11-06 01:45:00-07:00,2022-11-06 01:30:00-08:00
CentroidID_O,CentroidID_D,,
1,4,0,1
1,12,0,1
12,1,1,0
"""
EXPECTED_SUMMARY = ("int_int", 5, 6, 1, 2, 3, 3, 2)


@pytest.fixture(scope="module")
def inputs(spark, town, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    pq.write_table(
        make_arrow_table(LEGS, schemas.LEGS_SCHEMA), input_dir / "legs.parquet"
    )
    town.write.parquet(str(input_dir / "zones.parquet"))
    return str(input_dir / "legs.parquet"), str(input_dir / "zones.parquet")


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory):
    job = OdJob(spark, str(tmp_path_factory.mktemp("output")), ["int_int", "ext_int"])
    return job, job.run_on_table(*inputs)


def read_part_files(directory):
    return [
        path.read_text(encoding="utf-8")
        for path in sorted(Path(directory).glob("part-*"))
    ]


def get_current_versions(spark, output_dir):
    return {
        path.name: Path(VersionedOutput(spark, str(path)).folder()).name
        for path in output_dir.iterdir()
    }


def test_writes_expected_output_files(spark, finished):
    job, summary_df = finished
    assert_same_rows(
        summary_df.drop("elapsed_s"), [EXPECTED_SUMMARY, ("ext_int", *[0] * 7)]
    )
    assert "".join(read_part_files(job.files("int_int").od_matrix)) == MATRIX_CSV

    rows = [
        row
        for text in read_part_files(job.files("int_int").od_table)
        for row in csv.DictReader(text.splitlines(True))
    ]
    assert list(rows[0]) == [
        "OBJECTID",
        *schemas.LEG_COLUMNS,
        "CentroidID_O",
        "CentroidID_D",
    ]
    assert [row["OBJECTID"] for row in rows] == list("112345")
    expected_times = [(row[0], row[3]) for row in LEGS]
    assert_same_rows(
        job.written_tables().select("objectid", "start_time").distinct(), expected_times
    )
    untimed_df = spark.read.parquet(
        VersionedOutput(spark, f"{job.output}/int_int_untimed").folder()
    )
    assert_same_rows(untimed_df.select("objectid", "start_time"), expected_times[2:])


def test_write_matrix_lines_matches_job_output(finished, tmp_path):
    cells_df = finished[0].written_cells()
    write_matrix_lines(
        to_wide_csv_lines(cells_df.union(cells_df.replace("int_int", "ext_int"))),
        str(tmp_path / "wide"),
    )
    assert [
        "".join(read_part_files(partition_dir))
        for partition_dir in (tmp_path / "wide").glob("flow=*")
    ] == [MATRIX_CSV] * 2


def test_rerun_resumes_interrupted_run_and_replaces_completed_run(
    spark, inputs, tmp_path, monkeypatch
):
    def write_then_fail(cells_df, output_dir, bucketing):
        cells_df.write.csv(output_dir)
        raise InterruptedError

    job = OdJob(spark, str(tmp_path), ["int_int"])
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(od_job, "write_matrix_csv", write_then_fail)
        job.run_on_table(*inputs)
    assert not VersionedOutput(spark, str(tmp_path / "int_int_OD_col_15")).exists()

    assert_same_rows(job.run_on_table(*inputs).drop("elapsed_s"), [EXPECTED_SUMMARY])
    resumed_versions = get_current_versions(spark, tmp_path)
    assert [
        name for name, version in resumed_versions.items() if version != "v000001"
    ] == ["int_int_OD_col_15"]

    assert_same_rows(job.run_on_table(*inputs).drop("elapsed_s"), [EXPECTED_SUMMARY])
    assert all(
        version > resumed_versions[name]
        for name, version in get_current_versions(spark, tmp_path).items()
    )
    assert "".join(read_part_files(job.files("int_int").od_matrix)) == MATRIX_CSV


def test_preserves_sentinel_date_buckets_and_computes_cut_points_once(
    spark, inputs, tmp_path, monkeypatch
):
    sentinel_legs = [
        make_leg(arrival_no, (3, 3), (3, 3), f"{year:04d}-01-01 00:00:00")
        for arrival_no, year in enumerate((1, 1753))
    ]
    pq.write_table(
        make_arrow_table(sentinel_legs, schemas.LEGS_SCHEMA), tmp_path / "legs"
    )
    calls = []
    original_cut_points = ordering.cut_points
    monkeypatch.setattr(
        ordering,
        "cut_points",
        lambda *args: calls.append(args) or original_cut_points(*args),
    )
    job = OdJob(spark, str(tmp_path / "output"))
    job.run_on_table(str(tmp_path / "legs"), inputs[1])
    assert len(calls) == 1
    assert_same_rows(
        job.written_matrix("int_int").select("bucket_utc"),
        [(datetime(year, 1, 1),) for year in (1, 1753)],
    )

    files_by_flow = {flow: job.files(flow) for flow in ("int_int", "int_ext")}
    assert_same_rows(
        compare_flows(
            spark, files_by_flow, files_by_flow, str(tmp_path / "check")
        ).select("reason"),
        [("equal",)] * 4,
    )


def test_rejects_invalid_inputs_before_writing(spark, inputs, town, tmp_path):
    pq.write_table(
        pq.read_table(inputs[0]).drop_columns("end_node_lat"), tmp_path / "narrow"
    )
    schemas.with_srid(town, 3857).write.parquet(str(tmp_path / "metres"))
    job = OdJob(spark, str(tmp_path / "output"))
    with pytest.raises(schemas.SchemaError, match="end_node_lat"):
        job.run_on_table(str(tmp_path / "narrow"), inputs[1])
    with pytest.raises(schemas.SchemaError, match="EPSG:3857"):
        job.run_on_table(inputs[0], str(tmp_path / "metres"))
    assert not (tmp_path / "output").exists()


def test_reports_comparison_results_without_failing_job(
    spark, inputs, finished, tmp_path, caplog
):
    expected_files = FlowFiles.in_folder(str(tmp_path), "int_int")
    header = read_part_files(finished[0].files("int_int").od_table)[0].partition("\n")[
        0
    ]
    Path(expected_files.od_table).write_text(
        f"{header}\n2,2,2022-11-06 08:50:00,3,9,3,3,12.0,1.0\n"
    )
    Path(expected_files.od_matrix).write_text(
        MATRIX_CSV.replace("\n12,1,", "\n12.0,1.0,")
    )

    output_dir = tmp_path / "output"
    cli_args = f"od --legs {inputs[0]} --zones {inputs[1]} --output {output_dir} --expected {tmp_path}"
    with caplog.at_level(logging.INFO, "tripmesh"):
        cli.main([*cli_args.split(), "--flows", "int_int", "ext_int"])
    comparison_df = spark.read.parquet(
        VersionedOutput(spark, f"{output_dir}/int_int_check/verdicts").folder()
    )
    expected_rows = [
        ("od_table", 1, 6, 9, 9, 5, 0, "different", False),
        ("od_matrix", 3, 3, 2, 2, 0, 0, "equal", True),
    ]
    assert_same_rows(comparison_df.drop("flow"), expected_rows)
    assert_same_rows(
        published(spark, output_dir / "ext_int_check/verdicts").select("reason"),
        [("missing_side",)] * 2,
    )
    assert "ext_int: the expected files cannot be read" in caplog.text
    assert VersionedOutput(spark, f"{output_dir}/summary").exists()


def test_logs_unknown_flow_directory(spark, inputs, tmp_path, caplog):
    for flow in ("int_int", "internal"):
        (tmp_path / "legs" / flow).mkdir(parents=True)
        (tmp_path / "legs" / flow / "a.csv").write_text(
            ",".join(schemas.LEG_COLUMNS) + f"\n1,{NOON_PACIFIC_IN_UTC},3,3,3,3"
        )
    job = OdJob(spark, str(tmp_path / "output"), ["int_int"])
    summary_df = job.run_on_csv_files(
        Delivery.in_folder(spark, str(tmp_path / "legs")), inputs[1]
    )
    assert_same_rows(summary_df.select("legs", "trips"), [(1, 1)])
    assert "1 legs are in the unknown flow internal" in caplog.text


def test_update_matrix_accepts_generated_voronoi_zones(spark, inputs, tmp_path):
    pq.write_table(
        make_arrow_table(
            [(1, "town", [[make_box(0, 0, 10, 4)]])], schemas.BOUNDARIES_SCHEMA
        ),
        tmp_path / "limits",
    )
    cli.main(
        f"zoning --legs {inputs[0]} --boundaries {tmp_path}/limits --output {tmp_path}/zoning".split()
    )
    cli.main(
        f"update-matrix --legs {inputs[0]} --zones {tmp_path}/zoning/zones --output {tmp_path}/store".split()
    )
    cells_df = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/store").folder() + "/rows"
    )
    assert_same_rows(
        cells_df.select(*schemas.ZONE_PAIR, "trips"), [(1, 2, 1), (2, 1, 1)]
    )


def test_cli_runs_analysis(spark, inputs, tmp_path):
    cli.main(
        [
            "analyse",
            "voronoi_sites",
            "--data",
            str(Path(inputs[0]).parent),
            "--output",
            str(tmp_path),
        ]
    )
    sites_df = spark.read.parquet(
        VersionedOutput(spark, str(tmp_path / "voronoi_sites")).folder()
    )
    assert_same_rows(sites_df, [(1, 3.0, 3.0, 4), (2, 9.0, 3.0, 1)])
