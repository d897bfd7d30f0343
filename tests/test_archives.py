"""Tests for reading and comparing archived OD tables and matrices."""

import math
from datetime import datetime

import pytest

from tests.builders import table
from tests.compare import assert_same_rows, published
from tripmesh import schemas
from tripmesh.plans import comparison, ingest
from tripmesh.plans.comparison import FlowFiles
from tripmesh.sources import matrix_csv, od_csv

MATRIX_HEADERS = ",,count,count\ndt_15,,2021-11-07 01:30:00-07:00,2021-11-07 01:30:00-08:00\nCentroidID_O,CentroidID_D,,\n"
FIRST = datetime(2021, 11, 7, 8, 30)
SECOND = datetime(2021, 11, 7, 9, 30)


def make_od_row(run, side, objectid, origin="1", destination="2", lng=-122.0):
    return (
        run,
        side,
        objectid,
        5,
        "t",
        37.0,
        lng,
        math.nan if side == "actual" else None,
        -122.0,
        origin,
        destination,
    )


@pytest.fixture(scope="module")
def od_archive(spark):
    rows = [
        *(
            make_od_row(1, "expected", 1),
            make_od_row(1, "actual", 1, " 1", "2.0", lng=-122.001),
        ),
        *(
            make_od_row(2, "expected", 1),
            make_od_row(2, "actual", 1, destination="7.5", lng=-122.002),
        ),
        *(
            make_od_row(2, "expected", 2),
            make_od_row(2, "actual", 2, destination="12"),
            make_od_row(2, "actual", 2),
        ),
        *[make_od_row(2, "expected", 3)] * 300,
        *[make_od_row(2, "actual", 3)] * 299,
        make_od_row(3, "actual", 1),
    ]
    return table(spark, rows, schemas.OD_ARCHIVE_SCHEMA)


def test_table_comparison_reports_differences_and_verdicts(spark, od_archive, tmp_path):
    expected_differences = [
        (2, 1, 1, "changed", "start_node_lng,centroidid_d"),
        (2, 2, 2, "extra", None),
        (2, 3, 300, "missing", None),
        (3, 1, 1, "extra", None),
    ]
    assert_same_rows(
        comparison.compare_archived_tables(od_archive, str(tmp_path)).differences,
        expected_differences,
    )
    expected_verdicts = [
        (1, 1, 1, 9, 9, 0, 0, "equal", True),
        (2, 302, 302, 9, 9, 3, 1, "rejected_rows", False),
        (3, 0, 1, 0, 9, 1, 0, "missing_side", False),
    ]
    assert_same_rows(published(spark, tmp_path / "verdicts"), expected_verdicts)


def test_compared_columns_and_tolerances_are_configurable(od_archive, tmp_path):
    differences = comparison.compare_archived_tables(
        od_archive, str(tmp_path), columns=["start_node_lng"], rtol=0.0
    )[0]
    assert_same_rows(
        differences.filter("kind = 'changed'"),
        [(run, 1, 1, "changed", "start_node_lng") for run in (1, 2)],
    )


def test_invalid_zone_ids_are_quarantined_with_raw_text(spark, od_archive, tmp_path):
    assert (
        ingest.load_od_tables(od_archive, str(tmp_path)).count()
        == od_archive.count() - 1
    )
    quarantined = published(spark, tmp_path / "od_rows").filter(
        "outcome = 'quarantined'"
    )
    assert_same_rows(
        quarantined.select("centroidid_d_text", "reason"), [("7.5", "bad_zone_id")]
    )
    with pytest.raises(schemas.SchemaError, match="leg_id"):
        ingest.load_od_tables(od_archive.drop("leg_id"), str(tmp_path))


def test_od_csv_parses_standard_and_edge_case_numbers(spark, tmp_path):
    # Synthetic lines that deliberately cover edge cases.
    expected_by_line = {
        "1,5,t,37.5,-122.,3,4,7,": (37.5, 7, None),
        "2,5,t,,NaN,3,4, 7.0,8": (None, 7, None),
        "3,5,t,1e1,2,3,4,-7,8": (10.0, -7, None),
        f"4,5,t,1,2,3,4,{'9' * 19},8": (1.0, None, "bad_centroidid_o"),
        '5,5,t,"37,5",2,3,,7,8': (None, 7, "bad_start_node_lat"),
        "6,5,t,1d,2,3,4,7,8": (None, 7, "bad_start_node_lat"),
        "7,5,t,1,2,3,4,7.5,8": (1.0, None, "bad_centroidid_o"),
    }
    (tmp_path / "od.csv").write_text(
        "\n".join([",".join(schemas.OD_COLUMNS), *expected_by_line])
    )
    parsed = od_csv.read_od_csv(spark, str(tmp_path / "od.csv"))
    expected = [
        (objectid, *values)
        for objectid, values in enumerate(expected_by_line.values(), start=1)
    ]
    assert_same_rows(
        parsed.select("objectid", "start_node_lat", "centroidid_o", "reason"), expected
    )


def test_matrix_lines_are_never_partially_accepted(spark):
    # Synthetic files that are deliberately malformed.
    csv_texts = {
        "mixed": (
            MATRIX_HEADERS
            + f"1.0,4,2,0\n1,4,3\n\n1,4,?,1\n1,4,1,{'9' * 20}\n1,4,1.5,1\n"
        ).replace("\n", "\r\n"),
        "no_headers": "1,4,2,0\n" * 5,
        "no_such_day": MATRIX_HEADERS.replace("11-07", "11-31") + "1,4,2,0",
        "null": None,
    }
    parsed = matrix_csv.parse_matrix_files(
        table(spark, csv_texts.items(), "file_name string, csv_text string"), []
    )
    cells = parsed.filter("reason IS NULL").select(
        "line_no", "interval_no", *schemas.MATRIX_CELL_KEY, "trips"
    )
    assert_same_rows(cells, [(4, 1, 1, 4, FIRST, 2), (4, 2, 1, 4, SECOND, 0)])
    rejected_lines = [
        ("mixed", 5, "field_count"),
        *(("mixed", line_no, "not_whole_numbers") for line_no in (7, 8, 9)),
    ]
    unreadable_files = [
        (name, 1, "unreadable_header") for name in csv_texts if name != "mixed"
    ]
    assert_same_rows(
        parsed.filter("reason IS NOT NULL").select("file_name", "line_no", "reason"),
        rejected_lines + unreadable_files,
    )


def test_matrix_comparison_reports_differences_and_verdicts(spark, tmp_path):
    single_interval_headers = (
        ",,count\ndt_15,,2021-11-07 01:30:00-07:00\nCentroidID_O,CentroidID_D,\n"
    )
    rows = [
        ("a", 1, "expected", MATRIX_HEADERS + "1,4,2,0\n1,5,1,1\n1,4,1,0"),
        ("b", 1, "actual", single_interval_headers + "1,4,3\n1,5,2\n2,2,0"),
        ("c", 2, "actual", None),
        *(
            (f"lost headers {side}", 3, side, f"1,4,{len(side)},0")
            for side in ("expected", "actual")
        ),
        *(
            (f"same junk {side}", 4, side, MATRIX_HEADERS + "1,4,2,0\n1,5,?,1")
            for side in ("expected", "actual")
        ),
        *(
            (f"sound {side}", 5, side, MATRIX_HEADERS + "1,4,2,0")
            for side in ("expected", "actual")
        ),
    ]
    expected_differences = [
        (1, 1, 4, SECOND, "missing_interval", 0, None),
        (1, 1, 5, FIRST, "changed", 1, 2),
        (1, 1, 5, SECOND, "missing_interval", 1, None),
        (1, 2, 2, FIRST, "extra_pair", None, 0),
    ]
    archive = table(spark, rows, schemas.MATRIX_ARCHIVE_SCHEMA)
    assert_same_rows(
        comparison.compare_archived_matrices(archive, str(tmp_path)).differences,
        expected_differences,
    )
    expected_verdicts = [
        (1, 2, 3, 2, 1, 4, 0, "different", False),
        (2, 0, 0, 0, 0, 0, 0, "missing_side", False),
        (3, 0, 0, 0, 0, 0, 0, "unreadable_file", False),
        (4, 1, 1, 2, 2, 0, 2, "rejected_rows", False),
        (5, 1, 1, 2, 2, 0, 0, "equal", True),
    ]
    assert_same_rows(published(spark, tmp_path / "verdicts"), expected_verdicts)


def test_malformed_file_fails_only_its_own_comparison(spark, tmp_path):
    od_text = ",".join(schemas.OD_COLUMNS) + "\n1,5,t,1,2,3,4,7,"
    matrix_text = MATRIX_HEADERS + "1,2,1,0\n2,1,0,1\n"
    # Synthetic files that are deliberately malformed.
    texts_by_flow = {
        "junk": (
            od_text + "seven\n2,5",
            MATRIX_HEADERS + "1,2,1,oops\n2,1,4.5,1\n 3,3,50,50\n",
        ),
        "half_missing": (od_text, None),
        "headless": ("1,5,t,1,2,3,4,7,", "1,2,1,0\n2,1,0,1\n"),
        "emptied": ("", matrix_text.replace("\n", "\r\n")),
        "actual": (od_text, matrix_text),
    }
    files_by_flow = {
        flow: FlowFiles.in_folder(str(tmp_path), flow) for flow in texts_by_flow
    }
    for flow in texts_by_flow:
        for path, text in zip(files_by_flow[flow], texts_by_flow[flow]):
            if text is not None:
                (tmp_path / path).write_text(text)
    actual_files = files_by_flow.pop("actual")
    verdicts = comparison.compare_flows(
        spark,
        files_by_flow,
        dict.fromkeys(files_by_flow, actual_files),
        str(tmp_path / "check"),
    )
    expected = {
        "junk": [(2, "rejected_rows"), (3, "rejected_rows")],
        "half_missing": [(0, "equal"), (0, "missing_side")],
        "headless": [(0, "unreadable_file")] * 2,
        "emptied": [(0, "unreadable_file"), (0, "equal")],
    }
    assert_same_rows(
        verdicts.select("flow", "artifact", "rejected", "reason", "passed"),
        [
            (flow, artifact, *outcome, outcome[1] == "equal")
            for flow in expected
            for artifact, outcome in zip(actual_files._fields, expected[flow])
        ],
    )
    assert ("1,2,1,oops",) in published(
        spark, tmp_path / "check/rejected_lines"
    ).select("line").collect()
