"""Tests for ingesting leg CSV files from a table, a directory and a stream."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.builders import table
from tests.compare import assert_same_rows, connect_duckdb
from tests.readers import read_csv_legs
from tripmesh import schemas
from tripmesh.queries import files, jobs, sql, streams
from tripmesh.sources import leg_csv
from tripmesh.sources.delivery import Delivery

CSV_HEADER = ",".join(schemas.LEG_COLUMNS)
REORDERED_HEADER = (
    'end_node_lng,"leg_id",start_time,start_node_lat,start_node_lng,end_node_lat'
)
BOM = "\N{BYTE ORDER MARK}"

# Synthetic files with deliberately malformed content and special characters in their names.
EDGE_CASE_FILES = [
    (
        "a b%2F+é.csv",
        "int_int",
        f"{BOM}{CSV_HEADER},remark\r\n"
        f'1," t ", 1.5 ,NaN,"",-2,"say ""{"x" * 50_000}"", twice"\r\n'
        "\r\n"
        '2,t,1,1,1,1,"open\r\n'
        "3,t,1,1,1,1\r\n"
        f"{CSV_HEADER},remark\r\n"
        '4,t,"1,5",1,1,1,\r\n'
        "9223372036854775808,t,1,1,1,1,\r\n"
        ',"",,,,,経由',
    ),
    ("../_shuffled", "ext_int", f'{REORDERED_HEADER}\n4,5,"a""b",1,2,3\n'),
    ("short.csv", "int_int", "leg_id,start_time\n1,t\n"),
    ("short_again.csv", "int_ext", "leg_id,start_time\n1,t\n"),
    ("header.csv", "int_int", CSV_HEADER),
    ("mark.csv", "int_int", BOM),
    ("empty.csv", "int_int", ""),
    ("null.csv", "int_int", None),
]
EXPECTED_LEGS = [
    ("a b%2F+é.csv", 2, "int_int", 1, " t ", 1.5, None, None, -2.0),
    ("a b%2F+é.csv", 9, "int_int", None, None, None, None, None, None),
    ("../_shuffled", 2, "ext_int", 5, 'a"b', 1.0, 2.0, 3.0, 4.0),
]
EXPECTED_REJECTS = [
    *(
        ("a b%2F+é.csv", line_no, reason)
        for line_no, reason in enumerate(
            ["open_quote", "field_count", "bad_leg_id", "bad_coordinate", "bad_leg_id"],
            4,
        )
    ),
    *(
        (name, line_no, "missing_columns")
        for name in ("short.csv", "short_again.csv")
        for line_no in (1, 2)
    ),
    *((name, 1, "empty") for name in ("mark.csv", "empty.csv", "null.csv")),
]


@pytest.fixture(scope="module")
def odd_files(spark):
    return table(spark, EDGE_CASE_FILES, schemas.LEG_CSV_FILES_SCHEMA)


@pytest.fixture(params=["table", "folder"])
def parse(request, spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})

    def parse_via_directory(files_df):
        leg_csv.unpack_files(files_df, str(tmp_path / "delivery"))
        assert [path.name for path in tmp_path.iterdir()] == ["delivery"]
        return leg_csv.parse_delivery(
            Delivery.in_folder(spark, str(tmp_path / "delivery"))
        )

    return leg_csv.parse_files if request.param == "table" else parse_via_directory


def test_assigns_reject_reasons_to_malformed_lines_and_files(odd_files, parse):
    rows = leg_csv.select_validated_lines(parse(odd_files)).collect()
    assert_same_rows([row[:9] for row in rows if row.reason is None], EXPECTED_LEGS)
    assert_same_rows(
        [(row.file_name, row.line_no, row.reason) for row in rows if row.reason],
        EXPECTED_REJECTS,
    )
    assert '2,t,1,1,1,1,"open' in [row.line for row in rows]


def test_line_numbers_are_contiguous_across_chunks_and_splits(spark, parse):
    text = "\n".join(
        [CSV_HEADER, *(f"{line_no},t,1,2,3,4" for line_no in range(2, 6_000))]
    )
    parsed_df = parse(
        table(spark, [("long.csv", "int_int", text)], schemas.LEG_CSV_FILES_SCHEMA)
    ).filter("line_no > 1")
    rows = parsed_df.select("line_no", "leg_id").collect()
    assert sorted(rows) == [(line_no, line_no) for line_no in range(2, 6_000)]


def test_summarizes_edge_case_files(odd_files):
    expected = [
        ("a b%2F+é.csv", "ok", 7, 7, 2, 5, None),
        ("../_shuffled", "ok", 6, 1, 1, 0, None),
        ("short.csv", "missing_columns", 2, 1, 0, 1, None),
        ("short_again.csv", "missing_columns", 2, 1, 0, 1, "short.csv"),
        ("header.csv", "ok", 6, 0, 0, 0, None),
        *(
            (name, "empty", 0, 0, 0, 0, None)
            for name in ("mark.csv", "empty.csv", "null.csv")
        ),
    ]
    assert_same_rows(leg_csv.summarize_files(odd_files), expected)


@pytest.fixture(scope="module")
def delivered_legs(larger_dir):
    return read_csv_legs(larger_dir)


@pytest.fixture(scope="module")
def delivered_duck(larger_dir, delivered_legs):
    columns = dict(
        zip(
            ["file_name", "line_no", "flow", *schemas.LEG_COLUMNS], zip(*delivered_legs)
        )
    )
    connection = connect_duckdb(larger_dir)
    connection.register(
        "legs", pa.table({"arrival_no": range(len(delivered_legs)), **columns})
    )
    return connection


def test_parsed_legs_and_row_counts_match_reference_reader(
    spark, larger_dir, delivered_legs
):
    assert_same_rows(files.read_leg_csv(spark, larger_dir), delivered_legs)
    summary_df = files.leg_csv_shapes(spark, larger_dir).filter("accepted_rows > 0")
    assert_same_rows(
        summary_df.select("file_name", "accepted_rows"),
        Counter(row[0] for row in delivered_legs).items(),
    )


def test_od_job_from_csv_files_matches_duckdb(spark, larger_dir, delivered_duck):
    expected = delivered_duck.sql(f"""{sql.build_with_clause("trip_rows")}
        SELECT flow, centroidid_o, centroidid_d, bucket_utc, dt_15, count(*), min(objectid)
        FROM trip_rows GROUP BY ALL""")
    assert_same_rows(jobs.od_job_from_csv_files(spark, larger_dir), expected.fetchall())


def test_streaming_csv_ingest_matches_duckdb(spark, larger_dir, delivered_duck):
    expected = delivered_duck.sql(f"""{sql.build_with_clause("start_times")}
        SELECT file_name, flow, count(*), count(*) - count(bucket_utc), min(bucket_utc), max(bucket_utc)
        FROM legs LEFT JOIN start_times USING (start_time) GROUP BY ALL""")
    assert_same_rows(streams.stream_csv_ingest(spark, larger_dir), expected.fetchall())
