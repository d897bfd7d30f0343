"""Tests for reading, validating, reprojecting and writing shapefiles."""

import math
import struct
import time
from collections import Counter

import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import (
    make_box,
    make_dbf_bytes,
    make_leg,
    make_legs_df,
    geometry_to_coords,
    make_shp_bytes,
    table,
    make_zones_df,
)
from tests.compare import assert_same_rows, connect_duckdb
from tests.readers import read_shapefile_records
from tripmesh import schemas
from tripmesh.plans import ingest
from tripmesh.queries import files, jobs, sql
from tripmesh.sources import shapefiles
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.outputs import VersionedOutput

SHELL = make_box(0, 0, 9, 9)[::-1]
HOLE = make_box(2, 2, 7, 7)
ISLAND = make_box(3, 3, 6, 6)[::-1]
POND = make_box(4, 4, 5, 5)
CIRCLE = [
    (math.cos(step * math.pi / 100), -math.sin(step * math.pi / 100))
    for step in [*range(200), 0]
]


def make_zone_file(file_name, records, srid=None, deleted=()):
    shapes = [rings for _, rings in records]
    ids = [[zone_id] for zone_id, _ in records]
    return (
        file_name,
        srid,
        make_shp_bytes(5, shapes),
        None,
        make_dbf_bytes(["CentroidID"], ids, deleted),
    )


def read_quarantined(spark, output_path):
    return spark.read.parquet(VersionedOutput(spark, str(output_path)).folder()).filter(
        "outcome = 'quarantined'"
    )


def test_loads_leg_records_and_quarantines_corrupt_files(spark, tmp_path):
    field_names = [
        "end_node00",
        "leg_id",
        "OBJECTID",
        "start_time",
        "start_node",
        "start_no00",
    ]
    dbf = make_dbf_bytes(
        field_names,
        [[4, 1, 9, "t", 1.5, -2], [0] * 6, ["***", "", 9, "", "", "x"]],
        deleted=[2],
    )
    shp = make_shp_bytes(3, [[[(0, 0), (1, 1)], [(2, 2), (3, 4)]], None, None])
    # All but the first file are deliberately corrupted.
    file_contents = {
        "good": (shp, dbf),
        "a": (shp[:-1], dbf),
        "b": (shp, dbf[:-9]),
        "c": (None, dbf),
        "d": (b"x" * 200, dbf),
    }
    rows = [
        (file_name, "int_int", shp, None, dbf)
        for file_name, (shp, dbf) in file_contents.items()
    ]
    legs_df = ingest.load_leg_shapefiles(
        table(spark, rows, schemas.LEG_SHAPEFILES_SCHEMA), str(tmp_path)
    )
    expected = [
        ("good", 1, "int_int", 1, "t", 1.5, -2.0, None, 4.0, "polyline", 4, 3.0, 4.0),
        (
            "good",
            3,
            "int_int",
            None,
            None,
            None,
            None,
            None,
            None,
            "none",
            0,
            None,
            None,
        ),
    ]
    assert_same_rows(legs_df, expected)
    expected_reasons = {
        "a": "shp_truncated",
        "b": "dbf_truncated",
        "c": "shp_missing",
        "d": "shp_malformed",
    }
    assert_same_rows(
        read_quarantined(spark, tmp_path / "legs").select("file_name", "reason"),
        expected_reasons.items(),
    )


def test_holes_are_assigned_to_smallest_enclosing_shell(spark, tmp_path):
    orphan_hole = make_box(20, 20, 21, 21)
    rows = [make_zone_file("f", [("7.0", [POND, SHELL, ISLAND, HOLE, orphan_hole])])]
    (record,) = ingest.load_zone_shapefiles(
        table(spark, rows, schemas.ZONE_SHAPEFILES_SCHEMA), str(tmp_path)
    ).collect()
    assert (record.centroidid, record.srid, record.attributes) == (
        7,
        4326,
        {"CentroidID": "7.0"},
    )
    assert geometry_to_coords(record.geometry) == [
        [SHELL, HOLE],
        [ISLAND, POND],
        [orphan_hole],
    ]


def test_detects_each_polygon_validation_error(spark, tmp_path):
    self_touching_ring = [*CIRCLE[:50], CIRCLE[150], *CIRCLE[51:]]
    cases = [
        (1, None, "null_shape"),
        (2, [SHELL, HOLE[:3]], "short_ring"),
        (2, [[], SHELL], "short_ring"),
        (3, [SHELL[:-1]], "open_ring"),
        (4, [[(0, 0), (1, 1), (1, 0), (0, 1), (0, 0)]], "self_crossing"),
        (5, [self_touching_ring], "self_crossing"),
        ("7.5", [SHELL], "no_id"),
        (1, [SHELL], "repeated_id"),
        (6, [[SHELL[0], *SHELL]], "ok"),
        (7, [CIRCLE], "ok"),
        (8, [[(1, 1)] * 40], "ok"),
    ]
    rows = [
        make_zone_file(
            "f", [case[:2] for case in cases] + [(8, [SHELL])], deleted=[len(cases) + 1]
        )
    ]
    validated_df = ingest.screen_zone_shapes(
        table(spark, rows, schemas.ZONE_SHAPEFILES_SCHEMA), str(tmp_path)
    )
    assert_same_rows(
        validated_df.select("record_no", "status"),
        enumerate((case[2] for case in cases), start=1),
    )
    assert read_quarantined(spark, tmp_path / "records").count() == 8


def test_dense_arc_between_long_edges_is_validated_in_near_linear_time(spark, tmp_path):
    def time_validation(num_points):
        ring = [
            (-100, -100),
            *(
                (math.cos(i / num_points), math.sin(i / num_points))
                for i in range(num_points)
            ),
            (-100, -100),
        ]
        self_crossing_ring = [*ring[:700], ring[701], ring[700], *ring[702:]]
        files_df = table(
            spark,
            [make_zone_file("arc", [(1, [ring]), (2, [self_crossing_ring])])],
            schemas.ZONE_SHAPEFILES_SCHEMA,
        )
        start_time = time.monotonic()
        assert_same_rows(
            ingest.screen_zone_shapes(files_df, str(tmp_path)).select("status"),
            [("ok",), ("self_crossing",)],
        )
        return time.monotonic() - start_time

    assert 16 * time_validation(2_000) > time_validation(32_000)


def test_reprojection_keeps_converts_or_rejects_by_srid(spark, tmp_path):
    open_ring = [(0, 0), (math.pi * 6378137, math.asinh(1) * 6378137)]
    rows = [
        make_zone_file(str(srid), [(1, [open_ring]), (2, None)], srid)
        for srid in (None, 3857, 2227)
    ]
    report_df = ingest.reproject_zone_shapefiles(
        table(spark, rows, schemas.ZONE_SHAPEFILES_SCHEMA), str(tmp_path)
    )
    expected = [
        ("None", 1, 4326, "kept", 2, 0.0, 0.0, *open_ring[1]),
        ("3857", 1, 3857, "converted", 2, 0.0, 0.0, 180.0, 45.0),
        ("2227", 1, 2227, "refused", 2, None, None, None, None),
    ]
    assert_same_rows(report_df, expected)
    layer_df = spark.read.parquet(
        VersionedOutput(spark, str(tmp_path / "layer")).folder()
    )
    assert layer_df.count() == 2 and layer_df.schema["geometry"].metadata == {
        "srid": 4326
    }


def test_counts_trip_ends_for_lots_of_very_different_sizes(spark, tmp_path):
    tiny_lot = make_box(1, 1, 1.0002, 1.0002)
    rows = [
        make_zone_file(
            "f",
            [
                (1, [SHELL, HOLE]),
                (2, [tiny_lot]),
                (3, [CIRCLE]),
                (4, [[(1, 1)] * 4]),
                (5, [SHELL[:-1]]),
            ],
        ),
        make_zone_file("metres", [(6, [SHELL])], srid=3857),
    ]
    tiny_lot_center = (1.0001, 1.0001)
    legs_df = make_legs_df(
        spark,
        [
            make_leg(1, tiny_lot_center, (5, 5)),
            make_leg(2, tiny_lot_center, (1, 1)),
            make_leg(3, (0, 0), (None, 1)),
        ],
    )
    counts_df = ingest.count_lot_trip_ends(
        table(spark, rows, schemas.ZONE_SHAPEFILES_SCHEMA), legs_df, str(tmp_path)
    )
    assert_same_rows(
        counts_df.select("centroidid", "starts", "ends"),
        [(1, 2, 1), (2, 2, 0), (3, 1, 0), (4, 0, 0)],
    )
    assert_same_rows(
        spark.read.parquet(
            VersionedOutput(spark, str(tmp_path / "refused_files")).folder()
        ),
        [("metres", 3857)],
    )


def test_zones_round_trip_through_multiple_shapefiles(spark, town, tmp_path):
    zones_df = town.filter("geometry IS NOT NULL AND centroidid IS NOT NULL")
    shapefiles.write_zones(
        zones_df, {"CentroidID": "centroidid"}, str(tmp_path / "export"), file_bytes=300
    )
    shp_paths = sorted((tmp_path / "export").rglob("*.shp"))
    assert len(shp_paths) > 2
    for path in shp_paths:
        shp = path.read_bytes()
        shx = path.with_suffix(".shx").read_bytes()
        for record_no, (offset, length) in enumerate(
            struct.iter_unpack(">2i", shx[100:]), start=1
        ):
            assert struct.unpack_from(">2i", shp, 2 * offset) == (record_no, length)

    def summarize(df):
        for row in df.collect():
            yield row.layer, row.centroidid, len(row.geometry), brute_force.area(
                geometry_to_coords(row.geometry)
            )

    delivery = Delivery.in_folder(spark, str(tmp_path / "export"))
    imported_df = ingest.import_zone_layers(delivery, str(tmp_path / "import")).zones
    assert_same_rows(summarize(imported_df), summarize(zones_df))
    assert imported_df.dtypes == make_zones_df(spark, []).dtypes


def parse_dbf_number(text):
    return float(text) if text.strip("*") else None


@pytest.fixture(scope="module")
def delivered_legs(larger_dir):
    return sorted(
        (
            *(file["file_name"], record_no, file["flow"]),
            parse_dbf_number(fields["leg_id"]) and int(fields["leg_id"]),
            fields["start_time"] or None,
            *(
                parse_dbf_number(fields[name])
                for name in ("start_node", "start_no00", "end_node_l", "end_node00")
            ),
            {0: "none", 1: "point", 3: "polyline"}[shape_type],
            sum(map(len, parts)),
            *(parts[-1][-1] if parts else (None, None)),
        )
        for file, record_no, fields, shape_type, parts in read_shapefile_records(
            larger_dir, "leg_shapefiles"
        )
    )


@pytest.fixture(scope="module")
def delivered_lots(larger_dir):
    """Return (file name, record number, SRID, zone ID, rings, status) for every polygon record."""
    records = [
        (
            file["file_name"],
            record_no,
            file["srid"] or 4326,
            int(float(raw_id)) if raw_id[:1].isdigit() else None,
            rings,
        )
        for file, record_no, fields, _, rings in read_shapefile_records(
            larger_dir, "zone_shapefiles"
        )
        for raw_id in [fields["CentroidID"]]
    ]
    id_counts = Counter((record[0], record[3]) for record in records)

    def get_status(file_name, zone_id, rings):
        checks = {
            "null_shape": not rings,
            "short_ring": any(len(ring) < 4 for ring in rings),
            "open_ring": any(ring[0] != ring[-1] for ring in rings),
            "self_crossing": any(map(brute_force.crosses_itself, rings)),
            "no_id": zone_id is None,
            "repeated_id": id_counts[file_name, zone_id] > 1,
        }
        return next((status for status, failed in checks.items() if failed), "ok")

    return [(*record, get_status(record[0], *record[3:])) for record in records]


def test_reads_delivered_leg_shapefiles(spark, larger_dir, delivered_legs):
    assert_same_rows(files.read_leg_shapefiles(spark, larger_dir), delivered_legs)


def test_od_job_on_delivered_leg_shapefiles_matches_duckdb(
    spark, larger_dir, delivered_legs
):
    columns = dict(zip(["flow", *schemas.LEG_COLUMNS], list(zip(*delivered_legs))[2:]))
    connection = connect_duckdb(larger_dir)
    connection.register(
        "legs", pa.table({"arrival_no": range(len(delivered_legs)), **columns})
    )
    expected = connection.sql(sql.build_statement("od_table")).fetchall()
    assert_same_rows(jobs.od_job_from_leg_shapefiles(spark, larger_dir), expected)


def test_reads_and_validates_delivered_zone_shapefiles(
    spark, larger_dir, delivered_lots
):
    expected_points = []
    for file_name, record_no, srid, zone_id, rings, _ in delivered_lots:
        if not rings:
            expected_points.append(
                (file_name, record_no, 0, 0, srid, zone_id, None, None, None)
            )
        for ring_no, ring in enumerate(rings, start=1):
            is_hole = (
                len(ring) >= 4
                and brute_force.ring_area(list(map(brute_force.exact, ring))) > 0
            )
            expected_points += [
                (
                    file_name,
                    record_no,
                    ring_no,
                    point_no,
                    srid,
                    zone_id,
                    is_hole,
                    *point,
                )
                for point_no, point in enumerate(ring, start=1)
            ]
    assert_same_rows(
        files.read_zone_shapefiles(spark, larger_dir), expected_points, rel=0
    )
    expected_statuses = [
        (file_name, record_no, zone_id, status)
        for file_name, record_no, _, zone_id, _, status in delivered_lots
    ]
    assert_same_rows(files.validate_zone_shapes(spark, larger_dir), expected_statuses)


def test_reprojects_delivered_zone_shapefiles(spark, larger_dir, delivered_lots):
    expected = []
    for file_name, record_no, srid, _, rings, _ in (
        lot for lot in delivered_lots if lot[4]
    ):
        x, y = zip(*(point for ring in rings for point in ring))
        if srid == 3857:
            x = [math.degrees(value / 6378137) for value in x]
            y = [
                math.degrees(2 * math.atan(math.exp(value / 6378137))) - 90
                for value in y
            ]
        status = {4326: "kept", 3857: "converted"}.get(srid, "refused")
        bounds = [None] * 4 if status == "refused" else [min(x), min(y), max(x), max(y)]
        expected.append((file_name, record_no, srid, status, len(x), *bounds))
    assert_same_rows(
        files.reproject_zone_shapefiles(spark, larger_dir), expected, rel=1e-12
    )


def test_counts_trip_ends_for_delivered_lots(
    spark, larger_dir, larger_duck, delivered_lots
):
    nodes = larger_duck.sql(f"""{sql.build_with_clause("leg_ends")}
        SELECT (x, y), count_if(endpoint = 'start'), count_if(endpoint = 'end')
        FROM leg_ends WHERE x + y IS NOT NULL GROUP BY ALL""").fetchall()
    expected = []
    for file_name, record_no, srid, zone_id, rings, status in delivered_lots:
        if srid == 4326 and status in ("ok", "no_id", "repeated_id"):
            west, east = min(map(min, rings)), max(map(max, rings))
            nodes_inside = [
                node
                for node in nodes
                if west < node[0] < east
                and brute_force.is_strictly_inside(rings, node[0])
            ]
            expected.append(
                (
                    file_name,
                    record_no,
                    zone_id,
                    sum(node[1] for node in nodes_inside),
                    sum(node[2] for node in nodes_inside),
                )
            )
    assert any(row[3] for row in expected)
    assert_same_rows(files.lot_trip_ends(spark, larger_dir), expected)
