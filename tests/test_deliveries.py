"""Check that each delivered file is read once or rejected with a reason, and that jobs run end to end on raw files."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import (
    NOON_PACIFIC_IN_UTC,
    make_arrow_table,
    make_box,
    make_dbf_bytes,
    make_shp_bytes,
    table,
)
from tests.compare import assert_same_rows, connect_duckdb, published, to_sorted_tuples
from tests.readers import read_csv_legs, read_shapefile_records
from tripmesh import cli, schemas
from tripmesh.plans import ingest
from tripmesh.queries import files, jobs, matrices, sql, zoning
from tripmesh.sources import leg_csv, shapefiles
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.outputs import VersionedOutput

CSV_HEADER = ",".join(schemas.LEG_COLUMNS)
LONG_FILE_NAME = "東京都" * 100 + "/../%41.csv"


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def write_legs_csv(path, *legs):
    return write_file(
        path,
        "\n".join(
            [
                CSV_HEADER,
                *(
                    f"{leg_id},{NOON_PACIFIC_IN_UTC},1,{start},1,{end}"
                    for leg_id, start, end in legs
                ),
            ]
        ),
    )


def write_shapefile(path, shape_type, field, records):
    write_file(
        path.with_suffix(".DBF" if path.suffix.isupper() else ".dbf"),
        make_dbf_bytes([field], [[key] for key, _ in records]),
    )
    return write_file(path, make_shp_bytes(shape_type, [rings for _, rings in records]))


def strip(west, east):
    return [make_box(west, 0, east, 2)[::-1]]


def parse_accepted_legs(delivery):
    return (
        leg_csv.parse_delivery(delivery)
        .filter("line_no > 1")
        .select("file_name", "flow", "leg_id")
    )


def test_same_file_name_in_different_directories_is_read_separately(spark, tmp_path):
    names = [
        "march/int_int/legs.csv",
        "october/int_int/legs.csv",
        "int_ext/a/legs.csv",
        "int_ext/a%20b",
        "int_ext/a b",
    ]
    for leg_id, name in enumerate(names):
        write_legs_csv(tmp_path / "csv" / name, (leg_id, 1, 1))
    expected = [
        (name.removeprefix("int_ext/"), re.search("int_...", name)[0], i)
        for i, name in enumerate(names)
    ]
    assert_same_rows(
        parse_accepted_legs(Delivery.in_folder(spark, str(tmp_path / "csv"))), expected
    )

    for leg_id, name in enumerate(
        ["march/int_int/legs.shp", "october/int_int/legs.shp", "int_int/LEGS.SHP"]
    ):
        write_shapefile(tmp_path / "shapes" / name, 1, "leg_id", [(leg_id, [[(0, 0)]])])
    actual = shapefiles.read_legs(
        shapefiles.read_delivery(Delivery.in_folder(spark, str(tmp_path / "shapes")))
    )
    assert_same_rows(
        actual.select("flow", "leg_id", "reason"),
        [("int_int", leg_id, None) for leg_id in range(3)],
    )


def test_duplicate_paths_are_read_once_per_flow(spark, tmp_path):
    path_with_glob_chars = write_legs_csv(
        tmp_path / "in [1]" / "legs {a,b}*.txt", (1, 1, 1)
    )
    delivery = Delivery(
        spark,
        {
            "int_int": [
                path_with_glob_chars,
                path_with_glob_chars,
                str(tmp_path / "in [1]"),
            ],
            "ext_int": [path_with_glob_chars],
        },
    )
    assert_same_rows(
        parse_accepted_legs(delivery),
        [(path_with_glob_chars, "int_int", 1), (path_with_glob_chars, "ext_int", 1)],
    )
    with pytest.raises(ValueError, match="hidden"):
        parse_accepted_legs(
            Delivery(spark, {"int_int": [write_legs_csv(tmp_path / "_legs.csv")]})
        )


def test_unpacking_preserves_long_names_and_shapefiles_without_components(
    spark, tmp_path
):
    csv_files_df = table(
        spark,
        [(LONG_FILE_NAME, "int_int", f"{CSV_HEADER}\n7,t,1,1,1,1")],
        schemas.LEG_CSV_FILES_SCHEMA,
    )
    leg_csv.unpack_files(csv_files_df, str(tmp_path / "csv"))
    assert_same_rows(
        parse_accepted_legs(Delivery.in_folder(spark, str(tmp_path / "csv"))),
        [(LONG_FILE_NAME, "int_int", 7)],
    )

    shapefiles.unpack_files(
        table(
            spark,
            [(LONG_FILE_NAME, "int_ext", *[None] * 3)],
            schemas.LEG_SHAPEFILES_SCHEMA,
        ),
        str(tmp_path / "shp"),
    )
    actual = shapefiles.read_legs(
        shapefiles.read_delivery(Delivery.in_folder(spark, str(tmp_path / "shp")))
    )
    assert_same_rows(
        actual.select("file_name", "flow", "reason"),
        [(LONG_FILE_NAME, "int_ext", "shp_missing")],
    )


def test_od_and_rezone_commands_run_on_raw_files(spark, tmp_path):
    legs_path = write_legs_csv(
        tmp_path / "leaving.txt", (1, 1, 11), (2, 3, 11), (3, 3, 30)
    )
    internal_path = write_shapefile(
        tmp_path / "City.SHP",
        5,
        "CentroidID",
        [(1, strip(0, 2)), (2, strip(2, 4)), (3, [strip(0, 4)[0][:-1]])],
    )
    external_path = write_shapefile(
        tmp_path / "around [v2].shp",
        5,
        "CentroidID",
        [(9, strip(10, 12)), (8, strip(9, 13))],
    )
    cli.main(
        [
            "od",
            "--int-ext",
            legs_path,
            "--internal",
            internal_path,
            "--external",
            external_path,
            "--output",
            str(tmp_path / "old"),
        ]
    )

    def read_matrix_lines(run):
        part_files = sorted(
            Path(
                VersionedOutput(
                    spark, str(tmp_path / run / "int_ext_OD_col_15")
                ).folder()
            ).glob("part-*")
        )
        return "".join(part_file.read_text() for part_file in part_files).splitlines()[
            3:
        ]

    assert read_matrix_lines("old") == ["1,8,1", "1,9,1", "2,8,1", "2,9,1"]
    assert_same_rows(
        published(spark, tmp_path / "old/zones_left_out").select("record_no", "reason"),
        [(3, "open_ring")],
    )

    new_zones_path = write_shapefile(
        tmp_path / "redrawn.shp", 5, "CentroidID", [(5, strip(0, 40))]
    )
    layer_args = f"--internal {new_zones_path} --external {new_zones_path}"
    cli.main(
        f"rezone --earlier {tmp_path}/old --flows int_ext {layer_args} --output {tmp_path}/new".split()
    )
    expected_moves = [
        ("start", 1, 5, 1, 1.0),
        ("start", 2, 5, 2, 2.0),
        ("end", 8, 5, 2, 1.0),
        ("end", 9, 5, 2, 1.0),
        ("end", None, 5, 1, 1.0),
    ]
    assert_same_rows(
        published(spark, tmp_path / "new/zone_moves").drop("flow"), expected_moves
    )
    assert read_matrix_lines("new") == ["5,5,3"] and len(read_matrix_lines("old")) == 4


@pytest.mark.parametrize(
    ("areas", "used"), [([None, strip(0, 6), strip(0, 9)], [(2,)]), ([None], [])]
)
def test_zoning_command_runs_on_raw_files(spark, tmp_path, areas, used):
    legs_path = write_legs_csv(tmp_path / "legs.csv", (1, 1, 1), (2, 999, 1), (3, 3, 1))
    boundary_path = write_shapefile(
        tmp_path / "limits.shp", 5, "AreaName", [("area", rings) for rings in areas]
    )
    cli.main(
        [
            "zoning",
            "--int-int",
            legs_path,
            "--boundary",
            boundary_path,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        to_sorted_tuples(
            published(spark, tmp_path / "out/boundary_used").select("record_no")
        )
        == used
    )
    assert to_sorted_tuples(
        published(spark, tmp_path / "out/zones").select("centroidid")
    ) == ([(1,), (3,)] if used else [])
    assert to_sorted_tuples(
        published(spark, tmp_path / "out/legs_without_site").select("leg_id", "line_no")
    ) == [(2, 3)]


def test_empty_delivery_imports_no_zones(spark, tmp_path):
    assert ingest.import_zone_layers(Delivery(spark, {}), str(tmp_path)).zones.isEmpty()


def parse_int_or_none(text):
    return int(float(text)) if re.fullmatch(r"[+-]?\d+(\.0*)?", text or "") else None


def read_expected_records(data_dir, layers):
    """Return (feature id, layer, file name, record number, attributes, geometry) tuples using the reference reader."""
    records = []
    for file, record_no, fields, _, rings in read_shapefile_records(
        data_dir, "layer_shapefiles"
    ):
        crs_name = (file["prj"] or '"WGS 84"').split('"')[1]
        is_valid = all(
            len(ring) > 3
            and ring[0] == ring[-1]
            and not brute_force.crosses_itself(ring)
            for ring in rings
        )
        if crs_name == "WGS_1984_Web_Mercator_Auxiliary_Sphere":
            rings = [
                [
                    (
                        math.degrees(x / 6378137),
                        math.degrees(math.atan(math.sinh(y / 6378137))),
                    )
                    for x, y in ring
                ]
                for ring in rings
            ]
        elif crs_name not in ("GCS_WGS_1984", "WGS 84"):
            continue
        if is_valid and file["layer"] in layers:
            holes = [ring for ring in rings if brute_force.ring_area(ring) > 0]
            shells = [ring for ring in rings if ring not in holes]
            geometry = [
                [
                    shell,
                    *(
                        hole
                        for hole in holes
                        if brute_force.is_strictly_inside([shell], hole[0])
                    ),
                ]
                for shell in shells
            ]
            records.append(
                (file["file_name"], record_no, file["layer"], fields, geometry or None)
            )
    return [
        (feature_id, layer, file_name, record_no, *rest)
        for feature_id, (file_name, record_no, layer, *rest) in enumerate(
            sorted(records), start=1
        )
    ]


@pytest.fixture(scope="module")
def redrawn(data_dir):
    return read_expected_records(data_dir, ("internal", "external"))


@pytest.fixture
def redrawn_duck(data_dir, redrawn):
    """Return a DuckDB connection with the redrawn zoning registered as `zones`."""
    connection = connect_duckdb(data_dir)
    zones = [
        (feature_id, layer, parse_int_or_none(fields.get("CentroidID")), None, geometry)
        for feature_id, layer, _, _, fields, geometry in redrawn
    ]
    connection.register("zones", make_arrow_table(zones, schemas.ZONES_SCHEMA))
    return connection


def register_csv_legs(connection, data_dir):
    legs = read_csv_legs(data_dir)
    columns = dict(
        zip(["file_name", "line_no", "flow", *schemas.LEG_COLUMNS], zip(*legs))
    )
    connection.register("legs", pa.table({"arrival_no": range(len(legs)), **columns}))
    return connection


def test_imported_layers_match_reference_reader(spark, data_dir, redrawn):
    expected = []
    for *key, fields, geometry in redrawn:
        rings = [ring for polygon in geometry or [] for ring in polygon]
        counts = (
            len(geometry or []),
            len(rings) - len(geometry or []),
            sum(map(len, rings)),
        )
        area = geometry and float(brute_force.area(geometry))
        expected.append(
            (
                *key,
                parse_int_or_none(fields.get("CentroidID")),
                parse_int_or_none(fields.get("OBJECTID")),
                *counts,
                area,
            )
        )
    assert_same_rows(
        files.import_zone_layers(spark, data_dir).drop("centroid_x", "centroid_y"),
        expected,
        rel=1e-6,
    )


def test_od_job_on_raw_files_matches_duckdb(spark, data_dir, redrawn_duck):
    expected = register_csv_legs(redrawn_duck, data_dir).sql(
        f"""{sql.build_with_clause("trip_rows")}
        SELECT flow, centroidid_o, centroidid_d, bucket_utc, dt_15, count(*), min(objectid)
        FROM trip_rows GROUP BY ALL"""
    )
    assert_same_rows(jobs.od_job_from_plain_files(spark, data_dir), expected.fetchall())


def test_od_rows_are_enriched_with_zone_attributes(spark, data_dir, redrawn):
    connection = connect_duckdb(data_dir)
    attributes_by_id = {None: [None] * 5}
    connection.register(
        "zones",
        make_arrow_table(
            [
                (feature_id, layer, feature_id, None, rest[-1])
                for feature_id, layer, *rest in redrawn
            ],
            schemas.ZONES_SCHEMA,
        ),
    )
    for feature_id, *_, fields, _ in redrawn:
        names = (fields.get(name) or None for name in ("ZoneName", "District"))
        attributes_by_id[feature_id] = [
            feature_id,
            parse_int_or_none(fields.get("CentroidID")),
            *names,
            parse_int_or_none(fields.get("Households")),
        ]
    expected = [
        (*row[:3], *attributes_by_id[row[-2]], *attributes_by_id[row[-1]])
        for row in connection.sql(sql.build_statement("od_table")).fetchall()
    ]
    assert_same_rows(matrices.od_table_zone_attributes(spark, data_dir), expected)


def test_zone_moves_between_two_zonings(spark, data_dir, duck, redrawn_duck):
    zone_ids = defaultdict(lambda: (set(), set()))
    move_counts = Counter()
    weighted_counts = Counter()
    for version, connection in enumerate((duck, redrawn_duck)):
        for flow, objectid, *_, origin, destination in connection.sql(
            sql.build_statement("od_table")
        ).fetchall():
            zone_ids[flow, "start", objectid][version].add(origin)
            zone_ids[flow, "end", objectid][version].add(destination)
    for (flow, endpoint, _), ids_by_version in zone_ids.items():
        old_ids, new_ids = (ids - {None} or {None} for ids in ids_by_version)
        for key in (
            (flow, endpoint, old_id, new_id) for old_id in old_ids for new_id in new_ids
        ):
            move_counts[key] += 1
            weighted_counts[key] += 1 / len(old_ids) / len(new_ids)
    assert_same_rows(
        jobs.od_job_zoning_change(spark, data_dir),
        [(*key, move_counts[key], weighted_counts[key]) for key in move_counts],
    )


def test_voronoi_zoning_from_delivered_files(spark, data_dir):
    row_numbers_by_origin = defaultdict(list)
    for row_number, row in enumerate(
        (row for row in read_csv_legs(data_dir) if row[2] == "int_int"), start=1
    ):
        row_numbers_by_origin[row[6], row[5]].append(row_number)
    cells = zoning.voronoi_zoning_from_files(spark, data_dir).collect()
    assert all(
        (cell.site_id, cell.legs)
        == (
            row_numbers_by_origin[cell.x, cell.y][0],
            len(row_numbers_by_origin[cell.x, cell.y]),
        )
        for cell in cells
    )
    boundary = next(
        record[-1]
        for record in read_expected_records(data_dir, ["boundary"])
        if record[-1]
    )
    assert sum(cell.area for cell in cells) == pytest.approx(brute_force.area(boundary))
