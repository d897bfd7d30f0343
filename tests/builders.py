"""Builders for small synthetic test inputs."""

import math
import random
import struct
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmesh import schemas

NOON_PACIFIC_IN_UTC = "2022-03-09 20:00:00"


def make_arrow_table(rows, schema):
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_struct_array(
        pa.array([tuple(row) for row in rows], pa.struct(fields))
    )


def table(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_parquet_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def star(rng: random.Random, size=12):
    """Generate a concave ring with integer coordinates, so other lattice points often lie exactly on its boundary."""
    x = rng.randrange(-size, size)
    y = rng.randrange(-size, size)
    directions = [
        (dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if math.gcd(dx, dy) == 1
    ]
    rays = sorted(
        directions, key=lambda direction: math.atan2(direction[1], direction[0])
    )
    ring = [
        (x + dx * scale, y + dy * scale)
        for dx, dy in rays
        for scale in [rng.randint(1, size // 2)]
    ]
    return (ring + ring[:1])[:: rng.choice((1, -1))]


def geometry_to_coords(geometry):
    """Convert nested lists of point structs to nested lists of (x, y) tuples."""
    return (
        [geometry_to_coords(part) for part in geometry]
        if isinstance(geometry, list)
        else (geometry["x"], geometry["y"])
    )


def make_zones_df(spark, records):
    """Build a zones DataFrame from (layer, id, geometry) records, assigning feature ids from 1."""
    rows = [
        (feature_id, layer, zone_id, None, geometry)
        for feature_id, (layer, zone_id, geometry) in enumerate(records, start=1)
    ]
    return table(spark, rows, schemas.ZONES_SCHEMA)


def make_leg(
    arrival_no, start, end, time=NOON_PACIFIC_IN_UTC, flow="int_int", leg_id=-1
):
    """Build a `legs` row from two (x, y) points. `leg_id` defaults to the arrival number."""
    return (
        arrival_no,
        flow,
        arrival_no if leg_id == -1 else leg_id,
        time,
        start[1],
        start[0],
        end[1],
        end[0],
    )


def make_legs_df(spark, rows):
    return table(spark, rows, schemas.LEGS_SCHEMA)


def make_random_legs(count, seed=0):
    """Generate legs for the `town` fixture over two days.

    Includes late and duplicate rows, missing or invalid timestamps and coordinates, and points outside every zone.
    """
    rng = random.Random(seed)
    points = [
        (3, 3),
        (5, 1),
        (7, 2),
        (9, 3),
        (4, 2),
        (6.5, 6.5),
        (25, 5),
        (None, 1),
        (math.nan, 1),
    ]
    rows = []
    for i in range(count):
        start = datetime(2022, 11, 6) + timedelta(
            minutes=i * 2_000 / count - rng.choice([0, 0, 0, 70, 600])
        )
        time = rng.choice([f"{start:%Y-%m-%d %H:%M:%S}"] * 10 + [None, "unknown"])
        leg_id = rng.choice([i] * 8 + [None, 7])
        new_leg = make_leg(
            10 * i,
            *rng.choices(points, k=2),
            time,
            rng.choice(["int_int", *schemas.FLOWS]),
            leg_id,
        )
        rows.append(
            (new_leg[0], *rng.choice(rows)[1:])
            if rows and rng.random() < 0.1
            else new_leg
        )
    return rows


def make_revision(
    revision_id,
    leg_id,
    hour,
    withdrawn=False,
    flow=None,
    time=None,
    start=(None, None),
    end=(None, None),
):
    return (
        leg_id,
        revision_id,
        datetime(2022, 12, 1, hour),
        withdrawn,
        flow,
        time,
        start[1],
        start[0],
        end[1],
        end[0],
    )


def make_shp_bytes(shape_type, shapes):
    """Build the contents of a .shp file. Each shape is None or a list of rings."""
    body = b""
    for record_number, rings in enumerate(shapes, start=1):
        points = b"".join(
            struct.pack("<2d", *point) for ring in rings or [] for point in ring
        )
        if rings is None:
            content = struct.pack("<i", 0)
        elif shape_type == 1:
            content = struct.pack("<i", 1) + points
        else:
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            content = (
                struct.pack(
                    f"<i32x2i{len(rings)}i",
                    shape_type,
                    len(rings),
                    len(points) // 16,
                    *ring_offsets,
                )
                + points
            )
        body += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def make_dbf_bytes(field_names, records, deleted=(), width=24):
    """Build the contents of a .dbf file with text fields. `deleted` lists 1-based record numbers to mark as deleted."""
    header = struct.pack(
        "<B3xI2H20x",
        3,
        len(records),
        33 + 32 * len(field_names),
        1 + width * len(field_names),
    )
    header += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", width)
            for name in field_names
        )
        + b"\r"
    )
    encoded_records = (
        (b"*" if record_number in deleted else b" ")
        + b"".join(str(value).encode().rjust(width) for value in record)
        for record_number, record in enumerate(records, start=1)
    )
    return header + b"".join(encoded_records) + b"\x1a"
