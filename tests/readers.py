"""Reference readers for the stored file tables, implemented independently of the library's readers."""

import csv
import struct
from itertools import pairwise

from tests.builders import read_parquet_rows
from tripmesh import schemas

BOM = "\N{BYTE ORDER MARK}"


def read_shapefile_records(data_dir, table_name):
    """Yield (file, record number, attributes, shape type, rings), skipping deleted records and incomplete files."""
    for file in read_parquet_rows(data_dir, table_name):
        shp, dbf = file["shp"], file["dbf"]
        if not shp or not dbf:
            continue
        num_records, header_size, record_size = struct.unpack("<I2H", dbf[4:12])
        if (
            len(shp) < 2 * int.from_bytes(shp[24:28])
            or len(dbf) < header_size + num_records * record_size
        ):
            continue
        field_sizes = {
            dbf[offset : offset + 11].strip(b"\0").decode(): dbf[offset + 16]
            for offset in range(32, header_size - 1, 32)
        }
        record_format = "c" + "".join(f"{size}s" for size in field_sizes.values())
        remaining = shp[100:]
        for record_no, (deletion_flag, *values) in enumerate(
            struct.iter_unpack(
                record_format, dbf[header_size:][: num_records * record_size]
            ),
            start=1,
        ):
            record_end = 8 + 2 * int.from_bytes(remaining[4:8])
            content = remaining[8:record_end]
            remaining = remaining[record_end:]
            num_parts = int.from_bytes(content[36:40], "little")
            points = list(
                struct.iter_unpack(
                    "<2d", content[44 + 4 * num_parts if num_parts else 4 :]
                )
            )
            part_starts = (
                struct.unpack_from(f"<{num_parts}i", content, 44)
                if num_parts
                else [0] * len(points)
            )
            rings = [
                points[start:end]
                for start, end in pairwise([*part_starts, len(points)])
            ]
            texts = (
                value.decode(
                    "utf-8" if file.get("cpg") == "UTF-8" else "latin-1", "replace"
                )
                for value in values
            )
            if deletion_flag != b"*":
                attributes = {
                    name: "" if "\ufffd" in text else text.strip(" ")
                    for name, text in zip(field_sizes, texts)
                }
                yield file, record_no, attributes, content[0], rings


def read_csv_legs(data_dir):
    """Parse the stored leg CSV files with Python's csv module and return the valid rows, sorted."""
    legs = []
    for file in read_parquet_rows(data_dir, "leg_csv_files"):
        header, *lines = (
            (file["csv_text"] or "").removeprefix(BOM).replace("\r\n", "\n").split("\n")
        )
        for line_no, line in enumerate(lines, start=2):
            try:
                fields = dict(
                    zip(*csv.reader([header, line], strict=True), strict=True)
                )
                leg_id, start_time, *raw_coordinates = (
                    fields[name] or None for name in schemas.LEG_COLUMNS
                )
                coordinates = [
                    float(text) if text and text != "NaN" else None
                    for text in raw_coordinates
                ]
                legs.append(
                    (
                        file["file_name"],
                        line_no,
                        file["flow"],
                        leg_id and int(leg_id),
                        start_time,
                        *coordinates,
                    )
                )
            except (csv.Error, KeyError, ValueError):
                continue
    return sorted(legs)
