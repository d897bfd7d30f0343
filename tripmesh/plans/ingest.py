"""Ingestion of deliveries and archives. Invalid records are quarantined alongside the output, with a reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmesh.functions.numbers import whole_number
from tripmesh.functions.rings import BBOX_COLUMNS, bounding_box
from tripmesh.functions.sql import extend
from tripmesh.operators import quality, zone_shapes
from tripmesh.operators.ordering import with_row_number
from tripmesh.schemas import MATRIX_CELL_KEY, WEB_MERCATOR, WGS84, with_srid
from tripmesh.session import materialize, run_concurrently
from tripmesh.sources import leg_csv, matrix_csv, od_csv, shapefiles
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.outputs import (
    filter_accepted,
    publish_with_quarantine,
    publish_table,
)


class ZoneLayers(NamedTuple):
    """A `zones` table and its source `records` (file name, record number, `attributes`), keyed by `feature_id`."""

    zones: DataFrame
    records: DataFrame


def load_leg_csv(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `leg_csv.parse_files` or `parse_delivery` to `legs`, and return the accepted rows."""
    return filter_accepted(
        publish_with_quarantine(
            leg_csv.select_validated_lines(parsed), f"{output_dir}/legs"
        )
    ).drop("line")


def load_leg_shapefiles(files: DataFrame, output_dir: str) -> DataFrame:
    """Write leg shapefile records to `legs`, quarantining corrupt files, and return the accepted records."""
    return filter_accepted(
        publish_with_quarantine(shapefiles.read_legs(files), f"{output_dir}/legs")
    )


def screen_legs(legs: DataFrame, output_dir: str) -> DataFrame:
    """Write legs to `legs`, quarantining invalid ones, and return the violation count per data quality rule."""
    return quality.count_faults(
        publish_with_quarantine(
            quality.with_faults(legs), f"{output_dir}/legs", "size(faults) > 0"
        )
    )


def load_od_tables(archive: DataFrame, output_dir: str) -> DataFrame:
    """Cast zone ids to numbers, write the rows to `od_rows`, and return those with valid ids."""
    return filter_accepted(
        publish_with_quarantine(
            od_csv.coerce_zone_ids(archive), f"{output_dir}/od_rows"
        )
    ).select(*archive.columns)


def load_matrices(archive: DataFrame, output_dir: str) -> DataFrame:
    """Parse wide matrix files, write their cells to `cells`, and return the accepted ones."""
    cells = publish_with_quarantine(
        matrix_csv.parse_matrix_files(archive, ["run_id", "side"]),
        f"{output_dir}/cells",
    )
    return filter_accepted(cells).select(
        "run_id", "side", "line_no", "interval_no", *MATRIX_CELL_KEY, "dt_15", "trips"
    )


def load_zone_shapefiles(files: DataFrame, output_dir: str) -> DataFrame:
    """Write polygon records to `records`, with both raw rings and nested geometry, and return the accepted ones."""
    return filter_accepted(
        publish_with_quarantine(
            zone_shapes.with_geometry(shapefiles.read_zones(files)),
            f"{output_dir}/records",
        )
    )


def screen_zone_shapes(files: DataFrame, output_dir: str) -> DataFrame:
    """Write polygon records to `records`, quarantining invalid ones, and return all readable ones with a `status`."""
    records = materialize(shapefiles.read_zones(files))
    validated = zone_shapes.with_validation_status(records.filter("reason IS NULL"))
    all_records = validated.unionByName(
        records.filter("reason IS NOT NULL"), allowMissingColumns=True
    )
    return publish_with_quarantine(
        all_records, f"{output_dir}/records", "NOT status <=> 'ok'"
    ).filter("reason IS NULL")


def reproject_zone_shapefiles(files: DataFrame, output_dir: str) -> DataFrame:
    """Reproject records to EPSG:4326 and write them to `layer`, list `refused_files`, and return a per-record report."""
    records = materialize(zone_shapes.reproject(shapefiles.read_zones(files)))
    layer = with_srid(
        zone_shapes.with_geometry(records.filter("status != 'refused'")).drop("rings")
    )
    run_concurrently(
        files.sparkSession,
        lambda: publish_table(layer, f"{output_dir}/layer"),
        lambda: _publish_refused_files(files, (WGS84, WEB_MERCATOR), output_dir),
    )
    records_with_bbox = extend(records, **bounding_box("flatten(rings)"))
    return records_with_bbox.select(
        *zone_shapes.RECORD_KEY, "source_srid", "status", "n_points", *BBOX_COLUMNS
    )


def import_zone_layers(delivery: Delivery, output_dir: str) -> ZoneLayers:
    """Import each layer's polygon shapefiles as `zones` in EPSG:4326, and write their attributes to `zone_records`.

    Records are numbered by file name and position. Corrupt files, records in an unknown coordinate system and records
    with invalid rings are written to `zones_left_out` with a reason. Records with a null shape or id are kept.
    """
    # File names are not unique across layers, so prefix them with the layer during validation.
    files = extend(
        shapefiles.read_delivery(delivery), file_name="flow || '/' || file_name"
    )
    ring_checked = zone_shapes.with_ring_fault(
        materialize(shapefiles.read_zones(files))
    )
    unknown_crs_reason = (
        f"IF(srid IN ({WGS84}, {WEB_MERCATOR}), NULL, 'unknown_coordinate_system')"
    )
    validated = extend(
        ring_checked,
        layer="substring_index(file_name, '/', 1)",
        file_name="substr(file_name, instr(file_name, '/') + 1)",
        rings=zone_shapes.rings_to_wgs84_sql("srid"),
        reason=f"coalesce(reason, {unknown_crs_reason}, nullif(fault, 'null_shape'))",
    )
    validated = materialize(validated.drop("fault"))
    accepted = extend(
        validated.filter("reason IS NULL"), place="struct(file_name, record_no, layer)"
    )
    numbered = materialize(
        with_row_number(accepted, [], ["place"], "feature_id", max_groups=1)
    )
    zones = extend(
        zone_shapes.with_geometry(numbered),
        objectid=whole_number("attributes['OBJECTID']"),
    )
    records, _ = run_concurrently(
        delivery.spark,
        lambda: publish_table(
            numbered.select("feature_id", *zone_shapes.RECORD_KEY, "attributes"),
            f"{output_dir}/zone_records",
        ),
        lambda: publish_table(
            validated.filter("reason IS NOT NULL").drop("rings"),
            f"{output_dir}/zones_left_out",
        ),
    )
    zones = with_srid(
        zones.select("feature_id", "layer", "centroidid", "objectid", "geometry")
    )
    return ZoneLayers(publish_table(zones, f"{output_dir}/zones"), records)


def count_lot_trip_ends(
    files: DataFrame, legs: DataFrame, output_dir: str
) -> DataFrame:
    """Count leg starts and ends per lot with valid rings. Files not in EPSG:4326 are listed in `refused_files`."""
    records, _ = run_concurrently(
        files.sparkSession,
        lambda: materialize(
            shapefiles.read_zones(files.filter(f"nvl(srid, {WGS84}) = {WGS84}")).drop(
                "attributes"
            )
        ),
        lambda: _publish_refused_files(files, (WGS84,), output_dir),
    )
    return zone_shapes.count_leg_ends(
        materialize(zone_shapes.filter_valid_rings(records)), legs
    )


def _publish_refused_files(
    files: DataFrame, supported_srids: tuple[int, ...], output_dir: str
) -> None:
    unsupported_files = files.select("file_name", "srid").filter(
        f"srid NOT IN ({', '.join(map(str, supported_srids))})"
    )
    publish_table(unsupported_files, f"{output_dir}/refused_files")
