"""Voronoi sites: the distinct valid start points of legs within the city."""

import math

from pyspark.sql import DataFrame

from tripmesh.functions.points import is_valid_point
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators.ordering import with_block_id
from tripmesh.schemas import START_COLUMNS, require_columns

# Padding around the sites on a map, in degrees.
MAP_PADDING = 0.1

_IS_INTERNAL = "flow = 'int_int'"


def find_sites(legs: DataFrame) -> DataFrame:
    """Return one row per site with `site_id` (its lowest `arrival_no`), `x`, `y` and its `legs` count."""
    require_columns(legs.columns, START_COLUMNS, "the leg table")
    valid_legs = legs.filter(f"{_IS_INTERNAL} AND {is_valid_point(*START_COLUMNS)}")
    sites = summarize(
        valid_legs,
        [f"{START_COLUMNS[0]} AS x", f"{START_COLUMNS[1]} AS y"],
        site_id="min(arrival_no)",
        legs="count(*)",
    )
    return sites.select("site_id", "x", "y", "legs")


def find_legs_without_site(legs: DataFrame) -> DataFrame:
    """Return the legs within the city that have an invalid start point."""
    return legs.filter(f"{_IS_INTERNAL} AND NOT {is_valid_point(*START_COLUMNS)}")


def compute_site_extent(sites: DataFrame) -> DataFrame:
    """Return one row with the leg-weighted centre, padded map bounds and default `radius` for closing unbounded cells.

    The radius is twice the range of the combined x and y values.
    """
    return summarize(
        sites,
        [],
        n_points="coalesce(sum(legs), 0)",
        n_sites="count(*)",
        centre_x="sum(x * legs) / sum(legs)",
        centre_y="sum(y * legs) / sum(legs)",
        radius="2 * (max(greatest(x, y)) - min(least(x, y)))",
        **{f"min_{axis}": f"min({axis}) - {literal(MAP_PADDING)}" for axis in "xy"},
        **{f"max_{axis}": f"max({axis}) + {literal(MAP_PADDING)}" for axis in "xy"},
    )


def with_tile(
    sites: DataFrame, num_tiles: int, primary_axis: str = "x", secondary_axis: str = "y"
) -> DataFrame:
    """Add a `tile` column identifying a rectangular partition with at most about 1/`num_tiles` of the sites.

    The plane is split into strips on `primary_axis`, then each strip into tiles on `secondary_axis`. Tiles
    are numbered strip by strip. Each boundary between strips may add one tile beyond `num_tiles`.
    """
    sites_with_strip, _ = with_block_id(
        sites, primary_axis, math.isqrt(num_tiles), "strip"
    )
    sites_with_block, _ = with_block_id(
        extend(
            sites_with_strip, place=f"struct(strip, {secondary_axis}, {primary_axis})"
        ),
        "place",
        num_tiles,
        "block",
    )
    # A block that spans a strip boundary is split into two tiles.
    return extend(sites_with_block, tile="block + strip").drop(
        "strip", "place", "block"
    )
