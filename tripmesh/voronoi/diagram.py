"""Build the exact Voronoi diagram of any number of sites, tile by tile.

A cell is final once the empty circumcircles at all its vertices lie inside its tile, because no site in
another tile can then affect it. Only cells along tile boundaries remain pending. They carry their neighbors
into the next pass, which uses fewer tiles and rotates them so that the boundaries fall elsewhere.

Tiling finalizes few cells when they are long and thin, as for sites along roads. Such sites are instead
partitioned by the triangulation of a random sample (Clarkson and Shor, 1989), which works for any cell shape.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.kernels.delaunay import (
    find_edge_conflicts,
    find_neighbour_pairs,
    compute_tile_cells,
)
from tripmesh.operators.lookup import salted_join
from tripmesh.schemas import require_columns
from tripmesh.session import materialize, get_parallelism
from tripmesh.voronoi.sites import with_tile

SITES_PER_TILE = 50_000

_RIDGES_TYPE = "array<struct<site_id:bigint,x:double,y:double,x1:double,y1:double,x2:double,y2:double>>"
_MIN_SITES_PER_TILE = 400
_ROTATION_PER_PASS = 0.6
_MIN_PROGRESS_RATIO = 0.1
# Sampling r sites yields subgroups of about 3 / r of a group, so with this many per tile most fit in one tile.
_SAMPLES_PER_TILE = 12
_MAX_SAMPLES = 20_000
_MIN_GROUP_SIZE_LIMIT = 24


def build_diagram(sites: DataFrame, sites_per_tile: int = SITES_PER_TILE) -> DataFrame:
    """Add a `ridges` column listing each distinct site's ridges in counter-clockwise order.

    A ridge has the neighbor's `site_id`, `x` and `y`, and runs from (x1, y1) to (x2, y2) with the site
    on its left. An endpoint at infinity is null. Cocircular sites can have zero-length ridges.
    """
    require_columns(sites.columns, ("site_id", "x", "y"), "the site table")
    pending = materialize(extend(sites, ridges=f"CAST(array() AS {_RIDGES_TYPE})"))
    pending_count = pending.count()
    min_tiles = min(
        get_parallelism(sites.sparkSession), pending_count // _MIN_SITES_PER_TILE
    )
    num_tiles = max(math.ceil(pending_count / sites_per_tile), min_tiles)
    finalized = []
    while num_tiles > 1:
        refined = materialize(
            _finalize_interior_cells(
                pending, num_tiles, len(finalized) * _ROTATION_PER_PASS
            )
        )
        finalized.append(refined.filter("is_final").drop("is_final"))
        pending = refined.filter("NOT is_final").drop("is_final")
        previous_count = pending_count
        pending_count = pending.count()
        num_tiles = math.ceil(pending_count / sites_per_tile)
        if pending_count > previous_count * (1 - _MIN_PROGRESS_RATIO):
            break
    tiled = (
        with_tile(pending, num_tiles) if num_tiles > 1 else extend(pending, tile="0")
    )
    if num_tiles > 1:
        tiled = _with_neighbor_candidates(
            tiled, max(sites_per_tile, _MIN_GROUP_SIZE_LIMIT)
        )
    remaining_cells = _group_by_tile(tiled, num_tiles).applyInArrow(
        lambda tile: compute_tile_cells(tile.drop_columns("tile")),
        pending.schema.toDDL(),
    )
    return reduce(DataFrame.unionByName, finalized, materialize(remaining_cells))


def _finalize_interior_cells(
    cells: DataFrame, num_tiles: int, angle: float
) -> DataFrame:
    cos, sin = math.cos(angle), math.sin(angle)

    def refine_tile(tile: pa.Table) -> pa.Table:
        refined = compute_tile_cells(tile.drop_columns("tile"))
        return refined.append_column(
            "is_final", pa.array(_circumcircles_within_tile(refined, cos, sin))
        )

    rotated = extend(
        cells,
        u=f"x * {literal(cos)} + y * {literal(sin)}",
        v=f"y * {literal(cos)} - x * {literal(sin)}",
    )
    tiled = with_tile(rotated, num_tiles, "u", "v").drop("u", "v")
    return _group_by_tile(tiled, num_tiles).applyInArrow(
        refine_tile, f"{cells.schema.toDDL()}, is_final boolean"
    )


def _with_neighbor_candidates(cells: DataFrame, max_group_size: int) -> DataFrame:
    """Append to each cell's `ridges` a candidate set that includes all its neighbors among the given cells.

    A group of more than `max_group_size` sites is split into overlapping subgroups, so that any two neighbors
    share at least one of them. Each level shrinks the groups by a factor of up to several thousand.
    """
    members = cells.selectExpr("0L AS part", "site_id", "x", "y")
    small_groups = []
    while True:
        oversized = materialize(
            summarize(members, ["part"], size="count(*)").filter(
                f"size > {max_group_size}"
            )
        )
        small_groups.append(salted_join(members, oversized, ["part"], "left_anti"))
        if oversized.isEmpty():
            break
        members = materialize(
            _split_groups(
                materialize(salted_join(members, oversized, ["part"])), max_group_size
            )
        )

    groups = reduce(DataFrame.unionByName, small_groups).repartition(
        get_parallelism(cells.sparkSession), "part"
    )
    pairs = groups.groupBy("part").applyInArrow(
        _find_neighbor_pairs, "owner bigint, site_id bigint, x double, y double"
    )
    null_endpoints = ", ".join(
        f"double(NULL) AS {coord}" for coord in ("x1", "y1", "x2", "y2")
    )
    candidates = summarize(
        pairs, ["owner"], found=f"collect_set(struct(site_id, x, y, {null_endpoints}))"
    )
    joined = cells.join(
        candidates.withColumnRenamed("owner", "site_id"), "site_id", "left"
    )
    return extend(joined, ridges="concat(ridges, coalesce(found, array()))").select(
        *cells.columns
    )


def _split_groups(members: DataFrame, max_group_size: int) -> DataFrame:
    """Split groups into overlapping subgroups. Each task gets a group's full sample and one shard of its other sites."""
    num_shards = f"(size div {max_group_size} + 1)"
    sample_size = f"least({_SAMPLES_PER_TILE} * {num_shards}, {_MAX_SAMPLES})"
    with_sample_flag = extend(
        members, sampled=f"pmod(xxhash64(part, site_id), size) < {sample_size}"
    )
    sharded = extend(
        with_sample_flag,
        share=f"explode(IF(sampled, sequence(0, {num_shards} - 1), array(pmod(hash(site_id), {num_shards}))))",
    )
    grouped = sharded.repartition(
        get_parallelism(members.sparkSession), "part", "share"
    ).groupBy("part", "share")
    subgroups = grouped.applyInArrow(
        _split_group_shard,
        "part bigint, site_id bigint, x double, y double, a bigint, b bigint",
    )
    return subgroups.selectExpr("xxhash64(part, a, b) AS part", "site_id", "x", "y")


def _split_group_shard(sites: pa.Table) -> pa.Table:
    sites = sites.sort_by(
        [("sampled", "descending"), ("x", "ascending"), ("y", "ascending")]
    )
    num_samples = pc.sum(sites["sampled"]).as_py()
    if num_samples < 2:
        # Too few samples to split: keep the group intact and resample it under a new `part` key.
        site_idx, a, b = np.arange(len(sites)), *np.zeros((2, len(sites)), np.int64)
    else:
        site_idx, a, b = find_edge_conflicts(
            sites["x"].to_numpy(), sites["y"].to_numpy(), num_samples
        ).T
    conflicts = (
        sites.select(["part", "site_id", "x", "y"])
        .take(site_idx)
        .append_column("a", [a])
        .append_column("b", [b])
    )
    return conflicts.filter(
        (site_idx >= num_samples) | (sites["share"][0].as_py() == 0)
    )


def _find_neighbor_pairs(sites: pa.Table) -> pa.Table:
    sites = sites.select(["site_id", "x", "y"]).sort_by("site_id")
    owner_idx, neighbor_idx = find_neighbour_pairs(
        sites["x"].to_numpy(), sites["y"].to_numpy()
    ).T
    return sites.take(neighbor_idx).add_column(
        0, "owner", sites["site_id"].take(owner_idx)
    )


def _group_by_tile(cells: DataFrame, num_tiles: int) -> GroupedData:
    """Group cells by tile, with one partition for each tile id that `with_tile` can produce."""
    return cells.repartitionById(
        max(num_tiles + math.isqrt(num_tiles) - 1, 1), "tile"
    ).groupBy("tile")


def _circumcircles_within_tile(cells: pa.Table, cos: float, sin: float) -> np.ndarray:
    """Return a mask of the cells whose circumcircles all lie within the rotated bounding box of the tile's sites."""
    ridges = cells["ridges"].combine_chunks()
    cell_idx = pc.list_parent_indices(ridges).to_numpy()
    sites = np.column_stack([cells["x"], cells["y"]])
    vertices = np.column_stack(
        [ridges.flatten().field(name).to_numpy(False) for name in ("x1", "y1")]
    )
    radii = np.hypot(*(vertices - sites[cell_idx]).T)[:, None] + 1e-9

    rotation = np.array([[cos, -sin], [sin, cos]])
    sites = sites @ rotation
    vertices = vertices @ rotation
    in_bounds = (
        (vertices - radii > sites.min(axis=0)) & (vertices + radii < sites.max(axis=0))
    ).all(axis=1)
    return (np.bincount(cell_idx, minlength=len(cells)) > 0) & (
        np.bincount(cell_idx[~in_bounds], minlength=len(cells)) == 0
    )
