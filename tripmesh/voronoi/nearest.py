"""Nearest-site search with no distance limit, and the zoning operations built on it."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tripmesh.functions.sql import extend, literal, create_local_df, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.kernels.nearest import find_nearest_boxes
from tripmesh.operators import od
from tripmesh.operators.lengths import BOTH_ENDS_USABLE
from tripmesh.operators.lookup import salted_join
from tripmesh.schemas import COORDINATE_COLUMNS, END_COLUMNS, START_COLUMNS
from tripmesh.session import materialize, get_parallelism, run_concurrently
from tripmesh.voronoi.sites import find_sites, with_tile

# Sites whose distances differ by at most this many degrees are treated as equidistant.
TIE_TOLERANCE = 1e-12

# The tile index is broadcast; these two limits cap it at about a million rows of five numbers.
MAX_TILES = 16_384
_LANDMARKS_PER_TILE = 64


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    sites_per_tile: int = 50_000,
    points_per_task: int = 250_000,
) -> DataFrame:
    """Return the nearest `site_id` for each distinct point (`x`, `y`), breaking ties by lowest ID.

    Each point is compared only against tiles that may contain its nearest site. To mitigate skew,
    tiles matched by many points are replicated across several tasks.
    """
    spark = sites.sparkSession
    num_sites = sites.count()
    num_tiles = min(
        max(math.ceil(num_sites / sites_per_tile), get_parallelism(spark)), MAX_TILES
    )
    tiled_sites = materialize(with_tile(sites.select("site_id", "x", "y"), num_tiles))
    candidate_tiles = materialize(
        _find_candidate_tiles(
            points,
            tiled_sites,
            min(_LANDMARKS_PER_TILE * num_tiles / max(num_sites, 1), 1.0),
        )
    )

    shard_counts = broadcast(
        materialize(
            summarize(
                candidate_tiles,
                ["tile"],
                shards=f"int(ceil(count(*) / {points_per_task}))",
            )
        )
    )
    sharded_points = candidate_tiles.join(shard_counts, "tile").selectExpr(
        "x", "y", "tile", "pmod(hash(x, y), shards) AS shard"
    )
    replicated_sites = extend(
        tiled_sites.join(shard_counts, "tile"), shard="explode(sequence(0, shards - 1))"
    )
    sharded_points, replicated_sites = (
        df.repartition(get_parallelism(spark), "tile", "shard").groupBy("tile", "shard")
        for df in (sharded_points, replicated_sites)
    )
    nearest_per_tile = sharded_points.cogroup(replicated_sites).applyInArrow(
        _find_nearest_in_tile, "x double, y double, site_id bigint, apart double"
    )
    nearest_sites = extend(
        nearest_per_tile, least="min(apart) OVER (PARTITION BY x, y)"
    ).filter(f"apart <= least + {literal(TIE_TOLERANCE)}")
    return summarize(nearest_sites, ["x", "y"], site_id="min(site_id)")


def build_site_matrix(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Count trips within the city by origin site, site nearest to the destination, and time bucket."""
    timed_legs = od.filter_timed_legs(
        legs.filter(f"flow = 'int_int' AND {BOTH_ENDS_USABLE}"), bucketing
    )
    sites, route_counts = run_concurrently(
        legs.sparkSession,
        lambda: materialize(find_sites(legs)),
        lambda: materialize(
            summarize(timed_legs, [*COORDINATE_COLUMNS, "bucket_utc"], trips="count(*)")
        ),
    )
    origins = sites.select("x", "y", "site_id").toDF(*START_COLUMNS, "site_o")
    destinations = find_nearest_site(
        route_counts.select(*END_COLUMNS).toDF("x", "y").distinct(), sites
    ).toDF(*END_COLUMNS, "site_d")
    routes_with_sites = salted_join(
        materialize(salted_join(route_counts, origins, START_COLUMNS)),
        destinations,
        END_COLUMNS,
    )
    return summarize(
        routes_with_sites, ["site_o", "site_d", "bucket_utc"], trips="sum(trips)"
    )


def compute_centroidal_zones(
    sites: DataFrame, num_zones: int = 64, iterations: int = 10
) -> DataFrame:
    """Cluster sites into zones using leg-weighted k-means (Lloyd's algorithm), seeded with the busiest sites.

    Returns each `zone_no` with its final centre and its `sites` and `legs` counts from the last iteration.
    """
    sites = materialize(sites)
    busiest_sites = sites.orderBy(desc("legs"), "site_id").limit(num_zones).collect()
    centres = [
        (zone_no, site.x, site.y, 0, 0)
        for zone_no, site in enumerate(busiest_sites, start=1)
    ]
    for _ in range(iterations if centres else 0):
        compute_partial_sums = partial(
            _assign_to_centers, np.array([centre[1:3] for centre in centres])
        )
        cells = summarize(
            sites.mapInArrow(
                compute_partial_sums,
                "zone_no bigint, sum_x double, sum_y double, sites bigint, legs bigint",
            ),
            ["zone_no"],
            x="sum(sum_x) / sum(legs)",
            y="sum(sum_y) / sum(legs)",
            sites="sum(sites)",
            legs="sum(legs)",
        )
        updated_centres = {cell.zone_no: tuple(cell) for cell in cells.collect()}
        centres = [
            updated_centres.get(zone_no, (zone_no, x, y, 0, 0))
            for zone_no, x, y, *_ in centres
        ]
    return create_local_df(
        sites.sparkSession,
        centres,
        "zone_no int, x double, y double, sites bigint, legs bigint",
    )


def _assign_to_centers(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each site to its nearest centre and yield per-centre partial aggregates for each batch."""
    for batch in batches:
        x, y, leg_counts = (batch[name].to_numpy() for name in ("x", "y", "legs"))
        distances = np.sqrt(
            (x[:, None] - centres[:, 0]) ** 2 + (y[:, None] - centres[:, 1]) ** 2
        )
        zone_idx, group_idx = np.unique(
            np.argmax(
                distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE,
                axis=1,
            ),
            return_inverse=True,
        )
        weighted_sums = {
            "sum_x": np.bincount(group_idx, x * leg_counts),
            "sum_y": np.bincount(group_idx, y * leg_counts),
        }
        counts = {
            "sites": np.bincount(group_idx),
            "legs": np.bincount(group_idx, leg_counts).astype(int),
        }
        yield pa.record_batch({"zone_no": zone_idx + 1, **weighted_sums, **counts})


def _find_candidate_tiles(
    points: DataFrame, tiled_sites: DataFrame, landmark_fraction: float
) -> DataFrame:
    """Pair each point with every `tile` that may contain its nearest site.

    The tile index holds each tile's bounding box plus a sample of individual sites (landmarks). Landmarks
    bound the search distance so that most points match a single tile; the choice of sample does not
    affect which site is found.
    """
    bounding_boxes = summarize(
        tiled_sites,
        ["tile"],
        west="min(x)",
        south="min(y)",
        east="max(x)",
        north="max(y)",
    )
    landmarks = tiled_sites.sample(landmark_fraction, seed=0).select(
        "tile", "x", "y", "x", "y"
    )
    tile_index = tiled_sites.sparkSession.sparkContext.broadcast(
        np.column_stack(bounding_boxes.union(landmarks).toArrow().columns)
    )

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_idx, box_idx, _ = find_nearest_boxes(
                _to_coordinate_array(batch), tile_index.value[:, 1:], 2 * TIE_TOLERANCE
            )
            point_idx, tile_ids = np.unique(
                [point_idx, tile_index.value[box_idx, 0].astype(int)], axis=1
            )
            yield batch.take(point_idx).append_column(
                "tile", pa.array(tile_ids, pa.int32())
            )

    return points.select("x", "y").mapInArrow(
        assign_tiles, "x double, y double, tile int"
    )


def _find_nearest_in_tile(points: pa.Table, sites: pa.Table) -> pa.Table:
    point_idx, site_idx, distances = find_nearest_boxes(
        _to_coordinate_array(points),
        np.tile(_to_coordinate_array(sites), 2),
        TIE_TOLERANCE,
    )
    pairs = (
        points.select(["x", "y"])
        .take(point_idx)
        .append_column("site_id", sites["site_id"].take(site_idx))
    )
    return pairs.append_column("apart", pa.array(distances))


def _to_coordinate_array(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table["x"], table["y"]])
