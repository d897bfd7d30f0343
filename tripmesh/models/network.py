"""Graph models of trips between zones: PageRank centrality and community detection."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmesh.functions.sql import extend, literal, summarize, collect_aggregates
from tripmesh.models.iteration import bounded_iterations
from tripmesh.operators.matrix import pair_totals
from tripmesh.session import store

_RANK_TOLERANCE = 1e-10
_RANK_STEPS_PER_PASS = 6
_MIN_MODULARITY_GAIN = 1e-7
# Singleton communities mostly just form pairs, so the first merge happens after only this many rounds of moves.
_INITIAL_MOVES = 6


def compute_pagerank(
    trips: DataFrame, damping: float = 0.85, max_passes: int = 200
) -> DataFrame:
    """Compute the PageRank `score` of every zone in the graph of interzonal trips."""
    pairs = store(pair_totals(trips.filter("centroidid_o != centroidid_d")))
    damped_share = f"{literal(damping)} * trips / sum(trips) OVER (PARTITION BY centroidid_o) AS share"
    edges = store(
        pairs.selectExpr("centroidid_o AS centroidid", "centroidid_d", damped_share)
    )
    trip_ends = pairs.selectExpr(
        "stack(2, centroidid_o, trips, 0L, centroidid_d, 0L, trips) AS (centroidid, sent, got)"
    )
    zones = summarize(
        trip_ends,
        ["centroidid"],
        trips_out="sum(sent)",
        trips_in="sum(got)",
        previous="0D",
        score="1D",
    )

    for _ in bounded_iterations("the flow rank", max_passes):
        zones = store(zones)
        total_score, teleport_score, relative_change = collect_aggregates(
            zones,
            whole="sum(score)",
            jump=f"avg(score * IF(trips_out > 0, {literal(1 - damping)}, 1))",
            change="coalesce(sum(abs(score - previous)) / sum(score), 0)",
        )
        if relative_change <= _RANK_TOLERANCE:
            return extend(
                zones.drop("previous"),
                score=f"score / {literal(total_score, 'double')}",
            )
        scores = zones.select("centroidid", "score")
        teleports = zones.selectExpr(
            "centroidid", f"{literal(teleport_score)} AS score"
        )
        for _ in range(_RANK_STEPS_PER_PASS):
            contributions = edges.join(scores, "centroidid").selectExpr(
                "centroidid_d", "score * share"
            )
            scores = summarize(
                teleports.union(contributions), ["centroidid"], score="sum(score)"
            )
        zones = (
            zones.drop("previous")
            .withColumnRenamed("score", "previous")
            .join(scores, "centroidid")
        )


def detect_communities(
    trips: DataFrame, centroids: DataFrame, max_passes: int = 1_000
) -> DataFrame:
    """Group zones into high-modularity communities, each identified by its lowest zone id.

    Every zone starts in its own community. As in the Louvain method, zones are moved and communities merged until
    neither improves modularity. If a simple west/east split scores higher than the result, the search restarts from it.

    Args:
        centroids: `centroidid` and `centroid_x` of the zones.
    """
    symmetric_trips = trips.filter("centroidid_o != centroidid_d").selectExpr(
        "stack(2, centroidid_o, centroidid_d, centroidid_d, centroidid_o) AS (unit, neighbour)",
        "trips",
    )
    edges = store(summarize(symmetric_trips, ["unit", "neighbour"], trips="sum(trips)"))
    degrees = summarize(edges, ["unit"], degree="sum(trips)")
    zones = store(
        degrees.join(
            centroids.selectExpr("centroidid AS unit", "centroid_x"), "unit", "left"
        )
    )
    total_degree, median_x = collect_aggregates(
        zones, ends="double(sum(degree))", middle="median(centroid_x)"
    )
    search = _ModularitySearch(total_degree, max_passes)

    best = search.climb(edges, extend(zones, district="unit"))
    west_east_split = extend(
        zones, district=f"IF(centroid_x <= {literal(median_x)}, 0L, 1L)"
    )
    if search.assess(edges, west_east_split).modularity > best.modularity:
        best = search.climb(edges, west_east_split)
    community_ids = summarize(best.units, ["district"], community="min(unit)")
    return best.units.join(community_ids, "district").selectExpr(
        "unit AS centroidid",
        "degree AS trip_ends",
        "community",
        f"{literal(best.modularity)} AS modularity",
    )


class _CommunityAssignment(NamedTuple):
    """An assignment of nodes (zones or merged communities) to communities.

    Attributes:
        units: Each node's community (`district`), best alternative (`better`) and modularity `gain` from moving there.
        modularity: The modularity of the assignment.
        movers: The number of nodes whose gain exceeds the minimum.
        keenest: The node with the highest gain.
    """

    units: DataFrame
    modularity: float
    movers: int
    keenest: int | None


class _ModularitySearch(NamedTuple):
    """Local search that maximizes modularity. Only (node, community) pairs connected by trips are enumerated."""

    ends: float | None
    max_passes: int

    def climb(self, edges: DataFrame, zones: DataFrame) -> _CommunityAssignment:
        """Alternate between moving zones and merging communities until neither improves modularity."""
        for iteration in bounded_iterations(
            "the merging of districts", self.max_passes
        ):
            assignment = self.settle(
                edges, zones, None if iteration else _INITIAL_MOVES
            )
            coarse_edges = edges
            for endpoint in ("unit", "neighbour"):
                labelled_edges = coarse_edges.join(
                    assignment.units.selectExpr(f"unit AS {endpoint}", "district"),
                    endpoint,
                )
                coarse_edges = extend(labelled_edges, **{endpoint: "district"}).drop(
                    "district"
                )
            community_edges = summarize(
                coarse_edges.filter("unit != neighbour"),
                ["unit", "neighbour"],
                trips="sum(trips)",
            )
            communities = summarize(
                assignment.units, ["district", "district AS unit"], degree="sum(degree)"
            )
            merged = self.settle(store(community_edges), communities).units.selectExpr(
                "unit AS district", "district AS merged"
            )
            if not assignment.movers and merged.filter("district != merged").isEmpty():
                return assignment
            zones = extend(assignment.units.join(merged, "district"), district="merged")

    def settle(
        self, edges: DataFrame, nodes: DataFrame, max_rounds: int | None = None
    ) -> _CommunityAssignment:
        """Move nodes between communities until no move improves modularity or `max_rounds` is reached.

        Simultaneous moves can cancel each other out, so fewer nodes are sampled after a rejected round.
        """
        current = self.assess(edges, nodes)
        sample_fraction = 0.5
        for iteration in bounded_iterations("the moving of zones", self.max_passes):
            if not current.movers or iteration == max_rounds:
                return current
            is_sampled = f"pmod(xxhash64(unit, {iteration}), {current.movers}) < {int(sample_fraction * current.movers)}"
            should_move = f"gain > {literal(_MIN_MODULARITY_GAIN)} AND ({is_sampled} OR unit = {literal(current.keenest)})"
            candidate = self.assess(
                edges,
                extend(current.units, district=f"IF({should_move}, better, district)"),
            )
            if candidate.modularity > current.modularity + _MIN_MODULARITY_GAIN / 2:
                current = candidate
                sample_fraction = min(1.5 * sample_fraction, 1.0)
            else:
                sample_fraction /= 3

    def assess(self, edges: DataFrame, nodes: DataFrame) -> _CommunityAssignment:
        """Compute the modularity of an assignment, excluding self-loops, and each node's best move."""
        total_degree = literal(self.ends, "double")
        with_volume = nodes.selectExpr(
            "unit",
            "degree",
            "district",
            "sum(degree) OVER (PARTITION BY district) AS volume",
        )
        labelled_edges = edges.join(
            with_volume.selectExpr(
                "unit AS neighbour", "district AS other", "volume AS size"
            ),
            "neighbour",
        )
        community_weights = summarize(
            labelled_edges.repartition("unit"),
            ["unit", "other", "size"],
            trips="sum(trips)",
        )
        node_stats = summarize(
            with_volume.join(community_weights, "unit", "left"),
            with_volume.columns,
            inside="coalesce(sum(trips) FILTER (WHERE other = district), 0)",
            best=f"max(struct(trips - degree / {total_degree} * size AS pull, other)) FILTER (WHERE other != district)",
        )
        scored = store(
            node_stats.selectExpr(
                "unit",
                "degree",
                "district",
                "best.other AS better",
                f"2 * (best.pull - inside + degree / {total_degree} * (volume - degree)) / {total_degree} AS gain",
                f"(inside - degree / {total_degree} * volume) / {total_degree} AS surplus",
            )
        )
        summary = collect_aggregates(
            scored,
            modularity="coalesce(round(sum(surplus), 12), 0D)",
            movers=f"count_if(gain > {literal(_MIN_MODULARITY_GAIN)})",
            keenest="max(struct(gain, unit)).unit",
        )
        return _CommunityAssignment(scored, *summary)
