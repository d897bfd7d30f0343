"""Approximate aggregates and sampling whose cost per group stays fixed as the number of legs grows."""

from pyspark.sql import DataFrame

from tripmesh.functions.points import is_valid_point
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import od
from tripmesh.operators.lengths import BOTH_ENDS_USABLE, LENGTH_KM
from tripmesh.operators.ordering import with_row_number
from tripmesh.schemas import COORDINATE_COLUMNS, FLOWS, START_COLUMNS

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1_000
# Merge sketches per bucket first (tree aggregation), so that no task receives one from every input partition.
_MERGE_BUCKET = "pmod(spark_partition_id(), 256) AS branch"
_NUM_STRATA = len(FLOWS) * 25


def approx_distinct_counts(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Estimate distinct leg ids, start nodes and node pairs per flow, by local day and for 'all' days.

    The total is computed by merging the daily HyperLogLog sketches, so the legs are read only once.
    """
    sketch_inputs = {
        "leg_ids": "leg_id",
        "start_nodes": f"xxhash64({', '.join(START_COLUMNS)})",
        "node_pairs": f"xxhash64({', '.join(COORDINATE_COLUMNS)})",
    }
    daily_sketches = summarize(
        od.filter_timed_legs(legs.filter(BOTH_ENDS_USABLE), bucketing),
        ["flow", f"{bucketing.local_date('bucket_utc')} AS local_date", _MERGE_BUCKET],
        legs="count(*)",
        **{
            name: f"hll_sketch_agg({expr}, {_SKETCH_BITS})"
            for name, expr in sketch_inputs.items()
        },
    )
    return summarize(
        extend(daily_sketches, survey_day="explode(array(string(local_date), 'all'))"),
        ["flow", "survey_day"],
        legs="sum(legs)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in sketch_inputs
        },
    )


def approx_length_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 85th and 99th percentile of trip length per flow and origin. Expects one row per trip."""
    quantiles = summarize(
        trips,
        ["flow", "centroidid_o"],
        trips="count(*)",
        km=f"percentile_approx({LENGTH_KM}, array(0.5, 0.85, 0.99), {_QUANTILE_ACCURACY})",
    )
    return extend(quantiles, p50_km="km[0]", p85_km="km[1]", p99_km="km[2]").drop("km")


def find_frequent_nodes(legs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find nodes with at least `min_share` of all starts or of all ends, without shuffling the nodes.

    A frequent-items sketch bounds the error of each count to `0.1 * min_share` of the total, so every
    qualifying node is reported and no node below `0.8 * min_share` is.
    """
    endpoints = od.leg_ends(legs).filter(is_valid_point("x", "y"))
    # Adding zero normalizes -0.0 to 0.0 in the string key. Doubles round-trip through strings exactly.
    max_items_tracked = int(40 / min_share)
    partial_sketches = summarize(
        endpoints,
        ["endpoint", _MERGE_BUCKET],
        legs="count(*)",
        sketch=f"approx_top_k_accumulate(concat(x + 0D, ' ', y + 0D), {max_items_tracked})",
    )
    top_k = summarize(
        partial_sketches,
        ["endpoint"],
        total_legs="sum(legs)",
        nodes=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})",
    )
    candidates = top_k.selectExpr(
        "endpoint", "total_legs", "inline(nodes) AS (node, estimated_legs)"
    )
    return candidates.filter(
        f"estimated_legs >= {literal(0.9 * min_share)} * total_legs"
    ).selectExpr(
        "endpoint",
        "double(substring_index(node, ' ', 1)) AS x",
        "double(substring_index(node, ' ', -1)) AS y",
        "estimated_legs",
        "total_legs",
    )


def stratified_sample(
    legs: DataFrame,
    one_in: int = 20,
    seed: int = 0,
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
) -> DataFrame:
    """Sample one in `one_in` legs, rounded up, per flow and local hour (-1 if unparseable), with sampling weights.

    Legs are selected by a seeded hash of `arrival_no`, so the sample does not depend on partitioning.
    """
    hashed = legs.selectExpr(
        "arrival_no",
        "flow",
        f"coalesce({bucketing.local_hour(bucketing.parse('start_time'))}, -1) AS local_hour",
        f"xxhash64({literal(seed)}, arrival_no) AS draw",
    )
    sample_size = f"((group_size + {one_in - 1}) div {one_in})"
    ranked = with_row_number(
        hashed,
        ["flow", "local_hour"],
        ["draw", "arrival_no"],
        "draw_no",
        max_groups=_NUM_STRATA,
        wanted=f"first_position <= {sample_size}",
    )
    return ranked.filter(f"draw_no <= {sample_size}").selectExpr(
        "arrival_no", "flow", "local_hour", f"group_size / {sample_size} AS weight"
    )
