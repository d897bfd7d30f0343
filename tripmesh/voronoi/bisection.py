"""Partition weighted points into parts of equal weight by recursive bisection with straight cuts.

Each level of cuts is chosen from fixed-size histograms, so the points are never collected to the driver.
"""

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row

from tripmesh.functions.sql import evaluate_once, extend, literal, summarize

_NUM_DIRECTIONS = 8
_NUM_BINS = 1_024
# The fraction of a part's extent, on either side of a cut, over which the length of the cut is estimated.
_CUT_BAND_FRACTION = 0.1
_CUTS_TYPE = "map<bigint,struct<direction:int,last_bin:bigint,zones_below:bigint>>"


def bisect_into_zones(points: DataFrame, num_zones: int, span: float) -> DataFrame:
    """Replace `part` with a 1-based zone number. No zone spans more than one input part.

    Args:
        points: Rows with `x`, `y`, `weight`, the `area` that each represents, and a low-cardinality `part`.
        num_zones: The number of zones, allocated to the parts by weight with at least one for each.
        span: The maximum distance between two points.
    """
    initial_quotas = _allocate_zone_quotas(points, num_zones)
    # A part is identified by the first zone number in its range; each cut splits that range in two.
    first_zone = dict(
        zip(initial_quotas, accumulate(initial_quotas.values(), initial=1))
    )
    quotas = {first_zone[part]: quota for part, quota in initial_quotas.items()}
    points = extend(
        points,
        part=f"{literal(first_zone, 'map<bigint,bigint>')}[part]",
        bins=_histogram_bins_sql(span),
        square_bins=f"area * {literal((_NUM_BINS / span) ** 2)}",
    )

    while cuts := _choose_cuts(
        points, {part: quota for part, quota in quotas.items() if quota > 1}
    ):
        cut_sql = f"{literal(cuts, _CUTS_TYPE)}[part]"
        new_part_sql = f"part + IF(bins[{cut_sql}.direction] > {cut_sql}.last_bin, {cut_sql}.zones_below, 0)"
        points = extend(points, part=evaluate_once(new_part_sql))
        for part, cut in cuts.items():
            quotas[part + cut.zones_below] = quotas[part] - cut.zones_below
            quotas[part] = cut.zones_below
    return points.drop("bins", "square_bins")


def _allocate_zone_quotas(points: DataFrame, num_zones: int) -> dict[int, int]:
    """Return the number of zones per part, ordered from west to east.

    Every part starts with one zone; each remaining zone goes to the part with the highest weight per zone.
    """
    part_stats = summarize(
        points, ["part"], weight="sum(weight)", corner="min(struct(x, y))"
    )
    parts = sorted(part_stats.collect(), key=lambda row: row.corner)
    quotas = {row.part: 1 for row in parts}
    while parts and sum(quotas.values()) < num_zones:
        quotas[max(parts, key=lambda row: row.weight / quotas[row.part]).part] += 1
    return quotas


def _histogram_bins_sql(span: float) -> str:
    """Return SQL for a point's histogram bin in each direction."""
    angles = (
        math.pi * direction / _NUM_DIRECTIONS for direction in range(_NUM_DIRECTIONS)
    )
    projections = (
        f"x * {literal(math.cos(angle))} + y * {literal(math.sin(angle))}"
        for angle in angles
    )
    return f"array({', '.join(f'floor(({projection}) * {literal(_NUM_BINS / span)})' for projection in projections)})"


def _choose_cuts(points: DataFrame, quotas: dict[int, int]) -> dict[int, Row]:
    """Return the best cut for each part in `quotas`, omitting parts that cannot be split."""
    if not quotas:
        return {}
    splittable = points.filter(f"array_contains({literal(list(quotas))}, part)")
    binned = splittable.selectExpr(
        "part", "weight", "square_bins", "posexplode(bins) AS (direction, bin)"
    )
    histograms = defaultdict(list)
    bin_totals = summarize(
        binned,
        ["part", "direction", "bin"],
        weight="sum(weight)",
        area="sum(square_bins)",
    )
    for part, *entry in sorted(bin_totals.collect()):
        histograms[part].append(entry)
    cuts = {
        part: _find_best_cut(np.array(entries), quotas[part])
        for part, entries in histograms.items()
    }
    return {part: cut for part, cut in cuts.items() if cut}


def _find_best_cut(histogram: np.ndarray, num_zones: int) -> Row | None:
    """Choose the lowest-cost cut from histogram rows of (direction, bin, weight, area).

    The cost penalizes unequal weight per zone on the two sides, an uneven split of the zones, and cut length.
    """
    candidates = []
    for direction in range(_NUM_DIRECTIONS):
        bins, weights, areas = histogram[histogram[:, 0] == direction, 1:].T
        if len(bins) > 1 and weights.any():
            fraction_below = np.cumsum(weights)[:-1] / weights.sum()
            zones_below = np.rint(fraction_below * num_zones).clip(1, num_zones - 1)
            imbalance = num_zones * np.abs(
                fraction_below / zones_below
                - (1 - fraction_below) / (num_zones - zones_below)
            )
            off_center = np.abs(2 * zones_below / num_zones - 1)
            cost = np.around(
                2 * imbalance + off_center + _estimate_cut_lengths(bins, areas), 9
            )
            best_idx = cost.argmin()
            cut = Row(
                direction=direction,
                last_bin=int(bins[best_idx]),
                zones_below=int(zones_below[best_idx]),
            )
            candidates.append((cost[best_idx], cut))
    return min(candidates)[1] if candidates else None


def _estimate_cut_lengths(bins: np.ndarray, areas: np.ndarray) -> np.ndarray:
    """Estimate the length over land of a cut after each bin but the last, normalized by sqrt(total area)."""
    cuts = (bins[:-1] + bins[1:]) / 2
    half_width = _CUT_BAND_FRACTION * np.ptp(bins)
    before, after = (
        np.interp(cuts + offset, bins, np.cumsum(areas) - areas / 2)
        for offset in (-half_width, half_width)
    )
    return (after - before) / (2 * half_width) / math.sqrt(areas.sum())
