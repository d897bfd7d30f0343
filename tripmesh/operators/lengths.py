"""Great-circle trip lengths."""

from pyspark.sql import DataFrame

from tripmesh.functions.points import great_circle_km, is_valid_point
from tripmesh.functions.sql import extend, summarize
from tripmesh.operators.ordering import with_running_total
from tripmesh.schemas import END_COLUMNS, START_COLUMNS, ZONE_PAIR
from tripmesh.session import materialize

LENGTH_KM = great_circle_km(*START_COLUMNS, *END_COLUMNS)
BOTH_ENDS_USABLE = (
    f"{is_valid_point(*START_COLUMNS)} AND {is_valid_point(*END_COLUMNS)}"
)


def length_distribution(legs: DataFrame) -> DataFrame:
    """Count legs per flow and 1 km bin, with each bin's share and cumulative share."""
    bins = summarize(
        legs.filter(BOTH_ENDS_USABLE),
        ["flow", f"floor({LENGTH_KM}) AS bin_km"],
        legs="count(*)",
    )
    # Great-circle distances are at most about 20,000 km, which bounds the size of these window partitions.
    return extend(
        bins,
        share="legs / sum(legs) OVER (PARTITION BY flow)",
        cumulative_share="sum(legs) OVER (PARTITION BY flow ORDER BY bin_km) / sum(legs) OVER (PARTITION BY flow)",
    )


def distance_skim(trips: DataFrame) -> DataFrame:
    """Compute the total, mean, exact median and maximum trip length per flow and zone pair.

    The median is derived from running counts over distinct lengths, so a skewed pair is spread across tasks.
    """
    group_cols = ["flow", *ZONE_PAIR]
    length_counts = materialize(
        summarize(trips, [*group_cols, f"{LENGTH_KM} AS km"], trips="sum(trips)")
    )
    ranked = with_running_total(length_counts, group_cols, ["km"], "trips", "last_rank")

    def length_at_rank(rank: str) -> str:
        return f"min(km) FILTER (WHERE last_rank >= {rank})"

    return summarize(
        ranked,
        group_cols,
        trips="sum(trips)",
        total_km="sum(km * trips)",
        mean_km="sum(km * trips) / sum(trips)",
        median_km=f"({length_at_rank('(group_total + 1) div 2')} + {length_at_rank('group_total div 2 + 1')}) / 2",
        max_km="max(km)",
    )
