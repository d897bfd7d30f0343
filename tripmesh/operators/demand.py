"""Demand reports.

Each report takes rows with `flow`, both zone ids, `bucket_utc` and a `trips` count: either individual trips or the
cells of a stored matrix. All reports aggregate first, so window sizes depend on zones and days, not the number of legs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing, day_type
from tripmesh.operators.lookup import repartition_by_keys
from tripmesh.operators.matrix import pair_totals
from tripmesh.operators.od import DESTINATION_LAYER, ORIGIN_LAYER
from tripmesh.schemas import ZONE_PAIR
from tripmesh.session import materialize, store

STARTS_IN_CITY = "flow IN ('int_int', 'int_ext')"
IS_INTRAZONAL = "(flow = 'int_int' AND centroidid_o = centroidid_d)"

# Grouping keys for each rollup grain; NULL marks a column that is aggregated away.
_ROLLUP_GROUPING_SETS = {
    "pair": "flow, centroidid_o, centroidid_d",
    "origin": "flow, centroidid_o, NULL",
    "destination": "flow, NULL, centroidid_d",
    "flow": "flow, NULL, NULL",
    "all": "NULL, NULL, NULL",
}


def count_trip_ends(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Count productions and attractions per zone and time bucket, with a running net total for each local day."""
    trip_ends = trips.selectExpr(
        "bucket_utc",
        f"""stack(2,
            {ORIGIN_LAYER}, centroidid_o, trips, 0L, IF({IS_INTRAZONAL}, trips, 0L),
            {DESTINATION_LAYER}, centroidid_d, 0L, trips, 0L
        ) AS (layer, centroidid, productions, attractions, intrazonal)""",
    )
    count_cols = ("productions", "attractions", "intrazonal")
    totals = summarize(
        trip_ends,
        ["layer", "centroidid", "bucket_utc"],
        **{name: f"sum({name})" for name in count_cols},
    )
    return extend(totals, local_date=bucketing.local_date("bucket_utc")).selectExpr(
        "layer",
        "centroidid",
        "bucket_utc",
        "local_date",
        *count_cols,
        """sum(attractions - productions)
            OVER (PARTITION BY layer, centroidid, local_date ORDER BY bucket_utc) AS net_so_far""",
    )


def rollup_trips(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Compute whole-period totals per pair, origin, destination and flow, plus a grand total. Requires individual trips.

    Trip and day counts are rolled up from daily totals. Legs are repartitioned by id once, so each task can count
    distinct ids at every grain and the partial counts can be summed.
    """
    pair_key = ["flow", *ZONE_PAIR]
    group_key = ["grain", *pair_key]
    grains = ", ".join(
        f"'{grain}', {keys}" for grain, keys in _ROLLUP_GROUPING_SETS.items()
    )
    stack_expr = (
        f"stack({len(_ROLLUP_GROUPING_SETS)}, {grains}) AS ({', '.join(group_key)})"
    )
    facts = store(
        trips.selectExpr(
            *pair_key,
            f"unix_date({bucketing.local_date('bucket_utc')}) AS day",
            "leg_id",
            "trips",
        )
    )
    stacked_daily = summarize(facts, [*pair_key, "day"], trips="sum(trips)").selectExpr(
        stack_expr, "day", "trips"
    )
    daily_totals = summarize(stacked_daily, [*group_key, "day"], trips="sum(trips)")
    partitioned_legs = repartition_by_keys(
        facts.filter("leg_id IS NOT NULL").select(*pair_key, "leg_id"),
        ["leg_id"],
        len(_ROLLUP_GROUPING_SETS),
    )
    distinct_legs = partitioned_legs.selectExpr(stack_expr, "leg_id").distinct()
    return summarize(
        daily_totals.unionByName(distinct_legs, allowMissingColumns=True),
        group_key,
        trips="sum(trips)",
        distinct_legs="count(leg_id)",
        active_days="count(day)",
    )


def typical_day(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Compute the mean weekday and weekend matrices by local time of day. Days with no trips for a pair count as zero."""
    local_trips = extend(trips, local_time=bucketing.local("bucket_utc"))
    cells = materialize(
        summarize(local_trips, ["flow", *ZONE_PAIR, "local_time"], trips="sum(trips)")
    )
    day_type_expr = f"{day_type('local_time')} AS day_type"
    slot_expr = f"{bucketing.slot('local_time')} AS slot"
    day_counts = summarize(
        cells, [day_type_expr], n_days="count(DISTINCT date(local_time))"
    )
    slot_totals = summarize(
        cells, ["flow", *ZONE_PAIR, day_type_expr, slot_expr], trips="sum(trips)"
    )
    return slot_totals.join(day_counts, "day_type").selectExpr(
        *slot_totals.columns, "n_days", "trips / n_days AS mean_trips"
    )


def find_peak_hours(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Find each city zone's busiest sliding one-hour window per local day, and its peak-hour factor."""
    buckets_per_hour = 60 // bucketing.minutes
    counts = summarize(
        trips.filter(STARTS_IN_CITY),
        ["centroidid_o AS centroidid", "bucket_utc"],
        trips="sum(trips)",
    )
    zone_day_key = ["centroidid", "local_date"]
    partitioned_counts = extend(
        counts, local_date=bucketing.local_date("bucket_utc")
    ).repartition(*zone_day_key)
    hour_windows = summarize(
        extend(
            partitioned_counts, earlier=f"explode(sequence(0, {buckets_per_hour - 1}))"
        ),
        [*zone_day_key, f"bucket_utc - earlier * {bucketing.interval} AS start"],
        trips="sum(trips)",
        busiest="max(trips)",
        at_start="sum(IF(earlier = 0, trips, 0))",
    )
    last_bucket = f"start + {buckets_per_hour - 1} * {bucketing.interval}"
    within_day = f"{bucketing.local_date('start')} = local_date AND {bucketing.local_date(last_bucket)} = local_date"
    daily_peaks = summarize(
        hour_windows,
        zone_day_key,
        day_trips="sum(at_start)",
        peak=f"min(struct(-trips AS ranking, start, trips, busiest)) FILTER (WHERE {within_day})",
    )
    return daily_peaks.selectExpr(
        *zone_day_key,
        "day_trips",
        "peak.start AS peak_start_utc",
        "peak.trips AS peak_trips",
        f"peak.trips / ({buckets_per_hour} * peak.busiest) AS peak_hour_factor",
    )


def desire_lines(trips: DataFrame, zone_summary: DataFrame, top: int = 20) -> DataFrame:
    """Return the `top` interzonal pairs by trip count in each flow, as lines between their centroids."""
    pairs = materialize(pair_totals(trips.filter(f"NOT {IS_INTRAZONAL}"), ["flow"]))
    rank = "row_number() OVER (PARTITION BY flow ORDER BY trips DESC, centroidid_o, centroidid_d)"
    ranked = extend(
        pairs, pair_rank=rank, layer_o=ORIGIN_LAYER, layer_d=DESTINATION_LAYER
    ).filter(f"pair_rank <= {top}")
    lines = ranked.join(summarize(pairs, ["flow"], flow_trips="sum(trips)"), "flow")
    centroids = materialize(
        zone_summary.selectExpr(
            "layer", "centroidid", "centroid_x AS x", "centroid_y AS y"
        )
    )
    for end in "od":
        renamed = centroids.toDF(*(f"{name}_{end}" for name in centroids.columns))
        lines = lines.join(renamed, [f"layer_{end}", f"centroidid_{end}"])
    return lines.selectExpr(
        "flow",
        "pair_rank",
        *ZONE_PAIR,
        "trips",
        "trips / flow_trips AS share",
        "x_o",
        "y_o",
        "x_d",
        "y_d",
    )


def directional_imbalance(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Compare trips in each direction between two zones, split by AM/PM, for internal and cordon-crossing trips."""
    directed = extend(
        trips.filter(f"NOT {IS_INTRAZONAL}"),
        forward="IF(flow = 'int_int', centroidid_o < centroidid_d, flow = 'int_ext')",
    )
    directional_totals = summarize(
        directed,
        [
            "IF(flow = 'int_int', 'internal', 'cordon') AS kind",
            "IF(forward, centroidid_o, centroidid_d) AS zone_a",
            "IF(forward, centroidid_d, centroidid_o) AS zone_b",
            f"IF({bucketing.local_hour('bucket_utc')} < 12, 'am', 'pm') AS half_day",
        ],
        trips_ab="sum(IF(forward, trips, 0))",
        trips_ba="sum(IF(forward, 0, trips))",
    )
    return extend(
        directional_totals, imbalance="(trips_ab - trips_ba) / (trips_ab + trips_ba)"
    )


def count_hourly_departures(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Count departures per city zone, local date and local hour. Hours with no trips are omitted."""
    departures = extend(
        trips.filter(STARTS_IN_CITY), local_time=bucketing.local("bucket_utc")
    )
    return summarize(
        departures,
        [
            "centroidid_o AS centroidid",
            "date(local_time) AS local_date",
            "hour(local_time) AS local_hour",
        ],
        trips="sum(trips)",
    )


def collect_observed_dates(df: DataFrame) -> list[date]:
    """Return the distinct `local_date` values in ascending order. One row per day is small enough to collect."""
    return sorted(
        row.local_date for row in df.select("local_date").distinct().collect()
    )


def fill_missing_hours(
    hourly: DataFrame, zones: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return departures for every hour of the given zones and dates, filling missing hours with 0."""
    zone_days = extend(
        zones, local_date=f"explode({literal(list(dates), 'array<date>')})"
    )
    zone_hours = extend(zone_days, local_hour="explode(sequence(0, 23))")
    return extend(
        zone_hours.join(hourly, ["centroidid", "local_date", "local_hour"], "left"),
        trips="coalesce(trips, 0)",
    )


def with_expected_trips(dense_hourly: DataFrame) -> DataFrame:
    """Add `expected_trips`, the leave-one-out mean over dates for the same zone, hour and day type."""
    window = f"OVER (PARTITION BY centroidid, local_hour, {day_type('local_date')})"
    return extend(
        dense_hourly,
        expected_trips=f"try_divide(sum(trips) {window} - trips, count(*) {window} - 1)",
    )


def detect_anomalies(
    trips: DataFrame,
    threshold: float = 3.0,
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
) -> DataFrame:
    """Return zone hours whose departures differ from comparable days by at least `threshold` Poisson standard deviations."""
    hourly = materialize(count_hourly_departures(trips, bucketing))
    dense_hourly = fill_missing_hours(
        hourly, hourly.select("centroidid").distinct(), collect_observed_dates(hourly)
    )
    scored = extend(
        with_expected_trips(dense_hourly),
        score="(trips - expected_trips) / sqrt(expected_trips + 1)",
    )
    return scored.filter(f"abs(score) >= {literal(threshold)}")
