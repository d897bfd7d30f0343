"""Departure time models: hourly forecasts and clustering of zones by daily profile."""

from pyspark.sql import DataFrame

from tripmesh.functions.rings import array_sum
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing, day_type
from tripmesh.models.distribution import FitResult
from tripmesh.models.iteration import bounded_iterations
from tripmesh.operators import demand
from tripmesh.session import materialize

_HOURS_PER_DAY = 24
# Trip count at which a zone's own history for an hour has the same weight as the citywide pattern.
_SHRINKAGE = 20
# Cap training counts this many Poisson standard deviations above the expected count to limit outliers from crowds.
_CROWD = 4
_PROFILE_TOLERANCE = 1e-12


def forecast_departures(
    trips: DataFrame, test_days: int = 7, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> FitResult:
    """Forecast each city zone's hourly departures for the last `test_days`, training on the earlier days.

    The forecast is the citywide mean for the hour and day type, times the zone's share of all trips.
    It is adjusted by the zone's own history for that hour, with shrinkage where that history is sparse.
    """
    hourly = materialize(demand.count_hourly_departures(trips, bucketing))
    dates = demand.collect_observed_dates(hourly)
    train_dates = dates[:-test_days]
    test_dates = dates[-test_days:]
    train_hours = hourly.filter(
        f"local_date <= {literal(max(train_dates, default=None))}"
    )
    zones = materialize(
        summarize(
            train_hours,
            ["centroidid"],
            baseline=f"sum(trips) / {_HOURS_PER_DAY * len(train_dates)}",
        )
    )

    model = materialize(
        _fit_rates(demand.fill_missing_hours(train_hours, zones, train_dates))
    )
    test_hours = extend(
        demand.fill_missing_hours(hourly, zones, test_dates),
        day_type=day_type("local_date"),
    )
    forecasts = test_hours.join(model, ["centroidid", "day_type", "local_hour"])
    return FitResult(
        forecasts.select(
            "centroidid", "local_date", "local_hour", "trips", "baseline", "forecast"
        ),
        model,
    )


def cluster_departure_profiles(
    trips: DataFrame,
    clusters: int = 3,
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
    max_passes: int = 1_000,
) -> FitResult:
    """Run k-means on each zone's share of weekday departures by local hour. The model holds the cluster centres."""
    departures = extend(
        trips.filter(demand.STARTS_IN_CITY), local_time=bucketing.local("bucket_utc")
    )
    shares = ", ".join(
        f"sum(IF(local_hour = {hour}, trips, 0)) / sum(trips)"
        for hour in range(_HOURS_PER_DAY)
    )
    by_hour = summarize(
        departures.filter(f"{day_type('local_time')} = 'weekday'"),
        ["centroidid_o AS centroidid", "hour(local_time) AS local_hour"],
        trips="sum(trips)",
    )
    zones = materialize(
        summarize(
            by_hour, ["centroidid"], profile=f"array({shares})", trips="sum(trips)"
        )
    )
    centres_sql = literal(
        _fit_k_means(zones, clusters, max_passes), "array<array<double>>"
    )
    assigned = _with_nearest_centre(zones, centres_sql)
    cluster_ids = materialize(
        summarize(assigned, ["cluster"], cluster_id="min(centroidid)")
    )
    return FitResult(
        assigned.join(cluster_ids, "cluster").select(
            "centroidid", "trips", "cluster_id", "distance"
        ),
        cluster_ids.selectExpr(
            "cluster_id",
            f"posexplode(element_at({centres_sql}, cluster)) AS (local_hour, share)",
        ),
    )


def _fit_rates(dense_hourly: DataFrame) -> DataFrame:
    capped = extend(
        demand.with_expected_trips(dense_hourly),
        trips=f"least(trips, expected_trips + {_CROWD} * sqrt(expected_trips + 1))",
    )
    # A day type missing from the training data falls back to the mean of the other day type.
    day_type_filter = f"FILTER (WHERE {day_type('local_date')} = day_type)"
    zone_means = summarize(
        extend(capped, day_type="explode(array('weekday', 'weekend'))"),
        ["centroidid", "baseline", "day_type", "local_hour"],
        days=f"count(*) {day_type_filter}",
        mean=f"coalesce(avg(trips) {day_type_filter}, avg(trips))",
    )
    city_window = "OVER (PARTITION BY day_type, local_hour)"
    with_pattern = extend(
        zone_means,
        pattern=f"sum(mean) {city_window} * baseline / sum(baseline) {city_window}",
    )
    correction = f"(mean * days + {_SHRINKAGE}) / (pattern * days + {_SHRINKAGE})"
    return with_pattern.selectExpr(
        "centroidid", "day_type", "local_hour", f"pattern * {correction} AS forecast"
    )


def _with_nearest_centre(zones: DataFrame, centres_sql: str) -> DataFrame:
    """Add the 1-based index of the nearest centre as `cluster`, and the Euclidean `distance` to it."""
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    with_distances = extend(
        zones,
        apart=f"transform({centres_sql}, centre -> sqrt({array_sum(squared_diffs)}))",
    )
    return extend(
        with_distances,
        cluster="int(array_position(apart, array_min(apart)))",
        distance="array_min(apart)",
    )


def _fit_k_means(
    zones: DataFrame, n_clusters: int, max_passes: int
) -> list[list[float]]:
    """Fit up to `n_clusters` centres with incremental k-means.

    Each time the assignments converge, a centre is added at the zone with the largest trip-weighted squared distance.
    """
    centres = [[0.0] * _HOURS_PER_DAY]
    previous_fingerprints = None
    for _ in bounded_iterations("the clustering of profiles", max_passes):
        cluster_stats = summarize(
            _with_nearest_centre(zones, literal(centres)),
            ["cluster"],
            members="struct(count(*), bit_xor(xxhash64(centroidid)))",
            centre=f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})",
            misfit=f"max(struct(trips * distance * distance, profile)) FILTER (WHERE distance > {_PROFILE_TOLERANCE})",
        )
        cluster_stats = sorted(cluster_stats.collect())
        centres = [row.centre for row in cluster_stats]
        fingerprints = [row.members for row in cluster_stats]
        if fingerprints == previous_fingerprints or not fingerprints:
            seed_candidates = [row.misfit for row in cluster_stats if row.misfit]
            if len(centres) == n_clusters or not seed_candidates:
                return centres
            centres.append(max(seed_candidates).profile)
        previous_fingerprints = fingerprints
