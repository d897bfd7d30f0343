"""Data quality checks for the leg feed: invalid rows, duplicates, misclassified flows, outages and late arrivals."""

from pyspark.sql import DataFrame

from tripmesh.functions.numbers import is_blank, nan_as_null
from tripmesh.functions.sql import extend, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import od
from tripmesh.operators.lengths import BOTH_ENDS_USABLE
from tripmesh.operators.ordering import with_running_max
from tripmesh.operators.zone_geometry import BOUNDARY_LAYER
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.schemas import COORDINATE_COLUMNS, END_COLUMNS, START_COLUMNS
from tripmesh.session import get_parallelism

# Inclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {"in_order": 0, "quarter_hour": 900, "hour": 3_600, "day": 86_400}

_SALTS_PER_TASK = 16
_SHARE_OF_FLOW = "legs / sum(legs) OVER (PARTITION BY flow)"


def _validation_rules(bucketing: TimeBucketing) -> dict[str, str]:
    return {
        "missing_id": "leg_id IS NULL",
        "repeated_id": "arrival_no > first_arrival_no",
        "missing_time": is_blank("start_time"),
        "unreadable_time": f"NOT {is_blank('start_time')} AND {bucketing.parse('start_time')} IS NULL",
        "missing_coordinate": " OR ".join(
            f"{nan_as_null(name)} IS NULL" for name in COORDINATE_COLUMNS
        ),
        "out_of_range": " OR ".join(
            f"abs({nan_as_null(x)}) > 180 OR abs({nan_as_null(y)}) > 90"
            for x, y in (START_COLUMNS, END_COLUMNS)
        ),
        "zero_point": " OR ".join(
            f"({x} = 0 AND {y} = 0)" for x, y in (START_COLUMNS, END_COLUMNS)
        ),
    }


def with_faults(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Add `faults`, the names of all validation rules that a leg fails."""
    # Salting spreads heavily duplicated or null ids across tasks; each salt bucket gets its id's first arrival.
    salted = extend(
        legs,
        salt=f"pmod(hash(arrival_no), {_SALTS_PER_TASK * get_parallelism(legs.sparkSession)})",
    )
    join_keys = ["flow", "leg_id", "salt"]
    arrival_ranges = extend(
        summarize(
            salted.filter("leg_id IS NOT NULL"),
            join_keys,
            lowest="min(arrival_no)",
            highest="max(arrival_no)",
        ),
        first_arrival_no="min(lowest) OVER (PARTITION BY flow, leg_id)",
    )
    failed_rules = ", ".join(
        f"IF({condition}, array('{rule}'), array())"
        for rule, condition in _validation_rules(bucketing).items()
    )
    return salted.join(
        arrival_ranges.filter("highest > first_arrival_no"), join_keys, "left"
    ).selectExpr(*legs.columns, f"concat({failed_rules}) AS faults")


def count_faults(validated_legs: DataFrame) -> DataFrame:
    """Count failures per flow and rule in the output of `with_faults`. 'any' counts legs that fail at least one."""
    failure_aggs = {
        rule: f"count_if(array_contains(faults, '{rule}'))"
        for rule in _validation_rules(PACIFIC_BUCKETING)
    }
    counts = summarize(
        validated_legs,
        ["flow"],
        legs="count(*)",
        **failure_aggs,
        any="count_if(size(faults) > 0)",
    )
    return counts.unpivot(
        ["flow", "legs"], [*failure_aggs, "any"], "rule", "failed"
    ).select("flow", "rule", "legs", "failed")


def get_latest_records(legs: DataFrame) -> DataFrame:
    """Deduplicate legs to the latest record per id, with counts of its `copies` and distinct `versions`.

    Legs with a null id are all kept. Both steps pre-aggregate before the shuffle, so heavily duplicated ids are cheap.
    """
    dedup_keys = ["leg_id", "unidentified"]
    value_cols = ["flow", "start_time", *COORDINATE_COLUMNS]
    keyed = extend(
        od.nan_to_null(legs), unidentified="IF(leg_id IS NULL, arrival_no, NULL)"
    )
    versions = summarize(
        keyed,
        [*dedup_keys, *value_cols],
        arrival_no="max(arrival_no)",
        copies="count(*)",
    )
    latest = summarize(
        versions,
        dedup_keys,
        kept=f"max_by(struct(arrival_no, {', '.join(value_cols)}), arrival_no)",
        copies="sum(copies)",
        versions="count(*)",
    )
    return latest.selectExpr(
        "kept.arrival_no",
        "kept.flow",
        "leg_id",
        *(f"kept.{name}" for name in value_cols[1:]),
        "copies",
        "versions",
    )


def with_derived_flow(legs: DataFrame, city_limits: DataFrame) -> DataFrame:
    """Add `derived_flow`: the flow implied by a leg's endpoints (possibly 'ext_ext'), or 'unknown' if one is invalid."""
    located_legs = od.locate_legs(legs, ZoneIndex.build(city_limits), BOUNDARY_LAYER)
    derived_flow = "concat(IF(size(origins) > 0, 'int', 'ext'), '_', IF(size(destinations) > 0, 'int', 'ext'))"
    return located_legs.selectExpr(
        *legs.columns,
        f"IF({BOTH_ENDS_USABLE}, {derived_flow}, 'unknown') AS derived_flow",
    )


def count_derived_flows(classified_legs: DataFrame) -> DataFrame:
    """Count legs per reported flow and derived flow, with each count's share of the reported flow."""
    return extend(
        summarize(classified_legs, ["flow", "derived_flow"], legs="count(*)"),
        share=_SHARE_OF_FLOW,
    )


def find_feed_gaps(
    legs: DataFrame,
    min_intervals: int = 4,
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
) -> DataFrame:
    """Find runs of consecutive intervals in which a flow has no legs, with the leg counts before and after each gap."""
    interval_counts = summarize(
        od.filter_timed_legs(legs, bucketing), ["flow", "bucket_utc"], legs="count(*)"
    )
    # Each window partition has only one row per interval, about 35,000 per year of data.
    window = "OVER (PARTITION BY flow ORDER BY bucket_utc)"
    gaps = interval_counts.selectExpr(
        "flow",
        f"bucket_utc + {bucketing.interval} AS gap_start_utc",
        f"lead(bucket_utc) {window} AS gap_end_utc",
        f"(lead(bucket_utc) {window} - bucket_utc) div {bucketing.interval} - 1 AS missing_intervals",
        "legs AS legs_before",
        f"lead(legs) {window} AS legs_after",
    )
    return gaps.filter(f"missing_intervals >= {min_intervals}")


def with_latest_start(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Add `start_utc` and `latest_utc`, its running maximum within each flow in arrival order."""
    parsed = extend(legs, start_utc=bucketing.parse("start_time"))
    return with_running_max(parsed, ["flow"], ["arrival_no"], "start_utc", "latest_utc")


def lateness_profile(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Count legs per flow and lateness band, where lateness is the lag behind the latest start time seen so far."""
    timed_legs = with_latest_start(legs, bucketing).filter("start_utc IS NOT NULL")
    with_lateness = extend(
        timed_legs,
        seconds="((latest_utc - start_utc) div INTERVAL 1 MICROSECOND) / 1e6",
    )
    band_cases = " ".join(
        f"WHEN seconds <= {limit} THEN '{band}'"
        for band, limit in LATENESS_BANDS.items()
    )
    counts = summarize(
        with_lateness,
        ["flow", f"CASE {band_cases} ELSE 'longer' END AS band"],
        legs="count(*)",
        worst="max(seconds)",
    )
    return counts.selectExpr(
        "flow", "band", "legs", f"{_SHARE_OF_FLOW} AS share", "worst AS max_lateness_s"
    )
