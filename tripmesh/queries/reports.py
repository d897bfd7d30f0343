"""Travel demand reports."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import demand, density, lengths, od, sketches
from tripmesh.operators.zone_geometry import summarize_zones
from tripmesh.queries.inputs import Study


def zone_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip productions and attractions per zone and 15-minute interval, with the running daily balance."""
    return demand.count_trip_ends(Study(spark, data_dir).trips())


def od_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up OD totals over the full period, with origin, destination and flow subtotals and a grand total."""
    return demand.rollup_trips(Study(spark, data_dir).trips())


def typical_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average weekday and weekend matrices by 15-minute interval in local time."""
    return demand.typical_day(Study(spark, data_dir).trips())


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each internal zone's peak departure hour per day, with its peak-hour factor."""
    return demand.find_peak_hours(Study(spark, data_dir).trips())


def top_desire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest zone pairs of each flow, as centroid-to-centroid lines for a flow map."""
    study = Study(spark, data_dir)
    return demand.desire_lines(
        study.trips(), summarize_zones(study["zones"].filter(od.IS_FLOW_LAYER))
    )


def directional_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips in each direction between zones before and after noon, to show commuting patterns."""
    return demand.directional_imbalance(Study(spark, data_dir).trips())


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with unusually high or low departures in a zone, such as during large events."""
    return demand.detect_anomalies(Study(spark, data_dir).trips())


def trip_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of straight-line leg lengths per flow, in 1 km bins."""
    return lengths.length_distribution(Study(spark, data_dir)["legs"])


def od_distance_skim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed straight-line distances for each zone pair."""
    return lengths.distance_skim(Study(spark, data_dir).trips())


def endpoint_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leg starts and ends into tiles at three zoom levels, so that maps scale to any data size."""
    return density.density_tiles(Study(spark, data_dir)["legs"])


def endpoint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots: connected areas with a high density of leg endpoints."""
    return density.find_hotspots(Study(spark, data_dir)["legs"])


def approx_distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of legs, start nodes and node pairs per flow, by day and overall."""
    return sketches.approx_distinct_counts(Study(spark, data_dir).spread("legs"))


def approx_trip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip length for each origin zone."""
    return sketches.approx_length_quantiles(Study(spark, data_dir).trips())


def approx_busiest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road nodes that account for at least 0.5% of all starts or ends, with approximate counts."""
    return sketches.find_frequent_nodes(Study(spark, data_dir).spread("legs"))


def stratified_leg_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 5% sample stratified by flow and local hour, with expansion weights."""
    return sketches.stratified_sample(Study(spark, data_dir)["legs"], seed=seed)
