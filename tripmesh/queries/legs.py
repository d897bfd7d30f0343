"""Queries for exploring, validating and correcting legs."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import explore, quality, revisions, unmatched
from tripmesh.operators.zone_geometry import get_city_limits
from tripmesh.plans import ingest
from tripmesh.queries.inputs import Study
from tripmesh.session import materialize, work_folder
from tripmesh.sources.outputs import publish_table

# Default map bounding box as (west, south, east, north).
DEFAULT_VIEWPORT = (-122.0, 37.46, -121.85, 37.59)


def leg_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five legs and the shape of each flow, to sanity-check a load."""
    return explore.preview_legs(Study(spark, data_dir)["legs"])


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write zones and leg endpoints as one feature table for mapping, and return it without the geometry."""
    study = Study(spark, data_dir)
    features = explore.build_map_features(study.spread("legs"), study["zones"])
    return publish_table(features, work_folder(spark, "map_features")).drop("geometry")


def viewport_features(
    spark: SparkSession,
    data_dir: str,
    window: tuple[float, float, float, float] = DEFAULT_VIEWPORT,
) -> DataFrame:
    """Return the zones and leg endpoints in a map viewport."""
    study = Study(spark, data_dir)
    return explore.features_in_viewport(study["legs"], study["zones"], *window).drop(
        "geometry"
    )


def merge_leg_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest revisions into the legs, field by field."""
    study = Study(spark, data_dir)
    latest_revisions = materialize(
        revisions.get_latest_revisions(study["leg_revisions"])
    )
    return revisions.apply_revisions(study["legs"], latest_revisions).drop("revised_at")


def validate_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid legs separately, and count validation failures by type and flow."""
    return ingest.screen_legs(
        Study(spark, data_dir)["legs"], work_folder(spark, "screened_legs")
    )


def dedupe_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each leg, so that resent and refiled legs are counted once."""
    return quality.get_latest_records(Study(spark, data_dir)["legs"])


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legs partitioned by the flow derived from the city limits, and count misclassified legs."""
    study = Study(spark, data_dir)
    classified = quality.with_derived_flow(
        study.spread("legs"), get_city_limits(study["boundaries"])
    )
    return quality.count_derived_flows(
        publish_table(classified, work_folder(spark, "legs_by_flow"), "derived_flow")
    )


def unmatched_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leg endpoints that match no zone, with the reason for each."""
    study = Study(spark, data_dir)
    return unmatched.find_unmatched_ends(study.spread("legs"), study["zones"]).drop(
        "x", "y"
    )


def snap_unmatched_endpoints(
    spark: SparkSession, data_dir: str, limit: float = 0.005
) -> DataFrame:
    """Snap each unmatched endpoint with usable coordinates to the nearest zone within `limit` degrees."""
    study = Study(spark, data_dir)
    endpoints = unmatched.find_unmatched_ends(
        study.spread("legs"), study["zones"]
    ).filter("reason != 'unusable'")
    snapped = unmatched.snap_to_nearest_zone(endpoints, study["zones"], limit)
    return snapped.select("arrival_no", "endpoint", "centroidid", "distance_deg")


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more without legs, which a matrix of only observed intervals would hide."""
    return quality.find_feed_gaps(Study(spark, data_dir)["legs"])


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how late out-of-order legs arrive, to help choose a streaming watermark."""
    return quality.lateness_profile(Study(spark, data_dir)["legs"])
