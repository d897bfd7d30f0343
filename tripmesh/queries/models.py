"""Travel demand models."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.models import distribution, network, rhythm
from tripmesh.queries.inputs import Study
from tripmesh.session import work_folder
from tripmesh.sources.outputs import publish_table


def balance_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively scale the historical OD matrix to match the last week's origin and destination totals."""
    return distribution.balance_matrix(Study(spark, data_dir).trips())


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model of demand within the city, estimating distance decay and a smoothed matrix."""
    study = Study(spark, data_dir)
    return _save_model(
        distribution.fit_gravity_model(study.trips(), study.centroids("internal")),
        "gravity_coefficients",
    )


def destination_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a destination choice model by origin zone and use it to allocate legs with no destination."""
    return _save_model(
        distribution.fit_destination_choice(Study(spark, data_dir).od_rows()),
        "destination_model",
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each internal zone's hourly departures for the last week, training on the earlier days."""
    return _save_model(
        rhythm.forecast_departures(Study(spark, data_dir).trips()), "departure_model"
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster internal zones into three groups by their time-of-day departure profile."""
    return _save_model(
        rhythm.cluster_departure_profiles(Study(spark, data_dir).trips()),
        "cluster_centres",
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank analysis zones by PageRank in the trip network."""
    return network.compute_pagerank(Study(spark, data_dir).analysis_trips())


def travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group analysis zones into communities with a high share of internal trips."""
    study = Study(spark, data_dir)
    return network.detect_communities(
        study.analysis_trips(), study.centroids("analysis")
    )


def _save_model(fit: distribution.FitResult, name: str) -> DataFrame:
    publish_table(fit.model, work_folder(fit.model.sparkSession, name))
    return fit.result
