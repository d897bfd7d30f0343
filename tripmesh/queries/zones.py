"""Geometry queries on the zone layers."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import overlay, zone_geometry
from tripmesh.operators.through_traffic import measure_through_traffic
from tripmesh.sources.tables import Dataset


def zone_geometry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's area, perimeter, centroid and extent."""
    return zone_geometry.summarize_zones(Dataset(spark, data_dir)["zones"])


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping zone records within a layer, which cause trips to be double counted."""
    return overlay.find_overlaps(Dataset(spark, data_dir)["zones"])


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent zone records and the length of their shared border."""
    return zone_geometry.compute_adjacency(Dataset(spark, data_dir)["zones"])


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each layer's coverage gaps and overlaps in each study area."""
    dataset = Dataset(spark, data_dir)
    return overlay.measure_coverage(dataset["zones"], dataset["boundaries"])


def zone_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from analysis zones to internal zones, by overlap area and shared leg starts."""
    dataset = Dataset(spark, data_dir)
    return overlay.crosswalk_with_starts(dataset["zones"], dataset["legs"])


def zone_through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure through traffic: legs whose straight line crosses an internal zone without an endpoint in it."""
    dataset = Dataset(spark, data_dir)
    return measure_through_traffic(dataset["legs"], dataset["zones"])
