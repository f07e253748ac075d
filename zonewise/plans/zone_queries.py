"""Zone-query jobs: each reads the tables under a base folder and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import zones as Z
from zonewise.operators import requests as R
from zonewise.sources.tables import read_table


def _inputs(spark: SparkSession, base: str):
    return read_table(spark, base, "features"), read_table(spark, base, "zone_areas")


def zone_count(spark: SparkSession, base: str) -> DataFrame:
    """Q1 over the grid of listed zones plus an unlisted one, at thresholds 0.3, 0.5, 0.7."""
    features, zones = _inputs(spark, base)
    return Z.zone_count(features, Z.threshold_grid(Z.grid_zones(zones)))


def zone_area_stats(spark: SparkSession, base: str) -> DataFrame:
    """Q2 over the same grid: mean and total area of the matching rows."""
    features, zones = _inputs(spark, base)
    return Z.zone_area_stats(features, Z.threshold_grid(Z.grid_zones(zones)))


def zone_density(spark: SparkSession, base: str) -> DataFrame:
    """Q3 over the same grid: matching rows per unit of the zone's surface area."""
    features, zones = _inputs(spark, base)
    return Z.zone_density(features, Z.threshold_grid(Z.grid_zones(zones)), zones)


def compare_density(spark: SparkSession, base: str) -> DataFrame:
    """Q4 for every ordered pair of distinct grid zones at each threshold."""
    features, zones = _inputs(spark, base)
    return Z.compare_density(features, Z.zone_pairs(Z.grid_zones(zones)), zones)


def confidence_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Q5 for every grid zone, threshold and bin count (5, 10, 15)."""
    features, zones = _inputs(spark, base)
    return Z.confidence_histogram(features, Z.bins_grid(Z.threshold_grid(Z.grid_zones(zones))))


def filter_features(spark: SparkSession, base: str) -> DataFrame:
    """The rows the hottest request reads: zone Z1 at confidence 0.5 or more."""
    features, _ = _inputs(spark, base)
    return Z.filter_features(features, "Z1", 0.5)


def features_with_zone_area(spark: SparkSession, base: str) -> DataFrame:
    features, zones = _inputs(spark, base)
    return Z.features_with_zone_area(features, zones)


def match_features(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of each distinct single-zone request's parameters with the rows it selects."""
    features, _ = _inputs(spark, base)
    params = R.single_zone_params(R.decode_requests(read_table(spark, base, "request_log")))
    return Z.match_features(features, params)


def zone_report(spark: SparkSession, base: str) -> DataFrame:
    features, zones = _inputs(spark, base)
    return Z.zone_report(features, zones)


def zone_density_ranking(spark: SparkSession, base: str) -> DataFrame:
    features, zones = _inputs(spark, base)
    return Z.zone_density_ranking(features, zones, 0.5)


def validate_features(spark: SparkSession, base: str) -> DataFrame:
    features, _ = _inputs(spark, base)
    return Z.validate_features(features)
