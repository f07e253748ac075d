"""Batch sources: the feature table, the zone dimension and the topic logs.

Every table is read with a fixed schema, so a file with an extra or drifted
column cannot silently change a query, and Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonewise.functions import json_fields

FEATURES_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

ZONE_AREAS_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("zone_area", T.DoubleType()),
])

# A topic as a consumer receives it: position, broker append time, raw text.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TOPICS = ("request_log", "miss_log", "response_log", "dlq_log", "metric_log")

SCHEMAS = {
    "features": FEATURES_SCHEMA,
    "zone_areas": ZONE_AREAS_SCHEMA,
    "metric_posts": POSTS_SCHEMA,
    **{t: TOPIC_SCHEMA for t in TOPICS},
}

# The zone dimension the responder ships with (zone label, surface area).
DEFAULT_ZONE_AREAS = [("Z1", 0.625), ("Z2", 0.75), ("Z3", 1.2), ("Z4", 0.9), ("Z5", 1.1)]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables under ``base`` with its fixed schema."""
    json_fields.allow_repeated_names(spark)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(base, name))


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the feature table every zone query reads."""
    return spark.read.schema(FEATURES_SCHEMA).format(fmt).load(path)


def zone_areas(spark: SparkSession, areas: DataFrame | list | None = None) -> DataFrame:
    """The zone dimension: a given table, a list of pairs, or the default five zones."""
    if isinstance(areas, DataFrame):
        return areas.select("zone", "zone_area")
    return spark.createDataFrame(areas or DEFAULT_ZONE_AREAS, ZONE_AREAS_SCHEMA)
