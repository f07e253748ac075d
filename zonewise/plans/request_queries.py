"""Request-topic jobs: binding, keys, rejects, traffic reports and answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.operators import answers as A
from zonewise.operators import requests as R
from zonewise.operators.common import releasing
from zonewise.session import saved
from zonewise.sources.tables import read_table

HOT_KEYS = 5  # keys the warming job answers ahead of demand


def bind_requests(spark: SparkSession, base: str) -> DataFrame:
    return R.bind_requests(read_table(spark, base, "request_log"))


def request_keys(spark: SparkSession, base: str) -> DataFrame:
    return R.request_keys(read_table(spark, base, "request_log"))


def bad_requests(spark: SparkSession, base: str) -> DataFrame:
    return R.bad_requests(read_table(spark, base, "request_log"))


def request_op_mix(spark: SparkSession, base: str) -> DataFrame:
    return R.request_op_mix(read_table(spark, base, "request_log"))


def request_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return R.request_rate_per_minute(read_table(spark, base, "request_log"))


def duplicate_requests(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_requests(read_table(spark, base, "request_log"))


def hot_keys_topk(spark: SparkSession, base: str) -> DataFrame:
    return R.hot_keys_topk(read_table(spark, base, "request_log"), 10)


def _zone_inputs(spark: SparkSession, base: str):
    return read_table(spark, base, "features"), read_table(spark, base, "zone_areas")


def answer_request_log(spark: SparkSession, base: str) -> DataFrame:
    """One answer per readable request message, Q4 included."""
    features, zones = _zone_inputs(spark, base)
    bound = R.decode_requests(read_table(spark, base, "request_log")).where(F.col("parsed"))
    with releasing():
        out = saved(A.answer_requests(bound, features, zones))
    return out.select("msg_partition", "msg_offset", "request_id", "op", *A.RESULT_COLS, "error")


def answer_cache_misses(spark: SparkSession, base: str) -> DataFrame:
    """The responder over the whole miss topic: one response record per miss message."""
    features, zones = _zone_inputs(spark, base)
    with releasing():
        out = saved(A.answer_requests(R.bind_misses(read_table(spark, base, "miss_log")), features, zones))
    return out.select("msg_partition", "msg_offset", "key", "started_at", "retry_count", "op", *A.RESULT_COLS,
                      "error")


KEY_PATTERN = r"(?s)^(count|area|density):(.*):conf=(.*)$"
DIST_PATTERN = r"(?s)^dist:(.*):bins=(.*)$"
PREFIX_OPS = {"count": "Q1", "area": "Q2", "density": "Q3"}


def key_parameters(keys: DataFrame) -> DataFrame:
    """Parameters read back from cache key text: operation from the prefix, the
    zone as written, the printed threshold (0.0 for histogram keys) and bins."""
    k = F.col("key")
    prefix = F.regexp_extract(k, KEY_PATTERN, 1)
    is_dist = F.regexp_like(k, F.lit(DIST_PATTERN))
    op = F.when(is_dist, F.lit("Q5"))
    for p, o in PREFIX_OPS.items():
        op = op.when(prefix == p, F.lit(o))
    zone = F.when(is_dist, F.regexp_extract(k, DIST_PATTERN, 1)).otherwise(F.regexp_extract(k, KEY_PATTERN, 2))
    conf = F.when(is_dist, F.lit(0.0)).otherwise(J.numeric_text(F.regexp_extract(k, KEY_PATTERN, 3)))
    bins_num = J.numeric_text(F.regexp_extract(k, DIST_PATTERN, 2))
    bins = F.when(is_dist, F.when(bins_num >= 1, bins_num.try_cast("int"))).otherwise(F.lit(5))
    bad = conf.isNull() | bins.isNull()
    return keys.select("*", op.alias("op"), zone.alias("zone"), F.lit(None).cast("string").alias("zone_a"),
                       F.lit(None).cast("string").alias("zone_b"), conf.alias("min_confidence"),
                       bins.alias("bins"), F.when(bad, F.lit("key parameter is not a number")).alias("error"))


def warm_hot_keys(spark: SparkSession, base: str) -> DataFrame:
    """Answer the most requested cache keys so they can be stored ahead of demand."""
    features, zones = _zone_inputs(spark, base)
    top = R.top_keys(read_table(spark, base, "request_log"), HOT_KEYS).select("rank", "key", "requests")
    with releasing():
        out = saved(A.answer_requests(key_parameters(top), features, zones))
    return out.select("rank", "key", "requests", "feature_count", "avg_area", "total_area", "density", "bins",
                      "histogram")
