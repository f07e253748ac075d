"""Cache-service jobs replayed from the request and response topics."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import answer_history as history
from zonewise.operators import cache_size
from zonewise.operators import lookups as L
from zonewise.session import checkpoint_dir
from zonewise.sources.tables import read_table
from zonewise.sources.topics import topic_table_stream
from zonewise.streaming import lookups


def _logs(spark: SparkSession, base: str):
    return read_table(spark, base, "request_log"), read_table(spark, base, "response_log")


def classify_lookups(spark: SparkSession, base: str) -> DataFrame:
    return L.classify_lookups(*_logs(spark, base))


def miss_records(spark: SparkSession, base: str) -> DataFrame:
    return L.miss_records(*_logs(spark, base))


def store_response_results(spark: SparkSession, base: str) -> DataFrame:
    return L.store_response_results(read_table(spark, base, "response_log"))


def clean_responses(spark: SparkSession, base: str) -> DataFrame:
    return L.clean_responses(read_table(spark, base, "response_log"))


def response_latency_buckets(spark: SparkSession, base: str) -> DataFrame:
    return L.response_latency_buckets(read_table(spark, base, "response_log"))


def recent_keys(spark: SparkSession, base: str) -> DataFrame:
    return L.recent_keys(*_logs(spark, base))


def cache_size_curve(spark: SparkSession, base: str) -> DataFrame:
    return cache_size.cache_size_curve(read_table(spark, base, "request_log"))


def live_keys_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return L.live_keys_per_minute(read_table(spark, base, "response_log"))


def ambiguous_histogram_hits(spark: SparkSession, base: str) -> DataFrame:
    return L.ambiguous_histogram_hits(*_logs(spark, base), read_table(spark, base, "miss_log"))


def invalid_response_results(spark: SparkSession, base: str) -> DataFrame:
    return L.invalid_response_results(read_table(spark, base, "response_log"))


def answer_history(spark: SparkSession, base: str) -> DataFrame:
    return history.answer_history(read_table(spark, base, "response_log"))


def hourly_lookup_hit_ratio(spark: SparkSession, base: str) -> DataFrame:
    return L.hourly_lookup_hit_ratio(*_logs(spark, base))


def track_cache_requests(spark: SparkSession, base: str) -> DataFrame:
    return L.track_cache_requests(*_logs(spark, base))


def stateful_lookup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Cache lookups labelled by the streaming job, once it has read both topics to their end; its misses are published."""
    folder = f"{checkpoint_dir(spark)}/lookups-{uuid4()}"
    topics = (topic_table_stream(spark, base, name) for name in ("request_log", "response_log"))
    lookups.lookup_stream(*topics, f"{folder}/table", f"{folder}/state", trigger={"availableNow": True}).awaitTermination()
    return lookups.read_lookups(spark, f"{folder}/table")
