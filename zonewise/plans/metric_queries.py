"""Metrics-topic and collector jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import collector as C
from zonewise.operators import coverage
from zonewise.operators import metrics as M
from zonewise.session import checkpoint_dir
from zonewise.sources.tables import read_table
from zonewise.sources.topics import topic_table_stream
from zonewise.streaming import alerts


def _events(spark: SparkSession, base: str) -> DataFrame:
    return M.decode_metric_log(read_table(spark, base, "metric_log"))


def decode_metric_log(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base)


def event_kind_flags(spark: SparkSession, base: str) -> DataFrame:
    return M.event_kind_flags(_events(spark, base))


def stream_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The seventeen window measures over the whole topic (replays counted again);
    equal to the final state of the streaming job, late events included."""
    return M.window_metrics(_events(spark, base))


def window_metrics_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """The window measures with each topic message counted once."""
    log = M.deduplicate_replays(read_table(spark, base, "metric_log"))
    return M.window_metrics(M.decode_metric_log(log))


def window_metrics_responses_only(spark: SparkSession, base: str) -> DataFrame:
    return M.window_latency_responses_only(_events(spark, base))


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    return M.running_totals(_events(spark, base))


def metric_log_replays(spark: SparkSession, base: str) -> DataFrame:
    return M.replays(read_table(spark, base, "metric_log"))


def late_metric_events(spark: SparkSession, base: str) -> DataFrame:
    return M.late_events(_events(spark, base))


def late_window_drops(spark: SparkSession, base: str) -> DataFrame:
    return M.late_window_drops(_events(spark, base))


def hourly_kind_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.hourly_kind_counts(_events(spark, base))


def key_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    return M.key_hit_rates(_events(spark, base))


def key_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return M.key_latency_percentiles(_events(spark, base))


def latency_by_operation(spark: SparkSession, base: str) -> DataFrame:
    return M.latency_by_operation(_events(spark, base))


def approx_distinct_keys_daily(spark: SparkSession, base: str) -> DataFrame:
    return M.approx_distinct_keys_daily(_events(spark, base))


def metric_coverage(spark: SparkSession, base: str) -> DataFrame:
    return coverage.metric_coverage(*(read_table(spark, base, name) for name in ("request_log", "miss_log", "response_log", "dlq_log", "metric_log")))


def collect_metric_posts(spark: SparkSession, base: str) -> DataFrame:
    return C.collect_metric_posts(read_table(spark, base, "metric_posts"))


def rejected_metric_posts(spark: SparkSession, base: str) -> DataFrame:
    return C.rejected_metric_posts(read_table(spark, base, "metric_posts"))


def accepted_event_count(spark: SparkSession, base: str) -> DataFrame:
    return C.accepted_event_count(read_table(spark, base, "metric_posts"))


def metric_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts that the streaming job raises, once it has read the metrics topic to its end."""
    folder = f"{checkpoint_dir(spark)}/alerts-{uuid4()}"
    alerts.alert_stream(topic_table_stream(spark, base, "metric_log"), folder, f"{folder}/state", trigger={"availableNow": True}).awaitTermination()
    return alerts.read_alerts(spark, folder)
