"""Episode jobs: open requests, timeouts, dead letters and reply correlation."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.timefns import epoch_seconds
from zonewise.operators import episodes as E
from zonewise.operators import incidents
from zonewise.operators import lookups as L
from zonewise.operators import traces as T
from zonewise.operators.common import releasing
from zonewise.session import checkpoint_dir, saved
from zonewise.sources.tables import read_table
from zonewise.sources.topics import topic_table_stream
from zonewise.streaming import episodes as live
from zonewise.streaming import outputs


def _episodes(spark: SparkSession, base: str) -> DataFrame:
    """All episodes, computed once however many parts of a job read them."""
    with releasing():
        return saved(E.request_episodes(read_table(spark, base, "miss_log"), read_table(spark, base, "response_log")))


def request_episodes(spark: SparkSession, base: str) -> DataFrame:
    return _episodes(spark, base)


def stateful_episode_stream(spark: SparkSession, base: str) -> DataFrame:
    """Episodes from the streaming job, once it has read both topics to their end; it publishes resends and dead letters."""
    folder = f"{checkpoint_dir(spark)}/episodes-{uuid4()}"
    topics = (topic_table_stream(spark, base, name) for name in ("miss_log", "response_log"))
    live.episode_stream(*topics, f"{folder}/table", f"{folder}/state", trigger={"availableNow": True}).awaitTermination()
    return live.read_episodes(spark, f"{folder}/table")


def timeout_metric_events(spark: SparkSession, base: str) -> DataFrame:
    return E.timeout_events(_episodes(spark, base))


def derived_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    return E.derived_dead_letters(_episodes(spark, base))


def report_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    return E.logged_dead_letters(read_table(spark, base, "dlq_log"))


def correlate_responses(spark: SparkSession, base: str) -> DataFrame:
    replies = E.responses(read_table(spark, base, "response_log"))
    return E.correlate(replies, _episodes(spark, base))


def outstanding_requests(spark: SparkSession, base: str) -> DataFrame:
    return E.outstanding(_episodes(spark, base))


def episode_outcomes_by_key(spark: SparkSession, base: str) -> DataFrame:
    return E.outcomes_by_key(_episodes(spark, base))


def dead_letter_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return E.reconcile_dead_letters(read_table(spark, base, "dlq_log"), E.derived_dead_letters(_episodes(spark, base)))


def extra_responses(spark: SparkSession, base: str) -> DataFrame:
    replies = E.responses(read_table(spark, base, "response_log"))
    episodes = _episodes(spark, base)
    return E.extra_responses(replies, episodes, E.correlate(replies, episodes))


def resend_audit(spark: SparkSession, base: str) -> DataFrame:
    return E.resend_audit(read_table(spark, base, "miss_log"))


def trace_requests(spark: SparkSession, base: str) -> DataFrame:
    return T.trace_requests(*(read_table(spark, base, name) for name in ("request_log", "miss_log", "response_log", "dlq_log")))


def service_incidents(spark: SparkSession, base: str) -> DataFrame:
    return incidents.service_incidents(read_table(spark, base, "miss_log"), read_table(spark, base, "response_log"), _episodes(spark, base))


def redrive_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Dead-lettered requests without a reply; each is sent once more, as a file of messages for the miss topic in the shared folder."""
    due = saved(E.unanswered_dead_letters(read_table(spark, base, "dlq_log"), read_table(spark, base, "response_log")))
    outputs.publish_redriven(due, fmt="text", path=f"{checkpoint_dir(spark)}/redriven-{uuid4()}/cache_miss")
    return due.drop("inicio_json")


def orphan_responses(spark: SparkSession, base: str) -> DataFrame:
    return E.orphan_responses(read_table(spark, base, "response_log"), read_table(spark, base, "miss_log"))


METRIC_EVENT_COLUMNS = ("timestamp", "kind", "key", "retry_count", "latency", "service")


def derived_metric_events(spark: SparkSession, base: str) -> DataFrame:
    """The metric events the cache service posts, derived from its topics:
    one per lookup outcome (hit, miss, bad), one per reply, and one per
    passed deadline and dead letter."""
    request_log, response_log = read_table(spark, base, "request_log"), read_table(spark, base, "response_log")
    lookups = L.request_outcomes(request_log, response_log).select(
        epoch_seconds(F.col("requested_at")).alias("timestamp"), F.col("outcome").alias("kind"), "key",
        F.lit(0).alias("retry_count"), F.lit(0.0).alias("latency"))
    replies = E.responses(response_log)
    episodes = _episodes(spark, base)
    answered = E.correlate(replies, episodes).select(
        epoch_seconds(F.col("received_at")).alias("timestamp"), F.lit("response").alias("kind"), "key",
        "retry_count", F.col("latency_s").alias("latency"))
    timeouts = E.timeout_events(episodes).select(
        epoch_seconds(F.col("event_time")).alias("timestamp"), "kind", "key", "retry_count",
        F.lit(0.0).alias("latency"))
    return lookups.unionByName(answered).unionByName(timeouts).withColumn("service", F.lit("cache")) \
                  .select(*METRIC_EVENT_COLUMNS)
