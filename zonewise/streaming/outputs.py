"""What the service publishes and sets aside, from the tables that the jobs compute.

Messages go to a topic in Kafka, or to a folder of text files with one JSON
message on each line.  Rejected input goes to quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import epoch_seconds
from zonewise.operators import collector, episodes, lookups, requests
from zonewise.sources.topics import publish


def publish_accepted_posts(posts: DataFrame, topic: str = "metrics-topic", **where) -> None:
    """Accepted metric posts, with defaults for the fields they lack."""
    publish(collector.published_event_json(posts), F.col("value"), topic, **where)


def publish_misses(records: DataFrame, topic: str = "cache_miss", **where) -> None:
    """Miss records, for the responder."""
    publish(lookups.miss_message_json(records), F.col("value"), topic, **where)


def resends(found: DataFrame) -> DataFrame:
    """The messages of an episode's passed deadlines: the opening miss again, with retry_count 1, 2 and at last 3."""
    sent = found.where(F.col("retries") > 0).withColumn("retry_count", F.explode(F.sequence(F.lit(1), F.col("retries"))))
    value = F.to_json(F.struct("key", J.parse("request_json").alias("request"), "retry_count", epoch_seconds(F.col("opened_at")).alias("inicio")))
    return sent.select("key", "opened_at", "retry_count", value.alias("value"))


def publish_timeouts(found: DataFrame, resend_topic: str = "cache_miss", dead_topic: str = "cache_dlq", resend_path: str | None = None,
                     dead_path: str | None = None, **where) -> None:
    """Resend overdue misses; the last deadline makes a dead letter instead."""
    messages, last = resends(found), F.col("retry_count") == episodes.DEADLINES
    publish(messages.where(~last), F.col("value"), resend_topic, path=resend_path, **where)
    publish(messages.where(last), F.col("value"), dead_topic, path=dead_path, **where)


def publish_redriven(due: DataFrame, topic: str = "cache_miss", **where) -> None:
    """Unanswered dead letters as first sends again, with the start time they had."""
    value = F.to_json(F.struct("key", J.parse("request_json").alias("request"), F.lit(0).alias("retry_count"), J.parse("inicio_json").alias("inicio")))
    publish(due, value, topic, **where)


def publish_metric_events(events: DataFrame, topic: str = "metrics-topic", **where) -> None:
    """Derived metric events, under the names that the collector reads."""
    names = {"timestamp": "timestamp", "kind": "tipo", "key": "clave", "retry_count": "retry_count", "latency": "latencia", "service": "service"}
    publish(events, F.to_json(F.struct(*(F.col(c).alias(n) for c, n in names.items())), {"ignoreNullFields": "false"}), topic, **where)


def quarantine_requests(log: DataFrame, path: str) -> None:
    """Request messages that the cache rejects, with the reason."""
    requests.bad_requests(log).write.mode("append").parquet(path)


def quarantine_posts(posts: DataFrame, path: str) -> None:
    """Metric posts that the collector rejects, with the reason."""
    collector.rejected_metric_posts(posts).write.mode("append").parquet(path)
