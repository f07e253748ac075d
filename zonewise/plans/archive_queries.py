"""The archive of all topics of the service."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonewise.session import checkpoint_dir
from zonewise.sources.topics import topic_table_stream
from zonewise.streaming import archive

TOPICS = {"queries": "request_log", "cache_miss": "miss_log", "responses": "response_log", "cache_dlq": "dlq_log", "metrics-topic": "metric_log"}


def archive_topics(spark: SparkSession, base: str) -> DataFrame:
    """Archive the five topics, read as streams to their end, and report what was stored on each day."""
    folder = f"{checkpoint_dir(spark)}/archive-{uuid4()}"
    streams = [archive.archive_stream(topic_table_stream(spark, base, table), topic, f"{folder}/table", f"{folder}/state/{topic}", {"availableNow": True})
               for topic, table in TOPICS.items()]
    for stream in streams:
        stream.awaitTermination()
    return archive.archive_report(spark, f"{folder}/table")
