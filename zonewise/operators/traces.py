"""The path of each client request through the service's topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import seconds_between
from zonewise.operators.requests import with_request_key


def _objects(log: DataFrame) -> DataFrame:
    return J.with_parsed(log, "payload", "v").where(J.is_object(F.col("v")))


def _asked_for() -> Column:
    """The request_id of the request that a miss or a dead letter carries."""
    request = J.sub(F.col("v"), "request")
    return F.when(J.is_object(request), J.text(request, "request_id"))


def trace_requests(request_log: DataFrame, miss_log: DataFrame, response_log: DataFrame, dlq_log: DataFrame) -> DataFrame:
    """One row for each request_id: what became of it, its sends and replies, and how long it waited.

    Sends carry the request; replies repeat the key and start time of a send.
    Replies are counted for each start before they meet the sends, and
    everything known of a request then comes together in one aggregation.
    """
    v, start = F.col("v"), ["key", "inicio"]
    asked = with_request_key(_objects(request_log)).select(
        J.text(v, "request_id").alias("request_id"), F.struct("published_at", "msg_partition", "msg_offset", "key").alias("asked"))

    sent = _objects(miss_log).select(_asked_for().alias("request_id"), J.text(v, "key").alias("key"), J.number(v, "inicio").alias("inicio"))
    sent = sent.where("request_id IS NOT NULL AND key IS NOT NULL AND inicio IS NOT NULL").groupBy("request_id", *start).agg(F.count("*").alias("sends"))
    replied = _objects(response_log).select(J.text(v, "key").alias("key"), J.number(v, "inicio").alias("inicio"), "published_at").groupBy(*start).agg(
        F.count("*").alias("replies"), F.min("published_at").alias("answered_at"))
    sent = sent.join(replied, start, "left").drop(*start)
    dead = _objects(dlq_log).select(_asked_for().alias("request_id"), F.lit(True).alias("dead"))

    rows = asked.unionByName(sent, allowMissingColumns=True).unionByName(dead, allowMissingColumns=True).where(F.col("request_id").isNotNull())
    known = rows.groupBy("request_id").agg(
        F.min("asked").alias("asked"), F.count("asked").alias("deliveries"), F.coalesce(F.sum("sends"), F.lit(0)).alias("sends"),
        F.coalesce(F.sum("replies"), F.lit(0)).alias("replies"), F.min("answered_at").alias("answered_at"), F.coalesce(F.bool_or("dead"), F.lit(False)).alias("dead_lettered"))
    outcome = F.when(F.col("replies") > 0, "answered").when(F.col("sends") > 0, "unanswered").when(F.col("key").isNull(), "bad").otherwise("cached")
    return known.where("deliveries > 0").withColumns({"key": F.col("asked.key"), "requested_at": F.col("asked.published_at")}).select(
        "request_id", "key", "requested_at", "deliveries", "sends", "replies", "answered_at",
        seconds_between(F.col("answered_at"), F.col("requested_at")).alias("wait_s"), "dead_lettered", outcome.alias("outcome"))
