"""Metric events that the service's topics call for, against those that were logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import utc_floor
from zonewise.operators.lookups import decode_responses
from zonewise.operators.metrics import decode_metric_log
from zonewise.operators.requests import keyed_requests

#: The kind under which a logged event is compared: a lookup is either a hit or a miss.
COMPARED_KINDS = {"hit": "lookup", "miss": "lookup", "bad": "bad", "response": "response", "retry": "retry", "dlq": "dlq"}


def _hour(time: str) -> Column:
    return utc_floor(F.col(time), 3600).alias("hour")


def _sent_once(log: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The hours of a topic's objects, each payload text once, at its earliest delivery."""
    rows = J.with_parsed(log, "payload", "v").where(J.is_object(F.col("v")) & (F.lit(True) if wanted is None else wanted))
    return rows.groupBy(F.sha2("payload", 256).alias("text")).agg(F.min("published_at").alias("published_at")).select(_hour("published_at"))


def metric_coverage(request_log: DataFrame, miss_log: DataFrame, response_log: DataFrame, dlq_log: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Per hour and kind: events expected from the topics, events logged, and how many are missing.

    Each request calls for a lookup or a bad event, each reply for a response,
    each resend for a retry, and each dead letter for a retry and a dlq event.
    Producers may deliver a resend or a dead letter twice, which is one event.
    Logged events that were read again count once.
    """
    asked = keyed_requests(request_log).select(_hour("published_at"), F.when(F.col("key").isNull(), "bad").otherwise("lookup").alias("kind"))
    replied = decode_responses(response_log).select(_hour("published_at"), F.lit("response").alias("kind"))
    resent = _sent_once(miss_log, J.number(F.col("v"), "retry_count").isin(1.0, 2.0)).withColumn("kind", F.lit("retry"))
    dead = _sent_once(dlq_log).withColumn("kind", F.explode(F.array(F.lit("retry"), F.lit("dlq"))))
    expected = asked.union(replied).union(resent).union(dead).groupBy("hour", "kind").agg(F.count("*").alias("expected"))

    kinds = F.create_map(*(F.lit(text) for pair in COMPARED_KINDS.items() for text in pair))
    events = decode_metric_log(metric_log).where(F.col("event_time").isNotNull() & F.col("kind").isin(*COMPARED_KINDS))
    events = events.select("msg_partition", "msg_offset", _hour("event_time"), kinds[F.col("kind")].alias("kind")).distinct()
    logged = events.groupBy("hour", "kind").agg(F.count("*").alias("logged"))

    both = expected.join(logged, ["hour", "kind"], "full_outer").fillna(0, ["expected", "logged"])
    return both.select("hour", "kind", "expected", "logged", (F.col("expected") - F.col("logged")).alias("missing"))
