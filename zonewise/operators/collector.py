"""The metrics collector: validate posted event bodies, fill absent fields with
defaults and hand the accepted events on to the metrics topic.

A body is accepted when it is a JSON object with at least one field.  Defaults
fill absent fields only; a field sent as ``null`` stays null, and a field of
the wrong JSON type reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import epoch_seconds

# Defaults for absent fields: kind, latency, retries, service.
DEFAULT_KIND = "unknown"
DEFAULT_LATENCY = 0.0
DEFAULT_RETRY_COUNT = 0
DEFAULT_SERVICE = "cache"


def _with_parsed(posts: DataFrame) -> DataFrame:
    return J.with_parsed(posts, "body", "_v")


def rejection_reason(body: Column, v: Column) -> Column:
    k = J.kind(v)
    return (F.when(body.isNull() | (k == "VOID"), F.lit("no_body"))
             .when(v.isNull(), F.lit("not_json"))
             .when(k == "OBJECT<>", F.lit("empty_object"))
             .when(~F.startswith(k, F.lit("OBJECT<")), F.lit("not_object")))


def normalized_fields(v: Column, received_at: Column) -> list[Column]:
    def field(name: str, read: Column, default: Column) -> Column:
        return F.when(J.present(v, name), read).otherwise(default)
    return [
        field("timestamp", J.number(v, "timestamp"), epoch_seconds(received_at)).alias("timestamp"),
        field("tipo", J.text(v, "tipo"), F.lit(DEFAULT_KIND)).alias("kind"),
        J.text(v, "clave").alias("key"),
        field("retry_count", J.integer(v, "retry_count"), F.lit(DEFAULT_RETRY_COUNT)).alias("retry_count"),
        field("latencia", J.number(v, "latencia"), F.lit(DEFAULT_LATENCY)).alias("latency"),
        field("service", J.text(v, "service"), F.lit(DEFAULT_SERVICE)).alias("service"),
    ]


def collect_metric_posts(posts: DataFrame) -> DataFrame:
    """Accepted events with defaults applied; the body is kept as posted."""
    p = _with_parsed(posts)
    acc = p.where(J.is_nonempty_object(F.col("_v")))
    return acc.select("received_at", *normalized_fields(F.col("_v"), F.col("received_at")), "body")


def rejected_metric_posts(posts: DataFrame) -> DataFrame:
    p = _with_parsed(posts).withColumn("reason", rejection_reason(F.col("body"), F.col("_v")))
    return p.where(F.col("reason").isNotNull()).select("received_at", "body", "reason")


def accepted_event_count(posts: DataFrame) -> DataFrame:
    """The collector's health figure: accepted and refused bodies."""
    ok = J.is_nonempty_object(J.parse(F.col("body")))
    return posts.agg(F.count_if(ok).alias("events_received"), F.count_if(~ok).alias("rejected"))


def published_event_json(posts: DataFrame) -> DataFrame:
    """Accepted bodies as the JSON text the collector publishes: absent fields
    are added with their defaults in front, every posted field keeps its value."""
    p = _with_parsed(posts).where(J.is_nonempty_object(F.col("_v")))
    v = F.col("_v")
    ts = F.unix_micros("received_at") / F.lit(1_000_000.0)
    missing = F.concat_ws(", ", *[
        F.when(~J.present(v, "timestamp"), F.concat(F.lit('"timestamp": '), ts.cast("string"))),
        F.when(~J.present(v, "tipo"), F.lit(f'"tipo": "{DEFAULT_KIND}"')),
        F.when(~J.present(v, "retry_count"), F.lit(f'"retry_count": {DEFAULT_RETRY_COUNT}')),
        F.when(~J.present(v, "latencia"), F.lit(f'"latencia": {DEFAULT_LATENCY}')),
        F.when(~J.present(v, "service"), F.lit(f'"service": "{DEFAULT_SERVICE}"')),
    ])
    body = F.to_json(v)  # one line, whatever white space was posted
    rest = F.substr(body, F.lit(2))
    value = F.when(missing == "", body).otherwise(F.concat(F.lit("{"), missing, F.lit(", "), rest))
    return p.select("received_at", value.alias("value"))
