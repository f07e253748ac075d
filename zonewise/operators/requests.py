"""Request messages: decoding, parameter binding, cache keys and rejects.

A request payload is a JSON object with ``request_id``, ``operacion`` (Q1-Q5),
``zona_id``, ``confidence_min``, and for Q4 ``zona_id_a``/``zona_id_b``, for
Q5 ``bins``.  Binding follows the responder: an absent threshold is 0, absent
bins are 5, and a parameter that cannot be read is flagged rather than
stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.text import with_python_texts
from zonewise.functions.timefns import epoch_to_timestamp, utc_floor
from zonewise.operators.common import total

# Operations the cache can key, with the prefix of their keys.
KEY_PREFIXES = {"Q1": "count", "Q2": "area", "Q3": "density", "Q5": "dist"}
SINGLE_ZONE_OPS = ("Q1", "Q2", "Q3", "Q5")
DEFAULT_THRESHOLD = 0.0  # what the responder queries when no threshold is sent
DEFAULT_BINS = 5
KEY_DEFAULT_THRESHOLD = "0.5"  # what the cache prints in a key when none is sent
KEY_DEFAULT_BINS = "5"


def _integer_text(s: Column) -> Column:
    t = F.trim(s)
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?[0-9]+$")), t.try_cast("int"))


REQUEST_FIELDS = ("request_id", "operacion", "zona_id", "zona_id_a", "zona_id_b", "confidence_min", "bins")


def bind_threshold(v: Column, k: Column) -> Column:
    """confidence_min: a JSON number or numeric text; 0.0 when absent; else null."""
    return F.when(k.isNull(), F.lit(DEFAULT_THRESHOLD)).otherwise(J.number_or_numeric_text(v, "confidence_min", k))


def bind_bins(v: Column, k: Column) -> Column:
    """bins: 5 when absent; an integer or integer text as is; a fraction cut to its
    whole part; null for other text, null, or anything below 1."""
    raw = (F.when(k.isNull(), F.lit(DEFAULT_BINS))
            .when(k == "BIGINT", F.try_variant_get(v, "$.bins", "int"))
            .when(J.is_number_kind(k), F.try_variant_get(v, "$.bins", "double").try_cast("int"))
            .when(k == "STRING", _integer_text(F.try_variant_get(v, "$.bins", "string"))))
    return F.when(raw >= 1, raw)


def with_request_fields(df: DataFrame, v: str) -> DataFrame:
    """Add the typed parameters of the request object in VARIANT column ``v``:
    parsed, request_id, op, zone, zone_a, zone_b, min_confidence, bins, error.
    The JSON types are derived once, in their own projection."""
    vc = F.col(v)
    d = J.with_kinds(df.withColumn("parsed", J.is_object(vc)), v, REQUEST_FIELDS, prefix="_rk_")
    k = {f: F.col("_rk_" + f) for f in REQUEST_FIELDS}
    parsed = F.col("parsed")
    fields = {
        "request_id": J.text(vc, "request_id", k["request_id"]), "op": J.text(vc, "operacion", k["operacion"]),
        "zone": J.text(vc, "zona_id", k["zona_id"]), "zone_a": J.text(vc, "zona_id_a", k["zona_id_a"]),
        "zone_b": J.text(vc, "zona_id_b", k["zona_id_b"]),
        "min_confidence": bind_threshold(vc, k["confidence_min"]), "bins": bind_bins(vc, k["bins"]),
    }
    d = d.withColumns({n: F.when(parsed, e) for n, e in fields.items()})
    error = (F.when(~parsed, F.lit("payload is not a JSON object"))
              .when(F.col("min_confidence").isNull(), F.lit("confidence_min is not a number"))
              .when(F.col("bins").isNull(), F.lit("bins is not a whole number of at least 1")))
    return d.withColumn("error", error).drop(*["_rk_" + f for f in REQUEST_FIELDS])


def with_request_key(df: DataFrame, v: str = "v", out: str = "key") -> DataFrame:
    """Add the cache key of the request object in VARIANT column ``v``, printed
    the way the cache service formats it; null for operations it cannot key and
    for payloads that are not objects."""
    d = with_python_texts(df, v, [("_kz", "zona_id", "None"), ("_kc", "confidence_min", KEY_DEFAULT_THRESHOLD),
                                  ("_kb", "bins", KEY_DEFAULT_BINS)])
    op = J.text(F.col(v), "operacion")
    z, c, b = F.col("_kz"), F.col("_kc"), F.col("_kb")
    key = F.when(op == "Q5", F.concat(F.lit("dist:"), z, F.lit(":bins="), b))
    for o in ("Q1", "Q2", "Q3"):
        key = key.when(op == o, F.concat(F.lit(KEY_PREFIXES[o] + ":"), z, F.lit(":conf="), c))
    d = d.withColumn(out, F.when(J.is_object(F.col(v)), key)).drop("_kz", "_kc", "_kb")
    # Fenced: the key text is a large expression, and a filter on it pushed
    # into this projection would compile it twice.
    return J.observed(d, "request_keys", F.count_if(F.col(out).isNotNull()).alias("keyed"))


def decode_requests(log: DataFrame) -> DataFrame:
    """Every request message with its parsed payload ``v`` and bound parameters."""
    return with_request_fields(J.with_parsed(log, "payload", "v"), "v")


def bind_requests(log: DataFrame) -> DataFrame:
    d = decode_requests(log)
    return d.select("msg_partition", "msg_offset", "parsed", "request_id", "op", "zone", "zone_a", "zone_b",
                    "min_confidence", "bins", "error")


def keyed_requests(log: DataFrame) -> DataFrame:
    """Request messages with their cache key (null when unkeyable or unreadable)."""
    return with_request_key(J.with_parsed(log, "payload", "v"))


def request_keys(log: DataFrame) -> DataFrame:
    k = keyed_requests(log).where(J.is_object(F.col("v")))
    return k.select("msg_partition", "msg_offset", J.text(F.col("v"), "request_id").alias("request_id"),
                    J.text(F.col("v"), "operacion").alias("op"), "key")


def request_verdicts(log: DataFrame) -> DataFrame:
    """Every message with its key and why the cache rejects it (null if accepted)."""
    k = keyed_requests(log)
    obj = J.is_object(F.col("v"))
    reason = F.when(~obj, F.lit("not_object")).when(F.col("key").isNull(), F.lit("no_key"))
    return k.select("*", F.when(obj, J.text(F.col("v"), "request_id")).alias("request_id"),
                    F.when(obj, J.text(F.col("v"), "operacion")).alias("op"), reason.alias("reason"))


def bad_requests(log: DataFrame) -> DataFrame:
    return request_verdicts(log).where(F.col("reason").isNotNull()) \
        .select("msg_partition", "msg_offset", "published_at", "request_id", "op", "reason", "payload")


def bind_misses(log: DataFrame) -> DataFrame:
    """Miss messages whose payload holds a request object, with its bound parameters."""
    d = J.with_parsed(log, "payload", "v").withColumn("rq", J.sub(F.col("v"), "request")) \
           .where(J.is_object(F.col("v")) & J.is_object(F.col("rq")))
    rc = F.when(J.present(F.col("v"), "retry_count"), J.integer(F.col("v"), "retry_count")).otherwise(F.lit(0))
    d = d.select("msg_partition", "msg_offset", "published_at", J.text(F.col("v"), "key").alias("key"),
                 epoch_to_timestamp(J.number(F.col("v"), "inicio")).alias("started_at"),
                 rc.alias("retry_count"), "rq")
    return with_request_fields(d, "rq").drop("rq")


def single_zone_params(decoded: DataFrame) -> DataFrame:
    """Distinct (zone, min_confidence) of readable single-zone requests."""
    return decoded.where(F.col("op").isin(*SINGLE_ZONE_OPS) & F.col("zone").isNotNull()
                         & F.col("min_confidence").isNotNull()) \
                  .select("zone", "min_confidence").distinct()


def request_op_mix(log: DataFrame) -> DataFrame:
    d = J.with_parsed(log, "payload", "v")
    g = d.select(J.text(F.col("v"), "operacion").alias("op"), J.text(F.col("v"), "request_id").alias("rid")) \
         .groupBy("op").agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("rid").alias("distinct_requests"))
    return g.withColumn("share", F.col("messages") / total(log))


def request_rate_per_minute(log: DataFrame) -> DataFrame:
    d = J.with_parsed(log, "payload", "v")
    return d.groupBy(utc_floor(F.col("published_at"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(J.text(F.col("v"), "request_id")).alias("distinct_requests"))


def duplicate_requests(log: DataFrame) -> DataFrame:
    """Request ids delivered more than once; copies are equal when min and max payload agree."""
    d = J.with_parsed(log, "payload", "v").withColumn("rid", J.text(F.col("v"), "request_id")) \
           .where(F.col("rid").isNotNull())
    g = d.groupBy(F.col("rid").alias("request_id")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        (F.min("payload") == F.max("payload")).alias("same_payload"))
    return g.where(F.col("copies") >= 2)


def key_counts(log: DataFrame) -> DataFrame:
    return keyed_requests(log).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("requests"))


def top_keys(log: DataFrame, k: int) -> DataFrame:
    """The k most requested keys (ties to the smaller key text) with rank and share."""
    counts = key_counts(log)
    top = counts.orderBy(F.desc("requests"), F.asc("key")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "requests",
                      (F.col("requests") / total(counts, F.sum("requests"))).alias("share"))


def hot_keys_topk(log: DataFrame, k: int = 10) -> DataFrame:
    return top_keys(log, k)
