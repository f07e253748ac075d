"""The cache's lookups and result store, replayed from the request and response logs.

A write is a response message with a non-empty text key, at its publish time.
A request of key k at time t is a hit when the latest write of k at or before
t is younger than the time to live; a hit does not renew it.  The as-of match
is an ordered scan per key, run in (key, TTL-wide bucket) slices so that a hot
key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import add_seconds, epoch_to_timestamp, seconds_between, utc_floor
from zonewise.operators.common import total
from zonewise.operators.requests import bind_threshold, with_request_key
from zonewise.operators.scans import numbered, running_max

TTL_SECONDS = 60
CACHE_CAPACITY = 5
KEY_PREFIXES = ("count", "area", "density", "dist")
LATENCY_BUCKETS = (("negative", None, 0.0), ("0_5", 0.0, 5.0), ("5_10", 5.0, 10.0), ("10_15", 10.0, 15.0),
                   ("15_up", 15.0, None))


def decode_responses(log: DataFrame) -> DataFrame:
    """Response messages that are JSON objects with a non-empty text key."""
    d = J.with_parsed(log, "payload", "v").where(J.is_object(F.col("v")))
    d = d.withColumn("key", J.text(F.col("v"), "key")).where(F.length("key") > 0)
    return d.select("msg_partition", "msg_offset", "published_at", "key", "v",
                    J.number(F.col("v"), "inicio").alias("inicio"),
                    J.integer(F.col("v"), "retry_count").alias("retry_count"))


def writes(log: DataFrame) -> DataFrame:
    return decode_responses(log).select("msg_partition", "msg_offset", "key", F.col("published_at").alias("written_at"),
                                        "v")


def keyed_request_log(log: DataFrame) -> DataFrame:
    """Request messages with a cache key, at their publish time."""
    k = with_request_key(J.with_parsed(log, "payload", "v"))
    return k.where(F.col("key").isNotNull()).select(
        "msg_partition", "msg_offset", J.text(F.col("v"), "request_id").alias("request_id"),
        J.text(F.col("v"), "operacion").alias("op"), "key", F.col("published_at").alias("requested_at"), "v",
        "payload")


def classify(requests: DataFrame, writes_: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Label keyed requests hit or miss against the latest earlier write.

    A write at the same instant as a request counts as earlier.  Returns the
    request columns plus ``outcome`` and ``written_at`` (null on a miss).
    """
    r = requests.withColumn("_t", F.unix_micros("requested_at")).withColumn("_rank", F.lit(1)) \
                .withColumn("_w", F.lit(None).cast("long"))
    w = writes_.select("key", F.unix_micros("written_at").alias("_t")).withColumn("_rank", F.lit(0)) \
               .withColumn("_w", F.col("_t"))
    u = r.unionByName(w, allowMissingColumns=True)
    s = running_max(u, "_w", "_t", "_last_write", keys=["key"], tie=["_rank"], bucket_us=ttl_seconds * 1_000_000)
    s = s.where(F.col("_rank") == 1)
    hit = F.col("_last_write").isNotNull() & (F.col("_t") - F.col("_last_write") < F.lit(ttl_seconds * 1_000_000))
    return s.withColumn("outcome", F.when(hit, F.lit("hit")).otherwise(F.lit("miss"))) \
            .withColumn("written_at", F.when(hit, F.timestamp_micros("_last_write"))) \
            .drop("_t", "_rank", "_w", "_last_write")


def classify_lookups(request_log: DataFrame, response_log: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    c = classify(keyed_request_log(request_log), writes(response_log), ttl_seconds)
    return c.select("msg_partition", "msg_offset", "request_id", "key", "requested_at", "outcome", "written_at")


def miss_records(request_log: DataFrame, response_log: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The record the cache forwards for each miss: key, request, retry 0, start time."""
    c = classify(keyed_request_log(request_log), writes(response_log), ttl_seconds)
    return c.where(F.col("outcome") == "miss").select(
        "msg_partition", "msg_offset", "key", F.col("payload").alias("request_json"),
        F.lit(0).alias("retry_count"), F.col("requested_at").alias("started_at"))


def miss_message_json(records: DataFrame) -> DataFrame:
    """Miss records as the JSON the miss topic carries (start time in epoch seconds)."""
    value = F.to_json(F.struct(F.col("key"), J.parse(F.col("request_json")).alias("request"),
                               F.col("retry_count"),
                               (F.unix_micros("started_at") / F.lit(1_000_000.0)).alias("inicio")))
    return records.select(value.alias("value"))


def store_results(writes_: DataFrame, as_of, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The newest result per key; a tie at one instant goes to the larger
    (partition, offset).  ``as_of`` is a timestamp column or scalar subquery."""
    g = writes_.groupBy("key").agg(
        F.max(F.struct("written_at", "msg_partition", "msg_offset",
                       J.json_text(F.col("v"), "resultado").alias("result_json"))).alias("_newest"),
        F.count(F.lit(1)).alias("writes"))
    out = g.select("key", F.col("_newest.written_at").alias("written_at"), "writes",
                   F.col("_newest.result_json").alias("result_json"))
    out = out.withColumn("expires_at", add_seconds(F.col("written_at"), ttl_seconds))
    return out.select("key", "written_at", "expires_at", "writes", "result_json",
                      (F.col("expires_at") > as_of).alias("live"))


def store_response_results(response_log: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    as_of = total(response_log, F.max("published_at"))
    return store_results(writes(response_log), as_of, ttl_seconds)


def clean_responses(response_log: DataFrame) -> DataFrame:
    d = decode_responses(response_log)
    started = F.coalesce(epoch_to_timestamp(F.col("inicio")), F.col("published_at"))
    return d.select("msg_partition", "msg_offset", "key", F.col("published_at").alias("received_at"),
                    started.alias("started_at"), "retry_count") \
            .withColumn("latency_s", seconds_between(F.col("received_at"), F.col("started_at"))) \
            .select("msg_partition", "msg_offset", "key", "received_at", "started_at", "latency_s", "retry_count")


def response_latency_buckets(response_log: DataFrame) -> DataFrame:
    lat = F.col("latency_s")
    bucket = F.when(lat < 0, F.lit("negative")).when(lat < 5, F.lit("0_5")).when(lat < 10, F.lit("5_10")) \
              .when(lat < 15, F.lit("10_15")).otherwise(F.lit("15_up"))
    counts = clean_responses(response_log).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("responses"))
    spark = response_log.sparkSession
    names = spark.createDataFrame([(b[0], i) for i, b in enumerate(LATENCY_BUCKETS)], "bucket string, pos int")
    return names.join(F.broadcast(counts), "bucket", "left") \
                .select("bucket", F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"))


def recent_keys(request_log: DataFrame, response_log: DataFrame, capacity: int = CACHE_CAPACITY,
                ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Keys by last touch (hits and writes); the first ``capacity`` are kept.

    Ranking runs over ranges of the per-key table (one row per key), not over events.
    """
    w_ = writes(response_log)
    c = classify(keyed_request_log(request_log), w_, ttl_seconds)
    touches = c.where(F.col("outcome") == "hit").select("key", F.col("requested_at").alias("t")) \
               .unionByName(w_.select("key", F.col("written_at").alias("t")))
    last = touches.groupBy("key").agg(F.max("t").alias("last_touch"))
    ranked = numbered(last, [F.desc("last_touch"), F.asc("key")], "recency_rank")
    return ranked.select("key", "last_touch", F.col("recency_rank").cast("int")) \
                 .withColumn("kept", F.col("recency_rank") <= capacity)


def live_keys_per_minute(response_log: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Keys holding an unexpired result at each whole minute.

    Each write is counted at the one minute mark b with b - 60 s < w <= b, so
    no write is copied; the minute grid is generated from the data's span.
    """
    minute = 60 * 1_000_000
    w_ = writes(response_log).withColumn("_us", F.unix_micros("written_at"))
    at = (F.ceil(F.col("_us") / F.lit(minute)) * F.lit(minute)).cast("long")
    per = w_.groupBy(at.alias("_at")).agg(F.countDistinct("key").alias("live_keys"),
                                          F.count(F.lit(1)).alias("writes_last_minute"))
    span = w_.agg(F.min("_us").alias("lo"), F.max("_us").alias("hi"))
    grid = span.select(F.explode(F.sequence(
        (F.floor(F.col("lo") / F.lit(minute)) * F.lit(minute)).cast("long"),
        (F.floor(F.col("hi") / F.lit(minute)) * F.lit(minute) + F.lit(minute)).cast("long"),
        F.lit(minute).cast("long"))).alias("_at"))
    return grid.join(per, "_at", "left").select(
        F.timestamp_micros("_at").alias("at"),
        F.coalesce(F.col("live_keys"), F.lit(0)).cast("long").alias("live_keys"),
        F.coalesce(F.col("writes_last_minute"), F.lit(0)).cast("long").alias("writes_last_minute"))


def ambiguous_histogram_hits(request_log: DataFrame, response_log: DataFrame, miss_log: DataFrame,
                             ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Q5 hits whose stored result was computed for a different threshold."""
    w_ = writes(response_log)
    c = classify(keyed_request_log(request_log), w_, ttl_seconds)
    hits = c.where((F.col("outcome") == "hit") & (F.col("op") == "Q5")).select(
        "msg_partition", "msg_offset", "key", "written_at",
        bind_threshold(F.col("v"), J.kind(F.col("v"), "confidence_min")).alias("request_confidence"))
    stored = w_.groupBy("key", "written_at").agg(
        F.max(F.struct("msg_partition", "msg_offset", J.number(F.col("v"), "inicio").alias("inicio")))
         .alias("_w")).select(F.col("key").alias("s_key"), F.col("written_at").alias("s_at"),
                              F.col("_w.inicio").alias("inicio"))
    mv = J.with_parsed(miss_log, "payload", "v").where(J.is_object(F.col("v")))
    mv = mv.select("msg_partition", "msg_offset", J.text(F.col("v"), "key").alias("m_key"),
                   J.number(F.col("v"), "inicio").alias("m_inicio"), J.sub(F.col("v"), "request").alias("rq"))
    mv = mv.where(F.col("m_key").isNotNull() & F.col("m_inicio").isNotNull())
    mv = mv.select("m_key", "m_inicio", "msg_partition", "msg_offset",
                   bind_threshold(F.col("rq"), J.kind(F.col("rq"), "confidence_min")).alias("conf"))
    first_miss = mv.groupBy("m_key", "m_inicio").agg(
        F.min(F.struct("msg_partition", "msg_offset", "conf")).alias("_m")) \
        .select("m_key", "m_inicio", F.col("_m.conf").alias("stored_confidence"), F.lit(True).alias("_found"))
    j = hits.join(stored, (hits["key"] == stored["s_key"]) & (hits["written_at"] == stored["s_at"]), "left")
    j = j.join(first_miss, (j["key"] == first_miss["m_key"]) & (j["inicio"] == first_miss["m_inicio"]), "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    out = j.select("msg_partition", "msg_offset", "key", "request_confidence",
                   F.when(found, F.col("stored_confidence")).alias("stored_confidence"), found.alias("found"))
    return out.where(~F.col("found") | ~F.col("request_confidence").eqNullSafe(F.col("stored_confidence")))


def _fits(prefix, r):
    k = J.kind(r)
    obj = F.coalesce(F.startswith(k, F.lit("OBJECT<")), F.lit(False))
    count_ok = (J.kind(r, "conteo") == "BIGINT") & (F.try_variant_get(r, "$.conteo", "long") >= 0)
    area_ok = J.is_number_kind(J.kind(r, "promedio_area")) & J.is_number_kind(J.kind(r, "total_area"))
    density_ok = J.is_number_kind(J.kind(r, "densidad"))
    bins = F.try_variant_get(r, "$.bins", "long")
    hist = F.try_variant_get(r, "$.histograma", "array<variant>")
    entry_ok = F.forall(hist, lambda e: F.coalesce(F.startswith(J.kind(e), F.lit("OBJECT<")), F.lit(False))
                        & (J.kind(e, "intervalo") == "STRING") & (J.kind(e, "frecuencia") == "BIGINT")
                        & (F.try_variant_get(e, "$.frecuencia", "long") >= 0))
    dist_ok = ((J.kind(r, "bins") == "BIGINT") & (bins >= 1) & F.startswith(J.kind(r, "histograma"), F.lit("ARRAY<"))
               & ((F.size(hist) == 0) | (F.size(hist) == bins)) & entry_ok)
    ok = (F.when(prefix == "count", count_ok).when(prefix == "area", area_ok)
           .when(prefix == "density", density_ok).when(prefix == "dist", dist_ok))
    return obj & F.coalesce(ok, F.lit(False))


def invalid_response_results(response_log: DataFrame) -> DataFrame:
    """Replies whose result does not have the shape of their key's operation."""
    d = decode_responses(response_log).withColumn("r", J.sub(F.col("v"), "resultado")) \
        .withColumn("prefix", F.substring_index("key", ":", 1)) \
        .withColumn("_rk", J.kind(F.col("r")))
    reason = (F.when(F.col("r").isNull() | (F.col("_rk") == "VOID"), F.lit("null_result"))
               .when(~F.col("prefix").isin(*KEY_PREFIXES), F.lit("unknown_prefix"))
               .when(~_fits(F.col("prefix"), F.col("r")), F.lit("shape")))
    return d.select("msg_partition", "msg_offset", "key", reason.alias("reason")).where(F.col("reason").isNotNull())


def request_outcomes(request_log: DataFrame, response_log: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Every request message with its cache outcome: hit, miss or bad."""
    k = with_request_key(J.with_parsed(request_log, "payload", "v"))
    keyed = k.where(F.col("key").isNotNull()).select(
        "msg_partition", "msg_offset", "key", F.col("published_at").alias("requested_at"), "v")
    c = classify(keyed, writes(response_log), ttl_seconds).select(
        "msg_partition", "msg_offset", "key", "requested_at", "outcome", "written_at")
    bad = k.where(F.col("key").isNull()).select(
        "msg_partition", "msg_offset", "key", F.col("published_at").alias("requested_at"),
        F.lit("bad").alias("outcome"), F.lit(None).cast("timestamp").alias("written_at"))
    return c.unionByName(bad)


def hourly_lookup_hit_ratio(request_log: DataFrame, response_log: DataFrame,
                            ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    o = request_outcomes(request_log, response_log, ttl_seconds)
    g = o.groupBy(utc_floor(F.col("requested_at"), 3600).alias("hour")).agg(
        F.count_if(F.col("outcome") == "hit").alias("hits"), F.count_if(F.col("outcome") == "miss").alias("misses"),
        F.count_if(F.col("outcome") == "bad").alias("bad"))
    return g.withColumn("hit_ratio", F.coalesce(
        F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("misses")).cast("double")), F.lit(0.0)))


def track_cache_requests(request_log: DataFrame, response_log: DataFrame,
                         ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The cache service over whole logs: each request's outcome, and for hits
    the stored result it is answered with."""
    o = request_outcomes(request_log, response_log, ttl_seconds)
    w_ = writes(response_log)
    stored = w_.groupBy("key", "written_at").agg(
        F.max(F.struct("msg_partition", "msg_offset", J.json_text(F.col("v"), "resultado").alias("r")))
         .alias("_w")).select(F.col("key").alias("s_key"), F.col("written_at").alias("s_at"),
                              F.col("_w.r").alias("result_json"))
    j = o.join(stored, (o["key"] == stored["s_key"]) & (o["written_at"] == stored["s_at"]), "left")
    return j.select("msg_partition", "msg_offset", "key", "requested_at", "outcome", "written_at", "result_json")
