"""The metrics topic: decoding, kind flags, sliding-window service measures and
the per-key, per-hour and per-day reports built on the decoded events.

Each event carries an epoch-seconds ``timestamp``, a kind (``tipo``), a cache
key (``clave``), a ``retry_count``, a latency in seconds (``latencia``, 0.0
except on responses) and a ``service``.  Windows are one minute long and
slide every thirty seconds, so every event lands in two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import event_time, utc_date, utc_floor
from zonewise.operators.scans import running_max

# Event kinds that have a counter (and a 0/1 flag) in the window measures.
COUNTED_KINDS = ("hit", "miss", "retry", "dlq", "response", "eviction")
FLAG_NAMES = {"hit": "is_hit", "miss": "is_miss", "retry": "is_retry", "dlq": "is_dlq",
              "response": "is_response", "eviction": "is_eviction"}
COUNT_NAMES = {"hit": "hits", "miss": "misses", "retry": "retries", "dlq": "dlq",
               "response": "responses", "eviction": "evictions"}
WINDOW_SIZE = "60 seconds"
WINDOW_SLIDE = "30 seconds"
LATENESS = "2 minutes"
LATENESS_SECONDS = 120
SLOW_RESPONSE_SECONDS = 5.0
DISTINCT_KEYS_RSD = 0.01  # relative standard deviation of the distinct-key sketch

WINDOW_COLUMNS = ("window_start", "window_end", "throughput", "hits", "misses", "retries", "dlq", "responses",
                  "evictions", "avg_latency", "p50_latency", "p95_latency", "max_latency", "avg_retry",
                  "max_retry", "hit_rate", "miss_rate", "retry_rate", "dlq_rate")


METRIC_FIELDS = ("timestamp", "tipo", "clave", "retry_count", "latencia", "service")


def with_metric_fields(df: DataFrame, v: str = "_v") -> DataFrame:
    """Add the six typed fields of the metric event in VARIANT column ``v``
    (each null unless of its JSON type), the whole-second event time and a
    corrupt flag.  The object test and the JSON types are computed once, in
    their own projection, and then only referenced."""
    vc = F.col(v)
    d = J.with_kinds(df.withColumn("_obj", J.is_object(vc)), v, METRIC_FIELDS, prefix="_mk_")
    k = {f: F.col("_mk_" + f) for f in METRIC_FIELDS}
    obj = F.col("_obj")
    d = d.withColumns({
        "timestamp": F.when(obj, J.number(vc, "timestamp", k["timestamp"])),
        "kind": F.when(obj, J.text(vc, "tipo", k["tipo"])),
        "key": F.when(obj, J.text(vc, "clave", k["clave"])),
        "retry_count": F.when(obj, J.integer(vc, "retry_count", k["retry_count"])),
        "latency": F.when(obj, J.number(vc, "latencia", k["latencia"])),
        "service": F.when(obj, J.text(vc, "service", k["service"])),
        "corrupt": ~obj,
    })
    d = d.withColumn("event_time", event_time(F.col("timestamp")))
    return d.drop("_obj", *["_mk_" + f for f in METRIC_FIELDS])


def decode_metric_log(log: DataFrame) -> DataFrame:
    """Every message with the six typed fields, whole-second event time and a
    corrupt flag for payloads that are not JSON objects."""
    d = with_metric_fields(J.with_parsed(log.select("msg_partition", "msg_offset", "published_at", "payload"),
                                         "payload", "_v", "metric_log"))
    return d.select("msg_partition", "msg_offset", "published_at", "timestamp", "kind", "key", "retry_count",
                    "latency", "service", "event_time", "corrupt")


def with_kind_flags(events: DataFrame) -> DataFrame:
    """One 0/1 column per counted kind; the kind must match exactly."""
    return events.withColumns({FLAG_NAMES[k]: F.when(F.col("kind") == k, 1).otherwise(0) for k in COUNTED_KINDS})


def event_kind_flags(events: DataFrame) -> DataFrame:
    return with_kind_flags(events).select("msg_partition", "msg_offset", "kind", *FLAG_NAMES.values())


def _rates(df: DataFrame) -> DataFrame:
    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    hm = F.col("hits") + F.col("misses")
    return df.withColumns({
        "hit_rate": ratio(F.col("hits"), hm), "miss_rate": ratio(F.col("misses"), hm),
        "retry_rate": ratio(F.col("retries"), F.col("throughput")),
        "dlq_rate": ratio(F.col("dlq"), F.col("throughput")),
    })


def window_measures() -> list[Column]:
    """The aggregate part of the seventeen window measures (rates come after).
    Kind counts are sums of the 0/1 flags of ``with_kind_flags``."""
    return [
        F.count(F.lit(1)).alias("throughput"),
        *[F.sum(FLAG_NAMES[k]).cast("long").alias(COUNT_NAMES[k]) for k in COUNTED_KINDS],
        F.avg("latency").alias("avg_latency"),
        F.percentile_approx("latency", [0.5, 0.95]).alias("_pct"),
        F.max("latency").alias("max_latency"),
        F.avg("retry_count").alias("avg_retry"),
        F.max("retry_count").alias("max_retry"),
    ]


def finish_windows(agg: DataFrame) -> DataFrame:
    out = agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "*") \
             .withColumn("p50_latency", F.col("_pct")[0]).withColumn("p95_latency", F.col("_pct")[1])
    return _rates(out).select(*WINDOW_COLUMNS)


def window_metrics(events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Seventeen service measures per sliding window of event time.

    Events with no event time are left out; empty windows give no row.  The
    aggregation is partial (map-side) then final, one shuffle of window keys.
    """
    e = with_kind_flags(events.where(F.col("event_time").isNotNull()))
    return finish_windows(e.groupBy(F.window("event_time", size, slide)).agg(*window_measures()))


def deduplicate_replays(log: DataFrame) -> DataFrame:
    """Each (partition, offset) once: replayed copies of a message are identical."""
    return log.dropDuplicates(["msg_partition", "msg_offset"])


def window_latency_responses_only(events: DataFrame, size: str = WINDOW_SIZE,
                                  slide: str = WINDOW_SLIDE) -> DataFrame:
    """Latency statistics per window over response events alone."""
    e = events.where(F.col("event_time").isNotNull())
    lat = F.when(F.col("kind") == "response", F.col("latency"))
    g = e.groupBy(F.window("event_time", size, slide)).agg(
        F.count_if(F.col("kind") == "response").alias("responses"), F.avg(lat).alias("avg_latency"),
        F.percentile_approx(lat, [0.5, 0.95]).alias("_pct"), F.max(lat).alias("max_latency"))
    return g.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "responses", "avg_latency", F.col("_pct")[0].alias("p50_latency"),
                    F.col("_pct")[1].alias("p95_latency"), "max_latency")


def running_totals(events: DataFrame) -> DataFrame:
    """Totals of hits, misses, dead letters and retries over all events."""
    return events.agg(*[F.count_if(F.col("kind") == k).alias(n)
                        for k, n in (("hit", "hits"), ("miss", "misses"), ("dlq", "dlq"), ("retry", "retries"))])


def replays(log: DataFrame) -> DataFrame:
    """(partition, offset) pairs read more than once, with their copy count."""
    return log.groupBy("msg_partition", "msg_offset").agg(F.count(F.lit(1)).alias("copies")) \
              .where(F.col("copies") > 1)


def late_events(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Events more than ``lateness_seconds`` behind the newest event time already
    published (strictly earlier ``published_at``), each message counted once."""
    e = deduplicate_replays(events).where(F.col("event_time").isNotNull()) \
        .withColumn("_pub_us", F.unix_micros("published_at")).withColumn("_et_us", F.unix_micros("event_time"))
    e = running_max(e, "_et_us", "_pub_us", "_max_before", strict=True)
    wm = F.col("_max_before") - F.lit(lateness_seconds * 1_000_000)
    late = e.where(F.col("_max_before").isNotNull() & (F.col("_et_us") < wm))
    return late.select("msg_partition", "msg_offset", "published_at", "event_time",
                       F.timestamp_micros(wm).alias("watermark"),
                       ((F.col("_max_before") - F.col("_et_us")) / F.lit(1_000_000.0)).alias("lateness_s"))


def hourly_kind_counts(events: DataFrame) -> DataFrame:
    e = events.where(F.col("event_time").isNotNull())
    return e.groupBy(utc_floor(F.col("event_time"), 3600).alias("hour"), "kind").agg(
        F.count(F.lit(1)).alias("events"))


def key_hit_rates(events: DataFrame) -> DataFrame:
    g = events.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("kind") == "hit").alias("hits"),
        F.count_if(F.col("kind") == "miss").alias("misses"))
    return g.withColumn("hit_rate", F.coalesce(
        F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("misses")).cast("double")), F.lit(0.0)))


def _responses(events: DataFrame) -> DataFrame:
    return events.where((F.col("kind") == "response") & F.col("key").isNotNull() & F.col("latency").isNotNull())


def key_latency_percentiles(events: DataFrame) -> DataFrame:
    g = _responses(events).groupBy("key").agg(
        F.count(F.lit(1)).alias("responses"), F.percentile_approx("latency", [0.5, 0.95]).alias("_pct"),
        F.max("latency").alias("max_latency"))
    return g.select("key", "responses", F.col("_pct")[0].alias("p50_latency"), F.col("_pct")[1].alias("p95_latency"),
                    "max_latency")


def latency_by_operation(events: DataFrame) -> DataFrame:
    r = _responses(events).withColumn("op", F.substring_index("key", ":", 1))
    return r.groupBy("op").agg(F.count(F.lit(1)).alias("responses"), F.avg("latency").alias("avg_latency"),
                               F.max("latency").alias("max_latency"),
                               F.count_if(F.col("latency") >= SLOW_RESPONSE_SECONDS).alias("slow"))


def approx_distinct_keys_daily(events: DataFrame, rsd: float = DISTINCT_KEYS_RSD) -> DataFrame:
    e = events.where(F.col("event_time").isNotNull())
    return e.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("key", rsd).alias("distinct_keys"))


def late_window_drops(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
                      size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """Per window, events a live watermark of ``lateness_seconds`` would drop.

    The live watermark at an event's arrival is the newest event time published
    strictly before it, minus the lateness.  A window drops the event when the
    window's end is at or before that watermark (a later window may still count it).
    """
    e = deduplicate_replays(events).where(F.col("event_time").isNotNull()) \
        .withColumn("_pub_us", F.unix_micros("published_at")).withColumn("_et_us", F.unix_micros("event_time"))
    e = running_max(e, "_et_us", "_pub_us", "_max_before", strict=True)
    e = e.withColumn("_wm", F.col("_max_before") - F.lit(lateness_seconds * 1_000_000))
    w = e.select("_wm", F.window("event_time", f"{size_seconds} seconds", f"{slide_seconds} seconds").alias("w"))
    dropped = w.where(F.col("_wm").isNotNull() & (F.unix_micros(F.col("w.end")) <= F.col("_wm")))
    return dropped.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.count(F.lit(1)).alias("dropped_events"))
