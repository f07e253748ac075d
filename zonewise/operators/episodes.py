"""Open-request episodes, rebuilt from the miss and response topics.

Per key, in time order (at one instant: responses, then deadlines, then
misses): a first-send miss opens an episode when none is open; later misses
neither reopen nor extend it.  Deadlines fall 5, 10 and 15 s after the
opening.  The first later response closes the episode 'answered' if it comes
no later than the third deadline; otherwise the third deadline closes it as a
'dead_letter'.  At the end of the data (``as_of``) an unclosed episode is
'open'.

The rule is a fold in time order, but its state is reset often: after any
response no episode is open, and a miss at least 15 s after the key's
previous miss always finds the previous episode closed.  The history of each
key therefore splits into independent segments between such reset points.
The segment boundaries come from bucketed ordered scans (no task ever holds a
whole key).  A segment whose misses all fall within one window of its first
holds a single episode and is closed with column expressions; only segments
spanning longer run a short fold in Python, grouped by (key, segment start).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import epoch_to_timestamp, seconds_between
from zonewise.operators.common import held, total
from zonewise.operators.lookups import decode_responses
from zonewise.operators.scans import running_max

TIMEOUT_SECONDS = 5  # time between a send and its deadline
MAX_RESENDS = 2  # resends before the third deadline dead-letters the request
DEADLINES = MAX_RESENDS + 1
US = 1_000_000
SCAN_BUCKET_US = 60 * US

EPISODE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("opened_us", T.LongType()),
    T.StructField("closed_us", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("retries", T.IntegerType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
])


def first_misses(miss_log: DataFrame) -> DataFrame:
    """First sends: JSON-object misses with a non-empty text key, retry_count 0
    or absent, and a start time (``inicio``); each at its start time."""
    v = F.col("v")
    d = J.with_parsed(miss_log, "payload", "v").where(J.is_object(v))
    rc_kind = J.kind(v, "retry_count")
    first = rc_kind.isNull() | (J.is_number_kind(rc_kind) & (F.try_variant_get(v, "$.retry_count", "double") == 0))
    d = d.select("msg_partition", "msg_offset", J.text(v, "key").alias("key"),
                 epoch_to_timestamp(J.number(v, "inicio")).alias("t"), J.json_text(v, "request").alias("request_json"),
                 first.alias("_first"), "published_at")
    return d.where((F.length("key") > 0) & F.col("t").isNotNull() & F.col("_first")).drop("_first")


def responses(response_log: DataFrame) -> DataFrame:
    """Replies with a non-empty text key, at their publish time."""
    return decode_responses(response_log).select("msg_partition", "msg_offset", "key", "published_at", "inicio")


def _fold_segment(timeout_us: int, deadlines: int):
    window_us = timeout_us * deadlines

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["t_us", "msg_partition", "msg_offset"], kind="stable")
        key = pdf["key"].iloc[0]
        as_of = int(pdf["as_of_us"].iloc[0])
        end = pdf["next_resp_us"].iloc[0]
        end = None if pd.isna(end) else int(end)
        out = []
        opened, opener = None, None
        for t, *miss in zip(pdf["t_us"].to_numpy(), pdf["msg_partition"].tolist(), pdf["msg_offset"].tolist()):
            t = int(t)
            if opened is not None and opened + window_us <= t:
                out.append((key, opened, opened + window_us, "dead_letter", deadlines, *opener))
                opened = None
            if opened is None:
                opened, opener = t, miss
        if opened is not None:
            if end is not None and end <= opened + window_us:
                passed = sum(1 for i in range(1, deadlines + 1) if opened + i * timeout_us < end)
                out.append((key, opened, end, "answered", passed, *opener))
            elif opened + window_us <= as_of:
                out.append((key, opened, opened + window_us, "dead_letter", deadlines, *opener))
            else:
                passed = sum(1 for i in range(1, deadlines) if opened + i * timeout_us <= as_of)
                out.append((key, opened, None, "open", passed, *opener))
        return pd.DataFrame(out, columns=[f.name for f in EPISODE_SCHEMA.fields]).astype(
            {"opened_us": "int64", "closed_us": "Int64", "retries": "int32", "msg_partition": "int32", "msg_offset": "int64"})

    return fold


def episode_segments(misses: DataFrame, replies: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS,
                     max_resends: int = MAX_RESENDS, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Each first-send miss with its segment (the latest reset point at or
    before it), the first reply strictly after it, and the data's end."""
    timeout_us = timeout_seconds * US
    window_us = timeout_us * (max_resends + 1)
    m = misses.select("key", F.unix_micros("t").alias("t_us"), "msg_partition", "msg_offset",
                      F.lit(1).alias("_rank"), F.unix_micros("t").alias("_miss_t"),
                      F.lit(None).cast("long").alias("_resp_t"))
    r = replies.select("key", F.unix_micros("published_at").alias("t_us"), "msg_partition", "msg_offset",
                       F.lit(0).alias("_rank"),
                       F.lit(None).cast("long").alias("_miss_t"), F.unix_micros("published_at").alias("_resp_t"))
    u = held(m.unionByName(r))
    as_of = total(u, F.max("t_us"))

    # the previous miss strictly earlier: a gap of a full window resets the key
    u = running_max(u, "_miss_t", "t_us", "_prev_miss", keys=["key"], strict=True, bucket_us=bucket_us)
    gap = F.col("_miss_t").isNotNull() & (F.col("_prev_miss").isNull()
                                          | (F.col("_miss_t") - F.col("_prev_miss") >= F.lit(window_us)))
    u = held(u.withColumn("_gap_t", F.when(gap, F.col("_miss_t"))))
    # latest reset at or before each row; first response strictly after it
    u = held(running_max(u, ["_resp_t", "_gap_t"], "t_us", ["_last_resp", "_last_gap"], keys=["key"],
                         tie=["_rank", "msg_partition", "msg_offset"], bucket_us=bucket_us))
    u = running_max(u, "_resp_t", "t_us", "next_resp_us", keys=["key"], strict=True, reverse=True,
                    bucket_us=bucket_us)
    return u.where(F.col("_rank") == 1).select(
        "key", "t_us", "msg_partition", "msg_offset", "next_resp_us",
        F.greatest("_last_resp", "_last_gap").alias("segment"), as_of.alias("as_of_us"))


def _close_single(g: DataFrame, timeout_us: int, deadlines: int) -> DataFrame:
    """Close a segment that holds one episode (all its misses fall within one
    window of the first): answered by the segment's ending reply if it comes in
    time, else dead-lettered at the last deadline, else still open at as_of."""
    window_us = timeout_us * deadlines
    o, end, as_of = F.col("opened_us"), F.col("next_resp_us"), F.col("as_of_us")
    answered = end.isNotNull() & (end <= o + F.lit(window_us))
    dead = ~answered & (o + F.lit(window_us) <= as_of)
    passed_before_reply = F.least(F.lit(deadlines), F.greatest(F.lit(0), F.ceil((end - o) / F.lit(timeout_us)) - 1))
    passed_by_end = F.least(F.lit(deadlines - 1), F.greatest(F.lit(0), F.floor((as_of - o) / F.lit(timeout_us))))
    return g.select(
        "key", "opened_us",
        F.when(answered, end).when(dead, o + F.lit(window_us)).alias("closed_us"),
        F.when(answered, F.lit("answered")).when(dead, F.lit("dead_letter")).otherwise(F.lit("open"))
         .alias("outcome"),
        F.when(answered, passed_before_reply).when(dead, F.lit(deadlines)).otherwise(passed_by_end)
         .cast("int").alias("retries"),
        "msg_partition", "msg_offset")


def build_episodes(misses: DataFrame, replies: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS,
                   max_resends: int = MAX_RESENDS, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """One row per episode: key, opened_at, closed_at, outcome, retries, request_json.

    Most segments hold one episode and are closed with column expressions;
    only segments whose misses span a full window run the Python fold.
    """
    timeout_us = timeout_seconds * US
    deadlines = max_resends + 1
    window_us = timeout_us * deadlines
    seg = held(episode_segments(misses, replies, timeout_seconds, max_resends, bucket_us))
    g = seg.groupBy("key", "segment").agg(
        F.min(F.struct("t_us", "msg_partition", "msg_offset")).alias("_first"),
        F.max("t_us").alias("_last"), F.max("next_resp_us").alias("next_resp_us"),
        F.max("as_of_us").alias("as_of_us"))
    g = g.select("key", "segment", F.col("_first.t_us").alias("opened_us"),
                 "_first.msg_partition", "_first.msg_offset", "_last", "next_resp_us", "as_of_us")
    single = _close_single(g.where(F.col("_last") - F.col("opened_us") < F.lit(window_us)), timeout_us, deadlines)
    long_segments = g.where(F.col("_last") - F.col("opened_us") >= F.lit(window_us)).select("key", "segment")
    chained = seg.join(long_segments, ["key", "segment"], "left_semi") \
                 .groupBy("key", "segment").applyInPandas(_fold_segment(timeout_us, deadlines), EPISODE_SCHEMA)
    # only keys and times went through the scans; the opening miss brings its request along now
    opening = misses.select("msg_partition", "msg_offset", "request_json").dropDuplicates(["msg_partition", "msg_offset"])
    ep = single.unionByName(chained).join(opening, ["msg_partition", "msg_offset"], "left")
    return ep.select("key", F.timestamp_micros("opened_us").alias("opened_at"),
                     F.timestamp_micros("closed_us").alias("closed_at"), "outcome", "retries", "request_json")


def request_episodes(miss_log: DataFrame, response_log: DataFrame, **kw) -> DataFrame:
    return build_episodes(first_misses(miss_log), responses(response_log), **kw)


def timeout_events(episodes: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS,
                   max_resends: int = MAX_RESENDS) -> DataFrame:
    """A 'retry' row per passed deadline and a 'dlq' row per dead letter."""
    deadlines = max_resends + 1
    retry = episodes.where(F.col("retries") > 0).select(
        "key", "opened_at", F.explode(F.sequence(F.lit(1), F.col("retries"))).alias("retry_count"))
    retry = retry.select("key", "opened_at", F.lit("retry").alias("kind"), "retry_count",
                         F.timestamp_micros(F.unix_micros("opened_at") + F.col("retry_count") * F.lit(
                             timeout_seconds * US)).alias("event_time"))
    dlq = episodes.where(F.col("outcome") == "dead_letter").select(
        "key", "opened_at", F.lit("dlq").alias("kind"), F.lit(deadlines).alias("retry_count"),
        F.timestamp_micros(F.unix_micros("opened_at") + F.lit(deadlines * timeout_seconds * US)).alias("event_time"))
    return retry.unionByName(dlq)


def derived_dead_letters(episodes: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS,
                         max_resends: int = MAX_RESENDS) -> DataFrame:
    deadlines = max_resends + 1
    d = episodes.where(F.col("outcome") == "dead_letter")
    return d.select("key", F.col("opened_at").alias("started_at"),
                    F.timestamp_micros(F.unix_micros("opened_at") + F.lit(deadlines * timeout_seconds * US))
                     .alias("dead_at"),
                    F.lit(deadlines).alias("retry_count"), "request_json")


def correlate(replies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Each reply with the retry count of the episode it closes (0 if none).

    Among replies of a key at the closing instant, the first by (partition,
    offset) is the closing one.
    """
    ans = episodes.where(F.col("outcome") == "answered").select(
        F.col("key").alias("e_key"), F.col("closed_at").alias("e_closed"), F.col("retries").alias("e_retries"))
    j = replies.join(ans, (replies["key"] == ans["e_key"]) & (replies["published_at"] == ans["e_closed"]), "left")
    first = F.row_number().over(Window.partitionBy("key", "published_at").orderBy("msg_partition", "msg_offset"))
    j = j.withColumn("closes", F.col("e_key").isNotNull() & (first == 1))
    started = epoch_to_timestamp(F.col("inicio"))
    lat = F.when(started.isNull(), F.lit(0.0)).otherwise(seconds_between(F.col("published_at"), started))
    return j.select("msg_partition", "msg_offset", "key", F.col("published_at").alias("received_at"), "closes",
                    F.when(F.col("closes"), F.col("e_retries")).otherwise(F.lit(0)).alias("retry_count"),
                    lat.alias("latency_s"))


def outstanding(episodes: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    o = episodes.where(F.col("outcome") == "open")
    nxt = F.timestamp_micros(F.unix_micros("opened_at") + (F.col("retries") + 1) * F.lit(timeout_seconds * US))
    return o.select("key", "opened_at", "retries", nxt.alias("next_deadline"))


def outcomes_by_key(episodes: DataFrame) -> DataFrame:
    ans = F.col("outcome") == "answered"
    return episodes.groupBy("key").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(ans).alias("answered"),
        F.count_if(F.col("outcome") == "dead_letter").alias("dead_letters"),
        F.count_if(F.col("outcome") == "open").alias("open"),
        F.avg(F.when(ans, seconds_between(F.col("closed_at"), F.col("opened_at")))).alias("avg_answer_s"),
        F.max("retries").alias("max_retries"))


def logged_dead_letters(dlq_log: DataFrame) -> DataFrame:
    """Dead letters as logged: every message, with its fields when readable."""
    v = F.col("v")
    d = J.with_parsed(dlq_log, "payload", "v")
    obj = J.is_object(v)
    return d.select("msg_partition", "msg_offset", "published_at",
                    F.when(obj, J.text(v, "key")).alias("key"), F.when(obj, J.integer(v, "retry_count"))
                    .alias("retry_count"), F.when(obj, J.json_text(v, "request")).alias("request_json"),
                    F.when(obj, epoch_to_timestamp(J.number(v, "inicio"))).alias("started_at"))


def reconcile_dead_letters(dlq_log: DataFrame, derived: DataFrame) -> DataFrame:
    logged = logged_dead_letters(dlq_log).where(F.col("key").isNotNull() & F.col("started_at").isNotNull()) \
        .groupBy("key", "started_at").agg(F.count(F.lit(1)).alias("log_messages"))
    dd = derived.select("key", "started_at").distinct().withColumn("derived", F.lit(True))
    j = logged.join(dd, ["key", "started_at"], "full_outer")
    return j.select("key", "started_at", F.col("log_messages").isNotNull().alias("in_log"),
                    F.coalesce(F.col("derived"), F.lit(False)).alias("derived"),
                    F.coalesce(F.col("log_messages"), F.lit(0)).cast("long").alias("log_messages"))


def extra_responses(replies: DataFrame, episodes: DataFrame, correlated: DataFrame,
                    bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Replies that arrive after an episode closed and before the key's next
    episode opens, not counting the closing reply itself.

    Opens and closes of a key alternate, so each reply is assigned to the
    latest mark before it (closes sort before, opens after, a reply at the
    same instant); a reply whose latest mark is a close is surplus.
    """
    closing = correlated.where("closes").select("msg_partition", "msg_offset", F.lit(True).alias("_closing"))
    r = replies.join(closing, ["msg_partition", "msg_offset"], "left").where(F.col("_closing").isNull()) \
               .select("key", F.unix_micros("published_at").alias("t_us"), F.lit(1).alias("_rank"),
                       F.lit(None).cast("long").alias("_mark"))
    closes = episodes.where(F.col("closed_at").isNotNull()).select(
        "key", F.unix_micros("closed_at").alias("t_us"), F.lit(0).alias("_rank"),
        (F.unix_micros("closed_at") * 4).alias("_mark"))
    opens = episodes.select("key", F.unix_micros("opened_at").alias("t_us"), F.lit(2).alias("_rank"),
                            (F.unix_micros("opened_at") * 4 + 2).alias("_mark"))
    u = running_max(r.unionByName(closes).unionByName(opens), "_mark", "t_us", "_last", keys=["key"],
                    tie=["_rank"], bucket_us=bucket_us)
    extra = u.where((F.col("_rank") == 1) & (F.col("_last") % 4 == 0)) \
             .groupBy("key", (F.col("_last") / 4).cast("long").alias("_closed_us")).agg(
                 F.count(F.lit(1)).alias("extra"))
    e = episodes.where(F.col("closed_at").isNotNull()).withColumn("_closed_us", F.unix_micros("closed_at"))
    return e.join(extra, ["key", "_closed_us"]).select("key", "opened_at", "outcome", "extra")


def resend_audit(miss_log: DataFrame) -> DataFrame:
    v = F.col("v")
    d = J.with_parsed(miss_log, "payload", "v").where(J.is_object(v))
    rc = F.when(~J.present(v, "retry_count"), F.lit(0)).otherwise(J.integer(v, "retry_count"))
    d = d.select("published_at", J.text(v, "key").alias("key"), epoch_to_timestamp(J.number(v, "inicio"))
                 .alias("started_at"), rc.alias("rc")).where((F.length("key") > 0) & F.col("started_at").isNotNull())
    return d.groupBy("key", "started_at").agg(
        F.count(F.lit(1)).alias("sends"), F.max("rc").alias("max_retry"),
        F.min("published_at").alias("first_sent_at"), F.max("published_at").alias("last_sent_at"))


def orphan_responses(response_log: DataFrame, miss_log: DataFrame) -> DataFrame:
    """Replies whose (key, start time) matches no forwarded miss."""
    r = responses(response_log).where(F.col("inicio").isNotNull())
    v = F.col("v")
    m = J.with_parsed(miss_log, "payload", "v").where(J.is_object(v)).select(
        J.text(v, "key").alias("key"), J.number(v, "inicio").alias("inicio")) \
        .where(F.col("key").isNotNull() & F.col("inicio").isNotNull()).distinct()
    o = r.join(m, ["key", "inicio"], "left_anti")
    return o.select("msg_partition", "msg_offset", "key", epoch_to_timestamp(F.col("inicio")).alias("started_at"))


def unanswered_dead_letters(dlq_log: DataFrame, response_log: DataFrame) -> DataFrame:
    """Dead-lettered requests that never got a reply: one row per key and start time.

    Start times agree to the microsecond.  ``inicio_json`` is the start time as
    the earliest dead letter writes it, so that a message can repeat it unchanged.
    """
    v, start = F.col("v"), epoch_to_timestamp(J.number(F.col("v"), "inicio")).alias("started_at")
    dead = J.with_parsed(dlq_log, "payload", "v").where(J.is_object(v) & J.is_object(J.sub(v, "request"))).select(
        J.text(v, "key").alias("key"), start,
        F.struct("published_at", "msg_partition", "msg_offset", J.json_text(v, "request").alias("request_json"), J.json_text(v, "inicio").alias("inicio_json")).alias("letter"))
    dead = dead.where((F.length("key") > 0) & F.col("started_at").isNotNull()).groupBy("key", "started_at").agg(
        F.min("letter").alias("first"), F.count("*").alias("dead_letters"))
    replied = J.with_parsed(response_log, "payload", "v").where(J.is_object(v)).select(J.text(v, "key").alias("key"), start)
    return dead.join(replied, ["key", "started_at"], "left_anti").select(
        "key", "started_at", F.col("first.published_at").alias("dead_at"), "dead_letters", "first.request_json", "first.inicio_json")
