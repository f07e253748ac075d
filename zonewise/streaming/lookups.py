"""Cache lookups labelled live: each request a hit or a miss by the newest reply stored before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import lookups as L
from zonewise.sources.sinks import write_batch
from zonewise.sources.topics import publish
from zonewise.streaming.settling import LATENESS, Event, Settle, settled_rows, settled_stream, waiting_events

WRITE, REQUEST = 0, 1
#: State is kept for so many groups of keys, and for stretches of so many microseconds.
KEY_GROUPS, STRETCH_US = 32, 4 * 3600 * 1_000_000
COLUMNS = ("msg_partition", "msg_offset", "request_id", "key", "requested_at", "outcome", "written_at")


def settle_lookups(ttl_us: int = L.TTL_SECONDS * 1_000_000) -> Settle:
    """Labels the requests of a key up to a time; of the writes before it only the newest stays, while it is young enough."""
    def settle(events: list[Event], before: int, until: int):
        rows, newest = [], None
        for event in (e for e in events if e.t_us < until):
            if event.rank == WRITE:
                newest = event
            else:
                hit = newest is not None and event.t_us - newest.t_us < ttl_us
                rows.append({"kind": "lookup", **event._asdict(), "end_us": newest.t_us if hit else None, "outcome": "hit" if hit else "miss"})
        keep = newest is not None and until - newest.t_us < ttl_us
        return rows, [*([newest] if keep else []), *(e for e in events if e.t_us >= until)], newest.t_us + ttl_us if keep else None

    return settle


def lookup_events(requests: DataFrame, responses: DataFrame, lateness: str = LATENESS, ttl_us: int = L.TTL_SECONDS * 1_000_000) -> DataFrame:
    """Keyed requests and stored replies of both topics as one stream.

    A reply is part of every stretch of time in which it can still answer a request.
    """
    asked = L.keyed_request_log(requests.withWatermark("published_at", lateness)).select(
        "key", F.col("requested_at").alias("published_at"), F.unix_micros("requested_at").alias("t_us"), F.lit(REQUEST).alias("rank"), "msg_partition", "msg_offset",
        F.col("request_id").alias("name"), F.col("payload").alias("text"))
    stored = L.writes(responses.withWatermark("published_at", lateness)).select(
        "key", F.col("written_at").alias("published_at"), F.unix_micros("written_at").alias("t_us"), F.lit(WRITE).alias("rank"), "msg_partition", "msg_offset",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("text"))
    def start(t: Column) -> Column:
        return t - F.pmod(t, F.lit(STRETCH_US))

    t = F.col("t_us")
    last = F.when(F.col("rank") == WRITE, t + ttl_us - 1).otherwise(t)
    stretches = asked.union(stored).withColumn("start", F.explode(F.sequence(start(t), start(last), F.lit(STRETCH_US))))
    return stretches.withColumn("part", F.concat_ws("-", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)), "start")).drop("start")


def _misses(labelled: DataFrame) -> DataFrame:
    """Miss records of labelled requests, which carry their payload."""
    return L.miss_message_json(labelled.where(F.col("outcome") == "miss").select(
        "key", F.col("text").alias("request_json"), F.lit(0).alias("retry_count"), F.timestamp_micros("t_us").alias("started_at")))


def lookup_stream(requests: DataFrame, responses: DataFrame, path: str, checkpoint: str, miss_topic: str = "cache_miss", out_format: str = "text",
                  out_options: dict | None = None, lateness: str = LATENESS, trigger: dict | None = None):
    """Label each keyed request and forward the misses.

    A request is settled once the watermark is behind it, and its miss is then
    published to miss_topic: in Kafka, or as files in the folder
    ``path-topic``, where a replayed batch replaces its own.
    """
    def send(rows: DataFrame, batch_id: int) -> None:
        missed = _misses(rows.where(F.col("kind") == "lookup"))
        if out_format == "kafka":
            publish(missed, F.col("value"), miss_topic, "kafka", options=out_options)
        else:
            write_batch(missed, f"{path.rstrip('/')}-{miss_topic}", batch_id, out_format)

    return settled_stream(lookup_events(requests, responses, lateness), settle_lookups(), path, checkpoint, send, trigger)


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Every request that the stream has seen, as a hit or a miss: like ``classify_lookups`` over the same messages."""
    settled = settled_rows(spark, path, "lookup").select(
        "msg_partition", "msg_offset", F.col("name").alias("request_id"), "key", F.timestamp_micros("t_us").alias("requested_at"), "outcome",
        F.timestamp_micros("end_us").alias("written_at"))
    waiting = waiting_events(spark, path).withColumn("requested_at", F.timestamp_micros("t_us"))
    asked = waiting.where(F.col("rank") == REQUEST).select("msg_partition", "msg_offset", F.col("name").alias("request_id"), "key", "requested_at")
    stored = waiting.where(F.col("rank") == WRITE).select("key", F.col("requested_at").alias("written_at"))
    return settled.select(*COLUMNS).unionByName(L.classify(asked, stored).select(*COLUMNS))
