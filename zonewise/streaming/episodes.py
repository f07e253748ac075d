"""Open requests followed live: resends and dead letters at their deadlines, and every episode once it is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import epoch_seconds
from zonewise.operators import episodes as E
from zonewise.sources.sinks import write_batch
from zonewise.sources.topics import publish
from zonewise.streaming.settling import LATENESS, Event, Settle, settled_rows, settled_stream, waiting_events

REPLY, MISS = 0, 2  # at one instant, deadlines come between the two


def settle_episodes(timeout_us: int = E.TIMEOUT_SECONDS * E.US, deadlines: int = E.DEADLINES) -> Settle:
    """Closes the episodes of a key, and names the deadlines that passed, up to a time."""
    def settle(events: list[Event], before: int, until: int):
        rows, opening = [], None

        def passed(end: int) -> int:
            """Deadlines of the open episode before end; those not announced yet are messages."""
            due = [n for n in range(1, deadlines + 1) if opening.t_us + n * timeout_us < end]
            rows.extend({"kind": "message", **opening._asdict(), "times": n} for n in due if opening.t_us + n * timeout_us >= before)
            return len(due)

        def close(end: int, outcome: str, times: int) -> None:
            rows.append({"kind": "episode", **opening._asdict(), "end_us": end, "outcome": outcome, "times": times})

        for event in (e for e in events if e.t_us < until):
            last = opening.t_us + deadlines * timeout_us if opening else None
            if opening and (last < event.t_us or last == event.t_us and event.rank == MISS):
                passed(last + 1)
                close(last, "dead_letter", deadlines)
                opening = None
            if event.rank == MISS:
                opening = opening or event
            elif opening and event.t_us > opening.t_us:
                close(event.t_us, "answered", passed(event.t_us))
                opening = None
        wake = None
        if opening:
            times = passed(until)
            if times == deadlines:
                close(opening.t_us + deadlines * timeout_us, "dead_letter", deadlines)
                opening = None
            else:
                wake = opening.t_us + (times + 1) * timeout_us
        return rows, [*([opening] if opening else []), *(e for e in events if e.t_us >= until)], wake

    return settle


def episode_events(misses: DataFrame, responses: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """First sends and replies of both topics as one stream."""
    missed = E.first_misses(misses.withWatermark("published_at", lateness)).select(
        "key", "published_at", F.unix_micros("t").alias("t_us"), F.lit(MISS).alias("rank"), "msg_partition", "msg_offset",
        F.lit(None).cast("string").alias("name"), F.col("request_json").alias("text"))
    replied = E.responses(responses.withWatermark("published_at", lateness)).select(
        "key", "published_at", F.unix_micros("published_at").alias("t_us"), F.lit(REPLY).alias("rank"), "msg_partition", "msg_offset",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("text"))
    return missed.union(replied).withColumn("part", F.col("key"))


def timeout_messages(rows: DataFrame) -> DataFrame:
    """The opening miss again, with the number of the deadline that passed."""
    return rows.where(F.col("kind") == "message").select("times", F.to_json(F.struct(
        "key", J.parse("text").alias("request"), F.col("times").alias("retry_count"), epoch_seconds(F.timestamp_micros("t_us")).alias("inicio"))).alias("value"))


def episode_stream(misses: DataFrame, responses: DataFrame, path: str, checkpoint: str, resend_topic: str = "cache_miss", dead_topic: str = "cache_dlq",
                   out_format: str = "text", out_options: dict | None = None, lateness: str = LATENESS, trigger: dict | None = None):
    """Follow each key's open request over both topics until it is answered or its retries run out.

    Resends go to resend_topic and dead letters to dead_topic: in Kafka, or as
    files in folders ``path-topic``, where a replayed batch replaces its own.
    A deadline counts as passed once the watermark is behind it, so messages
    leave ``lateness`` after the deadline.  The watermark follows the slower
    topic.  To go on while one of them is silent, set
    ``spark.sql.streaming.multipleWatermarkPolicy`` to ``max``; messages of the
    slower topic that come later than ``lateness`` are then lost.
    """
    def send(rows: DataFrame, batch_id: int) -> None:
        messages, last = timeout_messages(rows), F.col("times") == E.DEADLINES
        for topic, some in ((resend_topic, messages.where(~last)), (dead_topic, messages.where(last))):
            if out_format == "kafka":
                publish(some, F.col("value"), topic, "kafka", options=out_options)
            else:
                write_batch(some.select("value"), f"{path.rstrip('/')}-{topic}", batch_id, out_format)

    return settled_stream(episode_events(misses, responses, lateness), settle_episodes(), path, checkpoint, send, trigger)


def read_episodes(spark: SparkSession, path: str) -> DataFrame:
    """All episodes that the stream has seen, as of its newest message: like ``request_episodes`` over the same messages."""
    closed = settled_rows(spark, path, "episode").select(
        "key", F.timestamp_micros("t_us").alias("opened_at"), F.timestamp_micros("end_us").alias("closed_at"), "outcome", F.col("times").alias("retries"),
        F.col("text").alias("request_json"))
    waiting, at = waiting_events(spark, path), F.timestamp_micros("t_us")
    misses = waiting.where(F.col("rank") == MISS).select("key", at.alias("t"), "msg_partition", "msg_offset", F.col("text").alias("request_json"))
    replies = waiting.where(F.col("rank") == REPLY).select("key", at.alias("published_at"), "msg_partition", "msg_offset")
    return closed.unionByName(E.build_episodes(misses, replies))
