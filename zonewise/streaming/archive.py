"""A durable archive of topics: every message once, unchanged, before the broker drops it.

A message is known by its partition and offset.  Which ones are archived is
kept as bitmaps, one bit for each message, by day.  A topic that is read again,
from the start or after a stop, therefore adds nothing but to the count of
repeats.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.operators.common import bounded_broadcast, held, releasing

MESSAGE = ("msg_partition", "msg_offset")
BUCKET = ("msg_partition", "bucket")
SEEN = "msg_partition int, bucket long, bits binary, topic string, batch string, day date"
ROWS = "rows long, topic string, batch string, day date"
MESSAGES = "msg_partition int, msg_offset long, published_at timestamp, payload string, topic string, batch string, day date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table by topic, batch and day, which may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _bit(bits: str, offset: str) -> F.Column:
    """Whether the bitmap has the bit of an offset."""
    place = F.bitmap_bit_position(offset)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))


def _bits() -> F.Column:
    """The bitmap of the messages of a bucket."""
    return F.bitmap_construct_agg(F.bitmap_bit_position("msg_offset"))


def archive_stream(messages: DataFrame, topic: str, path: str, checkpoint: str, trigger: dict | None = None):
    """Write each message of a topic once below path, by topic, batch and day.

    A batch that is replayed after a stop replaces its own files.  Streams with
    different checkpoints may archive the same topic one after another.
    Messages go from the topic to the archive without a shuffle, except near
    those that come again.
    """
    spark, run = messages.sparkSession, hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def archive(batch: DataFrame, batch_id: int) -> None:
        name = f"{run}-{batch_id}"

        def write(table: DataFrame, part: str) -> str:
            place = f"{path}/{part}/topic={topic}/batch={name}"
            table.write.mode("overwrite").partitionBy("day").parquet(place)
            return place

        with releasing():
            rows = batch.withColumns({"day": F.to_date("published_at"), "bucket": F.bitmap_bucket_number("msg_offset")})
            counted = held(rows.groupBy("day", *BUCKET).agg(F.count("*").alias("rows"), _bits().alias("bits")))
            days = [r.day for r in counted.select("day").distinct().collect()]
            seen = _table(spark, f"{path}/seen", SEEN).where((F.col("topic") == topic) & (F.col("batch") != name) & F.col("day").isin(days))
            known = bounded_broadcast(seen.groupBy(*BUCKET).agg(F.bitmap_or_agg("bits").alias("known")))
            # one row for up to 32,768 messages; only where some of them come again are messages compared one by one
            here = counted.groupBy(*BUCKET).agg(F.sum("rows").alias("rows"), F.bitmap_or_agg("bits").alias("bits")).join(known, [*BUCKET], "left")
            again = held(here.where(F.col("known").isNotNull() | (F.bitmap_count("bits") < F.col("rows"))).select(*(F.col(c).alias(f"_{c}") for c in BUCKET)))
            fresh = rows
            if not again.isEmpty():
                inside = F.col("msg_partition").eqNullSafe(F.col("_msg_partition")) & F.col("bucket").eqNullSafe(F.col("_bucket"))
                once = rows.join(F.broadcast(again), inside, "left_semi").dropDuplicates(MESSAGE)
                fresh = rows.join(F.broadcast(again), inside, "left_anti").unionByName(
                    once.join(known, [*BUCKET], "left").where(~_bit("known", "msg_offset")).select(*rows.columns))
            stored = write(fresh.select(*messages.columns, "day"), "messages")
            write(counted.groupBy("day").agg(F.sum("rows").alias("rows")), "rows")
            places = spark.read.schema("msg_partition int, msg_offset long, day date").parquet(stored)
            write(places.groupBy("day", "msg_partition", F.bitmap_bucket_number("msg_offset").alias("bucket")).agg(_bits().alias("bits")), "seen")

    writer = messages.writeStream.foreachBatch(archive).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def archived(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The archived messages of a topic, with the columns of a topic table and their day."""
    return _table(spark, f"{path}/messages", MESSAGES).where(F.col("topic") == topic).drop("topic", "batch")


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Per topic and day: messages stored, rows that repeated one, and messages that are no JSON object."""
    J.allow_repeated_names(spark)
    rows = _table(spark, f"{path}/rows", ROWS).groupBy("topic", "day").agg(F.sum("rows").alias("rows"))
    readable = F.coalesce(J.is_object(J.parse("payload")), F.lit(False))
    stored = _table(spark, f"{path}/messages", MESSAGES).groupBy("topic", "day").agg(F.count("*").alias("messages"), F.count_if(~readable).alias("unreadable"))
    return stored.join(rows, ["topic", "day"]).select("topic", "day", "messages", (F.col("rows") - F.col("messages")).alias("replays"), "unreadable")
