"""The archive holds each message once, whatever is read again.  All messages are made up for the tests."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tests.topics import at, topic
from zonewise.sources.tables import TOPIC_SCHEMA
from zonewise.streaming import archive

DAY = 86_400


def test_messages_are_archived_once_after_a_stop_and_a_second_reading(spark):
    root = tempfile.mkdtemp()
    texts = ['{"a": 1}', None, "oops", "[1]", '{"a": 1}', "{}"]
    log = topic(spark, [(k * DAY / 4, texts[k % 6], k % 2) for k in range(12)])

    def read(state):
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/log")
        archive.archive_stream(stream, "queries", f"{root}/table", f"{root}/{state}", {"availableNow": True}).awaitTermination()
        return [tuple(r)[2:] for r in archive.archive_report(spark, f"{root}/table").orderBy("day").collect()]

    early = F.col("msg_offset") < 4
    log.where(early).union(log.where("msg_offset = 3")).coalesce(1).write.mode("append").parquet(f"{root}/log")
    assert [sum(c) for c in zip(*read("first"))] == [8, 2, 4]
    log.where(~early).union(log.where("msg_offset = 0")).coalesce(1).write.mode("append").parquet(f"{root}/log")
    once = read("first")
    assert sum(r[0] for r in once) == 12 and sum(r[1] for r in once) == 4 and sum(r[2] for r in once) == 6
    again = read("second")  # from the earliest offset
    assert [(m, u) for m, _, u in again] == [(m, u) for m, _, u in once] and sum(r[1] for r in again) == 4 + 16
    stored = archive.archived(spark, f"{root}/table", "queries")
    assert sorted(map(str, stored.drop("day").collect())) == sorted(map(str, log.select("msg_partition", "msg_offset", "published_at", "payload").collect()))
    assert stored.where(F.col("day") == at(0).date()).count() == 4
    assert archive.archived(spark, f"{root}/none", "queries").count() == 0


def test_messages_that_come_once_are_not_dealt_over_tasks(spark):
    root = tempfile.mkdtemp()
    topic(spark, [(k * DAY / 50, "{}") for k in range(100)]).coalesce(1).write.parquet(f"{root}/log")
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{root}/log")
    archive.archive_stream(stream, "queries", f"{root}/table", f"{root}/state", {"availableNow": True}).awaitTermination()
    files = [f.parent.name for f in Path(f"{root}/table/messages").rglob("*.parquet")]
    assert len(files) == len(set(files)) == archive.archive_report(spark, f"{root}/table").count()
    assert archive.archived(spark, f"{root}/table", "queries").distinct().count() == 100
