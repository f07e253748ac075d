"""Snapshots of upserted tables.  All rows and messages are made up for the tests."""

import json
import tempfile

from pyspark.sql import functions as F

from tests.topics import at
from zonewise.operators import lookups as L
from zonewise.sources import sinks
from zonewise.sources.tables import TOPIC_SCHEMA
from zonewise.streaming import jobs


def batch(spark, rows):
    return spark.createDataFrame(rows, "k string, v long")


def current(spark, path):
    return {r.k: r.v for r in sinks.read_upserted(spark, path, ["k"]).collect()}


def test_a_reader_touches_the_snapshot_and_later_batches_only(spark):
    path, merge = tempfile.mkdtemp() + "/t", sinks.newest_rows(["k"])
    for n in range(6):
        sinks.write_batch(batch(spark, [("a", n), (f"b{n}", n)]), path, n)
        sinks.compact(spark, path, n, merge, every=2)
    assert current(spark, path) == {"a": 5, **{f"b{n}": n for n in range(6)}}
    files = sinks.read_batches(spark, path).inputFiles()
    assert {f.split("/t/")[1].rsplit("/", 1)[0] for f in files} == {"_snapshots/batch_id=3", "batch_id=4", "batch_id=5"}


def test_an_unfinished_snapshot_and_a_replayed_batch_change_nothing(spark):
    path, merge = tempfile.mkdtemp() + "/t", sinks.newest_rows(["k"])
    for n in (0, 1, 2, 2):  # batch 2 is replayed after its snapshot was written
        sinks.write_batch(batch(spark, [("a", n), ("b", -n)][: 2 - n % 2]), path, n)
        sinks.compact(spark, path, n, merge, every=2)
    batch(spark, [("a", 99)]).withColumn("batch_id", F.lit(2)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/{sinks.SNAPSHOTS}/batch_id=2")
    assert current(spark, path) == {"a": 2, "b": -2}


def test_the_result_store_counts_writes_across_snapshots(spark):
    root = tempfile.mkdtemp()
    replies = [(t, {"key": "ab"[t % 2], "resultado": {"conteo": t}}) for t in range(7)]
    for t, reply in replies:
        spark.createDataFrame([(0, t, at(t), json.dumps(reply))], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/src")
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
    jobs.store_results_stream(stream, f"{root}/store", f"{root}/state", {"availableNow": True}, compact_every=3).awaitTermination()
    assert any("_snapshots" in f for f in sinks.read_batches(spark, f"{root}/store").inputFiles())
    want = L.store_response_results(spark.read.schema(TOPIC_SCHEMA).parquet(f"{root}/src"))
    assert sorted(map(tuple, jobs.read_results(spark, f"{root}/store").collect())) == sorted(map(tuple, want.collect()))
