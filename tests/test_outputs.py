"""Published messages and quarantine tables, read back from files.  All messages are made up for the tests."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.topics import BASE_SECONDS, at, posts, topic
from zonewise.functions import json_fields as J
from zonewise.functions import timefns
from zonewise.operators import collector, episodes, lookups
from zonewise.sources.tables import TOPIC_SCHEMA
from zonewise.streaming import lookups as live
from zonewise.streaming import outputs

REQUEST = {"request_id": "r", "operacion": "Q1", "zona_id": "Z1", "confidence_min": 0.5}


def messages(spark, path):
    return [json.loads(r.value) for r in spark.read.text(path).collect()]


@pytest.mark.parametrize("text, value", [
    ('{"a": 1} xyz', None), ('{"a": 1} {"a": 2}', None), ("1, 2", None), ("", None), ("1] [", None), ('1, "w": 2', None), (None, None),
    ('{"a": 1, "a": 2}', '{"a":2}'), ('\n {"a": 1}\n', '{"a":1}'), ("[1, 2]", "[1,2]"), ('"x"', '"x"'),
])
def test_a_text_is_one_json_value_and_nothing_else(spark, text, value):
    J.allow_repeated_names(spark)
    assert spark.createDataFrame([(text,)], "t string").select(F.to_json(J.parse("t"))).first()[0] == value


def test_milliseconds_are_a_time_far_ahead(spark):
    row = spark.range(1).select(*(F.unix_micros(timefns.event_time(F.lit(x))) for x in (1.7e12, 9.0e18))).first()
    assert tuple(row) == (1_700_000_000_000_000_000, None)


def test_accepted_posts_parse_again(spark):
    path = tempfile.mkdtemp() + "/out"
    outputs.publish_accepted_posts(posts(spark, [(1, '\n{\n"tipo": "hit"}'), (2, "{}"), (3, '{"tipo": "hit"} x')]), fmt="text", path=path)
    assert messages(spark, path) == [{"timestamp": BASE_SECONDS + 1, "retry_count": 0, "latencia": 0.0, "service": "cache", "tipo": "hit"}]


def test_timeouts_are_resent_and_then_dead(spark):
    root = tempfile.mkdtemp()
    misses = topic(spark, [(0, {"key": "k", "request": REQUEST, "retry_count": 0, "inicio": BASE_SECONDS})])
    replies = topic(spark, [(60, {"key": "other", "resultado": {}})])
    outputs.publish_timeouts(episodes.request_episodes(misses, replies), fmt="text", resend_path=f"{root}/again", dead_path=f"{root}/dead")
    again, dead = (sorted(messages(spark, f"{root}/{n}"), key=lambda m: m["retry_count"]) for n in ("again", "dead"))
    assert [m["retry_count"] for m in again] == [1, 2] and [m["retry_count"] for m in dead] == [3]
    assert all(m["key"] == "k" and m["request"] == REQUEST and m["inicio"] == BASE_SECONDS for m in again + dead)


def test_metric_events_keep_null_keys(spark):
    path = tempfile.mkdtemp() + "/out"
    outputs.publish_metric_events(spark.createDataFrame([(1.5, "bad", None, 0, 0.0, "cache")], "timestamp double, kind string, key string, retry_count int, latency double, service string"), fmt="text", path=path)
    assert messages(spark, path) == [{"timestamp": 1.5, "tipo": "bad", "clave": None, "retry_count": 0, "latencia": 0.0, "service": "cache"}]


def test_rejected_input_is_set_aside(spark):
    root = tempfile.mkdtemp()
    outputs.quarantine_requests(topic(spark, [(0, REQUEST), (1, "oops"), (2, {**REQUEST, "operacion": "Q9"})]), f"{root}/requests")
    outputs.quarantine_posts(posts(spark, [(0, "[1]"), (1, '{"tipo": "hit"}')]), f"{root}/posts")
    assert sorted(r.reason for r in spark.read.parquet(f"{root}/requests").collect()) == ["no_key", "not_object"]
    assert [r.reason for r in spark.read.parquet(f"{root}/posts").collect()] == ["not_object"]


def test_lookup_stream_equals_the_batch_table_after_a_restart(spark):
    root = tempfile.mkdtemp()
    asked = [(t, {**REQUEST, "request_id": str(t)}) for t in (200, 1, 70, 30, 95)]  # out of order
    stored = [(t, {"key": "count:Z1:conf=0.5", "resultado": {}}) for t in (90, 20, 150)]
    end = [(9000, "later")]
    logs = topic(spark, asked + end), topic(spark, stored + end)
    for low, high in ((0, 4), (4, 5), (5, 6)):  # all requests but one come before any reply
        for log, name, early in zip(logs, ("asked", "stored"), (0, 4), strict=True):
            place = F.when(F.col("payload") == "later", 5).otherwise(F.least(F.col("msg_offset") + early, F.lit(4)))
            log.where((place >= low) & (place < high)).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        streams = [spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/{n}") for n in ("asked", "stored")]
        live.lookup_stream(*streams, f"{root}/table", f"{root}/state", lateness="1 hour", trigger={"availableNow": True}).awaitTermination()
        if high == 5:
            first = sorted(map(tuple, live.read_lookups(spark, f"{root}/table").collect()))
    got = sorted(map(tuple, live.read_lookups(spark, f"{root}/table").collect()))
    assert first == got == sorted(map(tuple, lookups.classify_lookups(*logs).collect())) and {r[5] for r in got} == {"hit", "miss"}
    assert sorted(m["request"]["request_id"] for m in messages(spark, f"{root}/table-cache_miss")) == sorted(r[2] for r in got if r[5] == "miss")


def test_counts_use_the_same_rule(spark):
    row = collector.accepted_event_count(posts(spark, [(0, '{"a": 1} x'), (1, '{"a": 1, "a": 2}')])).first()
    assert (row.events_received, row.rejected) == (1, 1)
    assert at(0)
