"""Episodes and lookups as streams equal the batch jobs, for any cut into batches and after a stop.  All messages are made up."""

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.topics import BASE_SECONDS, at, topic
from zonewise.operators import episodes, lookups
from zonewise.sources.tables import TOPIC_SCHEMA
from zonewise.streaming import episodes as live_episodes
from zonewise.streaming import lookups as live_lookups

REQUEST = {"request_id": "r", "operacion": "Q1", "zona_id": "Z1", "confidence_min": 0.5}
KEY = "count:Z1:conf=0.5"


def run(spark, start, logs, cuts, **how):
    """Run a stream over both logs, stopped after each cut; one file is one micro-batch."""
    root = tempfile.mkdtemp()
    for low, high in zip([0, *cuts], [*cuts, 10**6], strict=True):
        for log, name in zip(logs, "ab", strict=True):
            part = log.where(F.col("published_at").between(at(low), at(high - 0.001)))
            for half in range(2):
                part.where(F.col("msg_offset") % 2 == half).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        streams = [spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/{n}") for n in "ab"]
        start(*streams, f"{root}/out", checkpoint=f"{root}/state", trigger={"availableNow": True}, **how).awaitTermination()
    return f"{root}/out"


def sent(spark, path):
    return [json.loads(r.value) for r in spark.read.text(path).collect()]


def traffic():
    chance = random.Random(2)
    misses, replies = [], []
    for key in ("a", "b"):
        for _ in range(40):
            t = chance.randint(0, 300)
            misses += [(t + lag, {"key": key, "request": REQUEST, "retry_count": 0, "inicio": BASE_SECONDS + t}) for lag in chance.choice([[0], [0, 3]])]
        replies += [(chance.randint(0, 300), {"key": key, "resultado": {}}) for _ in range(12)]
    return sorted(misses, key=lambda m: m[0]), sorted([*replies, (700, {"key": "other", "resultado": {}})], key=lambda m: m[0])


@pytest.mark.parametrize("cuts", [[], [40, 170]])
def test_episode_stream_equals_the_batch_table(spark, cuts):
    logs = [topic(spark, m) for m in traffic()]
    path = run(spark, live_episodes.episode_stream, logs, cuts, lateness="20 seconds")
    want = episodes.request_episodes(*logs).collect()
    assert sorted(map(str, live_episodes.read_episodes(spark, path).collect())) == sorted(map(str, want))

    for topic_name, numbers in (("cache_miss", (1, 2)), ("cache_dlq", (3,))):
        due = sorted((r.key, r.opened_at.timestamp(), n) for r in want for n in numbers if n <= r.retries)
        got = sent(spark, f"{path}-{topic_name}")
        assert all(m["request"] == REQUEST for m in got)
        # the other topic has no message after 300 s, so deadlines close to that wait for the watermark
        times = [(m["key"], m["inicio"] - BASE_SECONDS, m["retry_count"]) for m in got]
        settled = [(k, t, n) for k, t, n in ((k, t - at(0).timestamp(), n) for k, t, n in due) if t + 5 * n < 250]
        assert len(times) == len(set(times)) and set(settled) <= set(times) <= {(k, t - at(0).timestamp(), n) for k, t, n in due}


def test_lookup_stream_equals_the_batch_table_and_forgets(spark):
    chance = random.Random(3)
    asked = sorted([(chance.randint(0, 900), {**REQUEST, "request_id": str(k)}) for k in range(80)], key=lambda m: m[0])
    stored = sorted([(chance.randint(0, 900), {"key": KEY, "resultado": {}}) for _ in range(14)], key=lambda m: m[0])
    logs = topic(spark, asked), topic(spark, stored)
    path = run(spark, live_lookups.lookup_stream, logs, [200, 500], lateness="20 seconds")
    got = sorted(map(tuple, live_lookups.read_lookups(spark, path).collect()))
    assert got == sorted(map(tuple, lookups.classify_lookups(*logs).collect())) and {r[5] for r in got} == {"hit", "miss"}
    waiting = live_lookups.waiting_events(spark, path).count()
    assert waiting < 20  # of 94: what is older than the watermark is settled and forgotten
    forwarded = [m["request"]["request_id"] for m in sent(spark, f"{path}-cache_miss")]
    assert len(forwarded) == len(set(forwarded)) and set(forwarded) <= {r[2] for r in got if r[5] == "miss"} and forwarded


def test_a_busy_key_is_kept_in_stretches_of_time(spark, monkeypatch):
    monkeypatch.setattr(live_lookups, "STRETCH_US", 100 * 1_000_000, raising=False)
    logs = topic(spark, [(t, {**REQUEST, "request_id": str(t)}) for t in range(0, 1_000, 5)]), topic(spark, [(t, {"key": KEY, "resultado": {}}) for t in range(0, 1_000, 70)])
    path = run(spark, live_lookups.lookup_stream, logs, [], lateness="1 hour")  # the watermark passes nothing, so all messages stay in the state
    rows = live_lookups.read_lookups(spark, path)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, lookups.classify_lookups(*logs).collect()))
    held = live_lookups.waiting_events(spark, path).groupBy("part").count().collect()
    assert len(held) >= 10 and max(r["count"] for r in held) < 30  # of 215


@pytest.mark.parametrize("settle", [live_episodes.settle_episodes(), live_lookups.settle_lookups()])
def test_settling_in_steps_equals_settling_at_once(settle):
    chance = random.Random(4)
    for _ in range(200):
        events = sorted(live_episodes.Event(chance.randint(0, 60) * 1_000_000, chance.choice([0, 2]), 0, k, None, None) for k in range(12))
        once, _, _ = settle(events, 0, 10**9)
        steps, before, kept = [], 0, []
        for until in (*sorted(chance.sample(range(10**6, 7 * 10**7), 3)), 10**9):
            rows, kept, _ = settle(sorted(kept + [e for e in events if before <= e.t_us < until]), before, until)
            steps, before = steps + rows, until
        assert sorted(map(str, steps)) == sorted(map(str, once)) and not kept
