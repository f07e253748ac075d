"""Histories, incidents and audits against plain loops.  All messages are made up for the tests."""

import json
import random
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.topics import BASE_SECONDS, at, topic
from zonewise.functions import json_fields as J
from zonewise.operators import answer_history, episodes, incidents
from zonewise.operators.coverage import metric_coverage
from zonewise.streaming import outputs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("texts, plain", [
    (('{"b": 1.50, "a": [2, 1]}', '{"a":[2e0,1.0],"b":15e-1}'), '{"a":[2,1],"b":1.5}'), (("100", "1e2", "100.0"), "100"), (("0.00001", "1e-5"), "0.00001"),
    (("12345678901.25", "1.234567890125e10"), "12345678901.25"), (('"1.0E5, \\"2.0"',), '"1.0E5, \\"2.0"'), (("null", None), None),
])
def test_equal_values_have_equal_texts(spark, texts, plain):
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(answer_history.equal_text(J.parse("t"))).collect()
    assert [r[0] for r in got] == [plain] * len(texts)


def test_history_equals_a_plain_run_search(spark):
    chance = random.Random(3)
    log = sorted(((chance.randint(0, 900), {"key": chance.choice("aaab"), **chance.choice([{}, {"resultado": None}, {"resultado": {"n": 1}}, {"resultado": {"n": 1.0}}, {"resultado": {"n": 2}}])},
                   chance.randint(0, 1)) for _ in range(300)), key=lambda m: m[0])
    log += [(901, "oops"), (902, {"key": ""}), (903, {"key": "once", "resultado": []})]
    table = topic(spark, log)
    replies = [(json.loads(r.payload), r) for r in table.orderBy("published_at", "msg_partition", "msg_offset").collect() if r.payload != "oops"]
    want = []
    for key in ("a", "b", "once"):
        runs = []
        for p, r in replies:
            if p["key"] == key:
                if not runs or runs[-1][-1] != p.get("resultado"):
                    runs.append([r.published_at, 0, p.get("resultado")])
                runs[-1][1] += 1
        ends = [r[0] for r in runs[1:]] + [None]
        want += [(key, n, start, end, count, None if value is None else json.dumps(value, separators=(",", ":")).replace(".0", ""))
                 for n, ((start, count, value), end) in enumerate(zip(runs, ends, strict=True), 1)]
    assert rows(answer_history.answer_history(table)) == sorted(want, key=str)


def test_incidents_equal_a_plain_merge(spark):
    chance = random.Random(4)
    misses = []
    for _ in range(90):
        t = chance.randint(0, 2000)
        misses.append((t, {"key": f"k{chance.randint(0, 9)}", "request": {}, "inicio": BASE_SECONDS + t}))
    replies = [(t + chance.randint(1, 20), {"key": p["key"], "resultado": {}}) for t, p in misses if t < 1900 and chance.random() < 0.7]
    logs = [topic(spark, sorted(log, key=lambda m: m[0])) for log in (misses + [(2010, {"key": "last", "request": {}, "inicio": BASE_SECONDS + 2010})], replies + [(2016, {"key": "other"})])]
    found = episodes.request_episodes(*logs).collect()
    late = sorted((e.opened_at + timedelta(seconds=5), e.closed_at or at(2016), e.key, e.outcome) for e in found if e.retries)
    merged = []
    for e in late:
        if merged and e[0] <= max(x[1] for x in merged[-1]):
            merged[-1].append(e)
        else:
            merged.append([e])
    want = [(m[0][0], max(e[1] for e in m), len(m), len({e[2] for e in m}), max(sum(e[0] <= x[0] <= e[1] for e in m) for x in m),
             sum(e[3] == "dead_letter" for e in m), any(e[3] == "open" for e in m)) for m in merged]
    assert rows(incidents.service_incidents(*logs)) == sorted(want, key=str) and len(want) > 5 and want[-1][-1]


def test_unanswered_dead_letters_are_sent_again_once(spark):
    letter = {"key": "k", "request": {"request_id": "r"}, "retry_count": 3, "inicio": BASE_SECONDS + 0.25}
    dead = topic(spark, [(20, letter), (21, {**letter, "request": {"request_id": "later"}}), (22, {**letter, "inicio": BASE_SECONDS}), (23, {**letter, "key": ""}), (24, {**letter, "request": 1}), (25, "oops")])
    replies = topic(spark, [(1, {"key": "k", "inicio": BASE_SECONDS}), (2, {"key": "k"}), (3, {"key": "K", "inicio": letter["inicio"]})])
    due = episodes.unanswered_dead_letters(dead, replies)
    assert rows(due.drop("inicio_json")) == [("k", at(0.25), at(20), 2, '{"request_id":"r"}')]
    path = tempfile.mkdtemp() + "/again"
    outputs.publish_redriven(due, fmt="text", path=path)
    assert [json.loads(r.value) for r in spark.read.text(path).collect()] == [{**letter, "retry_count": 0}]
    answered = replies.union(topic(spark, [(30, {"key": "k", "inicio": letter["inicio"]})]))
    assert episodes.unanswered_dead_letters(dead, answered).count() == 0


def test_coverage_compares_topics_with_logged_events(spark):
    ask, sent = {"operacion": "Q1", "zona_id": "Z1"}, {"key": "k", "request": {}, "inicio": 1.0}
    event = {"timestamp": BASE_SECONDS + 10.5, "tipo": "hit"}
    logs = [[(1, ask), (2, ask), (3, "oops"), (4000, ask)], [(5, {**sent, "retry_count": 0}), (6, {**sent, "retry_count": 1}), (3700, {**sent, "retry_count": 1}), (7, {**sent, "retry_count": 2})],
            [(8, {"key": "k"}), (8, {"key": "k"}), (9, {"key": ""})], [(15, {**sent, "retry_count": 3}), (16, {**sent, "retry_count": 3})],
            [(11, event), (12, {**event, "tipo": "miss"}), (13, {**event, "tipo": "hit "}), (14, {**event, "tipo": "dlq", "timestamp": None}), (15, {**event, "tipo": "bad", "timestamp": BASE_SECONDS + 7300})]]
    tables = [topic(spark, log) for log in logs]
    tables[-1] = tables[-1].union(tables[-1].where(F.col("msg_offset") == 0))  # read again
    hours = [at(3600 * n) for n in range(3)]
    assert rows(metric_coverage(*tables)) == sorted([
        (hours[0], "lookup", 2, 2, 0), (hours[0], "bad", 1, 0, 1), (hours[1], "lookup", 1, 0, 1), (hours[0], "retry", 3, 0, 3), (hours[0], "response", 2, 0, 2), (hours[0], "dlq", 1, 0, 1),
        (hours[2], "bad", 0, 1, -1)], key=str)
