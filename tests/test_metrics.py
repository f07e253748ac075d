"""Collector cleaning and the metrics topic: decoding, flags, windows, reports."""

import pytest

from tests.topics import BASE_SECONDS, at, posts, topic
from zonewise.operators import collector as C
from zonewise.operators import metrics as M


def test_collector_accepts_objects_and_fills_absent_fields(spark):
    # made-up posted bodies
    p = posts(spark, [(1, "{}"), (2, "null"), (3, "[1]"), (4, "oops"), (5, '{"tipo":"hit"}'), (6, '{"x":1}'),
                      (7, '{"tipo":"hit","latencia":null}'), (8, None), (9, '{"tipo": 5, "retry_count": 1.0}'),
                      (10, '{"tipo":"hit"')])
    acc = {r.received_at: r for r in C.collect_metric_posts(p).collect()}
    assert set(acc) == {at(5), at(6), at(7), at(9)}
    r = acc[at(5)]
    assert (r.kind, r.latency, r.retry_count, r.service, r.key) == ("hit", 0.0, 0, "cache", None)
    assert r.timestamp == pytest.approx(BASE_SECONDS + 5)
    assert acc[at(6)].kind == "unknown"
    assert acc[at(7)].latency is None
    assert acc[at(9)].kind is None and acc[at(9)].retry_count is None
    rej = {r.received_at: r.reason for r in C.rejected_metric_posts(p).collect()}
    assert rej == {at(1): "empty_object", at(2): "no_body", at(3): "not_object", at(4): "not_json",
                   at(8): "no_body", at(10): "not_json"}
    counts = C.accepted_event_count(p).collect()[0]
    assert (counts.events_received, counts.rejected) == (4, 6)


def test_published_events_keep_extra_fields(spark):
    import json
    p = posts(spark, [(1, '{"tipo":"hit","host":"h1"}')])
    value = json.loads(C.published_event_json(p).collect()[0].value)
    assert value["host"] == "h1" and value["tipo"] == "hit" and value["service"] == "cache"
    assert value["latencia"] == 0.0 and value["retry_count"] == 0


def ev(t, kind, latency=0.0, retry=0, key="k"):
    return {"timestamp": BASE_SECONDS + t, "tipo": kind, "clave": key, "retry_count": retry, "latencia": latency,
            "service": "cache"}


WINDOW_EVENTS = [ev(1, "miss"), ev(2, "response", 0.5), ev(10, "hit"), ev(29, "bad", key=None), ev(30, "miss"),
                 ev(35, "retry", retry=1), ev(40, "retry", retry=2), ev(45, "retry", retry=3), ev(45, "dlq", retry=3),
                 ev(60, "response", 30.0), ev(60, "eviction")]


def test_window_metrics(spark):
    log = topic(spark, [(t["timestamp"] - BASE_SECONDS, t) for t in WINDOW_EVENTS])
    w = {r.window_start: r for r in M.window_metrics(M.decode_metric_log(log)).collect()}
    assert sorted(w) == [at(-30), at(0), at(30), at(60)]
    a = w[at(-30)]
    assert (a.throughput, a.hits, a.misses, a.responses) == (4, 1, 1, 1)
    assert (a.avg_latency, a.p50_latency, a.p95_latency, a.max_latency) == (0.125, 0.0, 0.5, 0.5)
    assert (a.hit_rate, a.miss_rate) == (0.5, 0.5)
    b = w[at(0)]
    assert (b.throughput, b.retries, b.dlq, b.avg_retry, b.max_retry) == (9, 3, 1, 1.0, 3)
    assert b.dlq_rate == pytest.approx(1 / 9) and b.hit_rate == pytest.approx(1 / 3)
    c = w[at(30)]
    assert (c.throughput, c.evictions, c.max_latency) == (7, 1, 30.0)
    d = w[at(60)]
    assert (d.throughput, d.hit_rate, d.retry_rate) == (2, 0.0, 0.0)


def test_decode_marks_corrupt_and_types(spark):
    log = topic(spark, [(0, "oops"), (1, None), (2, {"timestamp": "1", "tipo": "HIT", "retry_count": 1.0}),
                        (3, ev(3, "hit"))])
    rows = {r.msg_offset: r for r in M.decode_metric_log(log).collect()}
    assert rows[0].corrupt and rows[1].corrupt and not rows[2].corrupt
    assert rows[2].timestamp is None and rows[2].retry_count is None and rows[2].kind == "HIT"
    assert rows[3].event_time == at(3)
    flags = {r.msg_offset: (r.is_hit, r.is_miss) for r in M.event_kind_flags(M.decode_metric_log(log)).collect()}
    assert flags[2] == (0, 0) and flags[3] == (1, 0)


def test_late_events_and_replays(spark):
    log = topic(spark, [(0, ev(0, "hit")), (10, ev(600, "hit")), (20, ev(300, "hit")), (30, ev(479, "hit")),
                        (40, ev(481, "hit"))])
    late = {r.msg_offset: r.lateness_s for r in M.late_events(M.decode_metric_log(log)).collect()}
    assert late == {2: 300.0, 3: 121.0}
    dup = log.unionByName(log.where("msg_offset = 1"))
    assert [(r.msg_offset, r.copies) for r in M.replays(dup).collect()] == [(1, 2)]


def test_key_reports(spark):
    log = topic(spark, [(0, ev(0, "hit")), (1, ev(1, "miss")), (2, ev(2, "response", 6.0, key="area:Z1")),
                        (3, ev(3, "response", 1.0, key="area:Z2")), (4, ev(4, "hit", key="other"))])
    e = M.decode_metric_log(log)
    rates = {r.key: r.hit_rate for r in M.key_hit_rates(e).collect()}
    assert rates == {"k": 0.5, "area:Z1": 0.0, "area:Z2": 0.0, "other": 1.0}
    ops = {r.op: (r.responses, r.slow) for r in M.latency_by_operation(e).collect()}
    assert ops == {"area": (2, 1)}
    totals = M.running_totals(e).collect()[0]
    assert (totals.hits, totals.misses) == (2, 1)
