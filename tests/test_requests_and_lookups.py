"""Request binding and keys, cache lookups under the TTL, recency and the result store."""

import pytest

from tests.topics import at, topic
from zonewise.operators import lookups as L
from zonewise.operators import requests as R


def req(op, zone="Z1", **kw):
    d = {"request_id": f"r-{op}-{zone}", "operacion": op}
    if zone is not None:
        d["zona_id"] = zone
    d.update(kw)
    return d


def test_request_keys_print_like_python(spark):
    log = topic(spark, [
        (0, req("Q1", confidence_min=0.5)), (1, req("Q1")), (2, req("Q2", confidence_min=1)),
        (3, req("Q3", confidence_min=1.0)), (4, req("Q3", confidence_min="0.5")), (5, req("Q5", bins=10)),
        (6, req("Q5")), (7, req("Q1", zone=None, confidence_min=0.3)), (8, req("Q4", zona_id_a="Z1")),
        (9, req("q1", confidence_min=0.5)), (10, "not json"), (11, req("Q1", confidence_min=True)),
        (12, req("Q1", confidence_min=None)), (13, req("Q1", zone=" Z1", confidence_min=1e-05)),
    ])
    got = [r.key for r in R.request_keys(log).orderBy("msg_offset").collect()]
    assert got == ["count:Z1:conf=0.5", "count:Z1:conf=0.5", "area:Z1:conf=1", "density:Z1:conf=1.0",
                   "density:Z1:conf=0.5", "dist:Z1:bins=10", "dist:Z1:bins=5", "count:None:conf=0.3", None, None,
                   "count:Z1:conf=True", "count:Z1:conf=None", "count: Z1:conf=1e-05"]


def test_filters_on_the_key_do_not_copy_its_expression(spark):
    """A filter on the printed key must test the computed column, not a second
    copy of the printing expression (which would double the generated code)."""
    log = topic(spark, [(0, req("Q1", confidence_min=0.5)), (1, req("Q4")), (2, "not json")])
    df = R.key_counts(log)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line and "key#" in line]
    assert filters and not any("regexp_replace" in f or "concat" in f for f in filters)
    assert [(r.key, r.requests) for r in df.collect()] == [("count:Z1:conf=0.5", 1)]


def test_bind_requests_defaults_and_errors(spark):
    log = topic(spark, [
        (0, req("Q1")), (1, req("Q1", confidence_min="0.5")), (2, req("Q1", confidence_min="abc")),
        (3, req("Q5", bins="ten")), (4, req("Q5", bins=2.5)), (5, req("Q5", bins="5")), (6, req("Q5", bins=-3)),
        (7, "[]"), (8, None), (9, req("Q1", confidence_min=None)),
    ])
    rows = R.bind_requests(log).orderBy("msg_offset").collect()
    assert (rows[0].min_confidence, rows[0].bins, rows[0].error) == (0.0, 5, None)
    assert rows[1].min_confidence == 0.5 and rows[1].error is None
    assert rows[2].min_confidence is None and rows[2].error is not None
    assert rows[3].bins is None and rows[3].error is not None
    assert rows[4].bins == 2 and rows[5].bins == 5 and rows[6].bins is None
    assert not rows[7].parsed and rows[7].error is not None and rows[7].op is None
    assert not rows[8].parsed
    assert rows[9].min_confidence is None and rows[9].error is not None


def test_bad_requests_reasons(spark):
    log = topic(spark, [(0, req("Q1")), (1, req("Q4")), (2, req("")), (3, "oops"), (4, "null"), (5, req("Q99"))])
    got = {r.msg_offset: r.reason for r in R.bad_requests(log).collect()}
    assert got == {1: "no_key", 2: "no_key", 3: "not_object", 4: "not_object", 5: "no_key"}


def reply(key, inicio=None, **kw):
    d = {"key": key, "resultado": {"conteo": 3}}
    if inicio is not None:
        d["inicio"] = inicio
    d.update(kw)
    return d


def test_lookup_ttl_edges(spark):
    requests = topic(spark, [(5, req("Q1")), (10, req("Q1")), (69, req("Q1")), (70, req("Q1"))])
    responses = topic(spark, [(10, reply("count:Z1:conf=0.5"))])
    got = [r.outcome for r in L.classify_lookups(requests, responses).orderBy("msg_offset").collect()]
    assert got == ["miss", "hit", "hit", "miss"]


def test_lookup_keys_compare_exactly_and_late_writes_do_not_count(spark):
    requests = topic(spark, [(1, req("Q1")), (2, req("Q1", zone="z1")), (100, req("Q1")), (200, req("Q1")),
                             (215, req("Q1"))])
    responses = topic(spark, [(0.5, reply("count:Z1:conf=0.5")), (150, reply("count:Z1:conf=0.5")),
                              (1, reply(""))])
    rows = L.classify_lookups(requests, responses).orderBy("msg_offset").collect()
    assert [r.outcome for r in rows] == ["hit", "miss", "miss", "hit", "miss"]
    assert rows[0].written_at == at(0.5)


def test_recent_keys_keeps_most_recent(spark):
    requests = topic(spark, [(0, {"x": 1})])
    responses = topic(spark, [(1, reply("a")), (2, reply("b")), (3, reply("c")), (4, reply("a")), (5, reply("d"))])
    rows = {r.key: (r.recency_rank, r.kept) for r in L.recent_keys(requests, responses, capacity=3).collect()}
    assert rows == {"d": (1, True), "a": (2, True), "c": (3, True), "b": (4, False)}


def test_store_keeps_newest_and_counts_writes(spark):
    responses = topic(spark, [(1, reply("a")), (2, {"key": "a", "resultado": None}), (2, reply("b")),
                              (100, reply("c")), (3, "{bad json")])
    rows = {r.key: r for r in L.store_response_results(responses).collect()}
    assert rows["a"].writes == 2 and rows["a"].result_json is None and rows["a"].written_at == at(2)
    assert not rows["a"].live and rows["c"].live
    assert rows["b"].result_json == '{"conteo":3}'


def test_clean_responses_latency(spark):
    base = at(0).timestamp()
    responses = topic(spark, [(7, reply("k", inicio=base)), (8, reply("k")), (9, {"key": None}),
                              (9.5, reply("k", inicio=base + 10))])
    rows = L.clean_responses(responses).orderBy("msg_offset").collect()
    assert [r.latency_s for r in rows] == [pytest.approx(7.0), 0.0, pytest.approx(-0.5)]
    assert rows[1].retry_count is None


def test_live_keys_per_minute(spark):
    responses = topic(spark, [(30, reply("a")), (60, reply("b")), (90, reply("a"))])
    rows = [(r.at, r.live_keys, r.writes_last_minute) for r in
            L.live_keys_per_minute(responses).orderBy("at").collect()]
    assert rows == [(at(0), 0, 0), (at(60), 2, 2), (at(120), 1, 1)]


def test_invalid_results(spark):
    responses = topic(spark, [
        (1, {"key": "count:Z1:conf=0.5", "resultado": {"conteo": 3}}),
        (2, {"key": "count:Z1:conf=0.5", "resultado": {"conteo": 3.0}}),
        (3, {"key": "count:Z1:conf=0.5"}),
        (4, {"key": "other:x", "resultado": {}}),
        (5, {"key": "dist:Z1:bins=2", "resultado": {"bins": 2, "histograma": [
            {"intervalo": "(0, 1]", "frecuencia": 1}, {"intervalo": "(1, 2]", "frecuencia": 0}]}}),
        (6, {"key": "dist:Z1:bins=2", "resultado": {"bins": 2, "histograma": [
            {"intervalo": "(0, 1]", "frecuencia": 1}]}}),
        (7, {"key": "area:Z1:conf=0.5", "resultado": {"promedio_area": 1, "total_area": 2.5}}),
    ])
    got = {r.msg_offset: r.reason for r in L.invalid_response_results(responses).collect()}
    assert got == {1: "shape", 2: "null_result", 3: "unknown_prefix", 5: "shape"}
