"""Episodes, timeouts, dead letters and reply correlation on a small worked timeline.

Timeout 5 s, two resends; the data ends at 60 s (a reply of an unrelated key).
"""

import pytest

from tests.topics import BASE_SECONDS, at, topic
from zonewise.operators import episodes as E


def miss(key, start, retry=0):
    return {"key": key, "request": {"operacion": "Q1", "zona_id": key}, "retry_count": retry,
            "inicio": BASE_SECONDS + start}


def reply(key, start):
    return {"key": key, "resultado": {"conteo": 1}, "inicio": BASE_SECONDS + start, "retry_count": 0}


MISSES = [(0, miss("a", 0)), (0, miss("b", 0)), (3, miss("b", 3)), (0, miss("c", 0)), (0, miss("d", 0)),
          (14, miss("d", 14)), (16, miss("d", 16)), (0, miss("e", 0)), (52, miss("f", 52)),
          (5, miss("c", 0, retry=1)), (10, miss("c", 0, retry=2))]
REPLIES = [(0.5, reply("a", 0)), (7, reply("b", 0)), (8, reply("b", 3)), (20, reply("c", 0)), (5, reply("e", 0)),
           (60, reply("zz", 60))]


@pytest.fixture(scope="module")
def logs(spark):
    return topic(spark, MISSES), topic(spark, REPLIES)


@pytest.fixture(scope="module")
def episodes(logs):
    return E.request_episodes(*logs).persist()


def test_episode_outcomes(episodes):
    got = {(r.key, r.opened_at): (r.outcome, r.closed_at, r.retries) for r in episodes.collect()}
    assert got == {
        ("a", at(0)): ("answered", at(0.5), 0),
        ("b", at(0)): ("answered", at(7), 1),
        ("c", at(0)): ("dead_letter", at(15), 3),
        ("d", at(0)): ("dead_letter", at(15), 3),
        ("d", at(16)): ("dead_letter", at(31), 3),
        ("e", at(0)): ("answered", at(5), 0),
        ("f", at(52)): ("open", None, 1),
    }


def test_timeout_events(episodes):
    got = sorted((r.key, r.kind, r.retry_count, r.event_time) for r in E.timeout_events(episodes).collect())
    want = [("b", "retry", 1, at(5))]
    for key, o in (("c", 0), ("d", 0), ("d", 16)):
        want += [(key, "retry", i, at(o + 5 * i)) for i in (1, 2, 3)] + [(key, "dlq", 3, at(o + 15))]
    want += [("f", "retry", 1, at(57))]
    assert got == sorted(want)


def test_correlated_replies(logs, episodes):
    _, replies_log = logs
    rows = {r.msg_offset: r for r in E.correlate(E.responses(replies_log), episodes).collect()}
    assert (rows[0].closes, rows[0].retry_count, rows[0].latency_s) == (True, 0, pytest.approx(0.5))
    assert (rows[1].closes, rows[1].retry_count, rows[1].latency_s) == (True, 1, pytest.approx(7))
    assert (rows[2].closes, rows[2].retry_count, rows[2].latency_s) == (False, 0, pytest.approx(5))
    assert (rows[3].closes, rows[3].retry_count) == (False, 0)
    assert (rows[4].closes, rows[4].retry_count) == (True, 0)


def test_outstanding_and_by_key(episodes):
    out = E.outstanding(episodes).collect()
    assert [(r.key, r.retries, r.next_deadline) for r in out] == [("f", 1, at(62))]
    by_key = {r.key: r for r in E.outcomes_by_key(episodes).collect()}
    assert (by_key["d"].episodes, by_key["d"].dead_letters, by_key["d"].max_retries) == (2, 2, 3)
    assert by_key["b"].avg_answer_s == pytest.approx(7)


def test_extra_replies(logs, episodes):
    _, replies_log = logs
    replies = E.responses(replies_log)
    got = {(r.key, r.opened_at): r.extra for r in
           E.extra_responses(replies, episodes, E.correlate(replies, episodes)).collect()}
    assert got == {("b", at(0)): 1, ("c", at(0)): 1}


def test_dead_letters_and_reconciliation(spark, episodes):
    derived = E.derived_dead_letters(episodes)
    assert sorted((r.key, r.started_at, r.dead_at) for r in derived.collect()) == [
        ("c", at(0), at(15)), ("d", at(0), at(15)), ("d", at(16), at(31))]
    dlq = topic(spark, [(15, miss("c", 0, retry=3)), (15.2, miss("c", 0, retry=3)), (40, miss("x", 20, retry=3))])
    rec = {(r.key, r.started_at): (r.in_log, r.derived, r.log_messages)
           for r in E.reconcile_dead_letters(dlq, derived).collect()}
    assert rec == {("c", at(0)): (True, True, 2), ("d", at(0)): (False, True, 0),
                   ("d", at(16)): (False, True, 0), ("x", at(20)): (True, False, 1)}


def test_resend_audit_and_orphans(spark, logs):
    miss_log, replies_log = logs
    audit = {r.key: (r.sends, r.max_retry) for r in E.resend_audit(miss_log).collect() if r.started_at == at(0)}
    assert audit["c"] == (3, 2) and audit["a"] == (1, 0)
    orphans = [r.key for r in E.orphan_responses(replies_log, miss_log).collect()]
    assert orphans == ["zz"]
