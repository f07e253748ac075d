"""Request traces against a plain reading of the topics.  All messages are made up for the tests."""

import json
import random

from tests.topics import BASE_SECONDS, at, topic
from zonewise.operators.traces import trace_requests


def test_traces_equal_a_plain_reading(spark):
    chance = random.Random(5)
    asked, missed, replied, dead = [], [], [], []
    for k in range(60):
        t = chance.randint(0, 500)
        op = chance.choice(["Q1", "Q1", "Q3", "Q99"])
        request = {"request_id": f"r{k % 50}", "operacion": op, "zona_id": f"Z{k % 3}", "confidence_min": 0.5}
        asked += [(t + lag, request) for lag in chance.choice([[0], [0, 2]])]
        key = {"Q1": f"count:Z{k % 3}:conf=0.5", "Q3": f"density:Z{k % 3}:conf=0.5", "Q99": None}[op]
        start = BASE_SECONDS + t // 20 * 20 + 0.25  # shared by some requests
        if key and chance.random() < 0.7:
            sends = chance.randint(1, 3)
            missed += [(t + 5 * n, {"key": key, "request": request, "retry_count": n, "inicio": start}) for n in range(sends)]
            replied += [(t + chance.randint(1, 9), {"key": key, "resultado": {}, "inicio": start}) for _ in range(chance.randint(0, 2))]
            dead += [(t + 15, {"key": key, "request": request, "retry_count": 3, "inicio": start})] * (sends == 3)
    odd = [(1, "oops"), (2, None), (3, "[1]"), (4, {"request_id": 5}), (5, {"key": "k", "request": {"request_id": "r1"}}), (6, {"key": "k", "inicio": 1.0, "request": "r1"})]
    logs = [sorted(log + odd, key=lambda m: m[0]) for log in (asked, missed, replied, dead)]

    def objects(log):
        return [(t, json.loads(json.dumps(p))) for t, p in log if isinstance(p, dict)]

    keys = {"Q1": "count", "Q3": "density"}
    want = {}
    for t, p in objects(logs[0]):
        if isinstance(p.get("request_id"), str):
            row = want.setdefault(p["request_id"], [None, at(t), 0])
            if not row[2]:
                row[0] = f"{keys[p['operacion']]}:{p['zona_id']}:conf=0.5" if p["operacion"] in keys else None
            row[2] += 1
    for name, row in want.items():
        mine = [(p["key"], p["inicio"]) for _, p in objects(logs[1]) if "inicio" in p and isinstance(p.get("request"), dict) and p["request"].get("request_id") == name]
        answers = [at(t) for t, p in objects(logs[2]) if (p.get("key"), p.get("inicio")) in mine]
        lost = any(isinstance(p.get("request"), dict) and p["request"].get("request_id") == name for _, p in objects(logs[3]))
        first = min(answers, default=None)
        outcome = "answered" if answers else "unanswered" if mine else "cached" if row[0] else "bad"
        row += [len(mine), len(answers), first, (first - row[1]).total_seconds() if first else None, lost, outcome]
    got = {r.request_id: list(r)[1:] for r in trace_requests(*(topic(spark, log) for log in logs)).collect()}
    assert got == want and {r[-1] for r in want.values()} == {"answered", "unanswered", "cached", "bad"}
