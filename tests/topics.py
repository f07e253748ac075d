"""Builders for small topic tables in tests (all payloads are made up for the tests)."""

import datetime as dt
import json

from zonewise.sources.tables import POSTS_SCHEMA, TOPIC_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_SECONDS = EPOCH.timestamp()


def at(seconds: float) -> dt.datetime:
    """A naive UTC datetime ``seconds`` after 2024-01-01 (the session runs in UTC)."""
    return (EPOCH + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def topic(spark, messages):
    """messages: (seconds, payload) or (seconds, payload, partition); payload dicts become JSON."""
    rows = []
    offsets = {}
    for m in messages:
        t, p = m[0], m[1]
        part = m[2] if len(m) > 2 else 0
        off = offsets.get(part, 0)
        offsets[part] = off + 1
        rows.append((part, off, at(t), json.dumps(p) if isinstance(p, (dict, list)) else p))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def posts(spark, bodies):
    return spark.createDataFrame([(at(t), b) for t, b in bodies], POSTS_SCHEMA)
