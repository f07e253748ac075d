"""Alerts on service metrics.  All messages are made up for the tests."""

import tempfile

from pyspark.sql import functions as F

from tests.topics import BASE_SECONDS, at, topic
from zonewise.operators import alerts
from zonewise.operators import metrics as M
from zonewise.sources.tables import TOPIC_SCHEMA
from zonewise.streaming import alerts as live


def log(spark):
    """Three events a minute for an hour, all hits; 40 more in minute 45; then one event that closes the rest."""
    seconds = [60 * m + s for m in range(60) for s in (5, 15, 45)] + [2700 + s for s in range(40)] + [7200]
    event = {"clave": "k", "retry_count": 0, "service": "cache"}
    rows = [(s, {**event, "timestamp": BASE_SECONDS + s, "tipo": "hit", "latencia": 0.0}) for s in sorted(seconds)]
    return topic(spark, rows)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_burst_is_reported_and_usual_windows_are_not(spark):
    found = alerts.window_alerts(M.window_metrics(M.decode_metric_log(log(spark))))
    got = {(r.window_start, r.measure, r.direction): r.value for r in found.collect()}
    # 13 events in the window from 2730 are not far off any more: the burst that ended before it is part of its history
    assert got == {(at(2670), "throughput", "high"): 33.0, (at(2700), "throughput", "high"): 43.0}


def test_live_alerts_do_not_depend_on_the_batches(spark):
    root, messages = tempfile.mkdtemp(), log(spark)
    want = rows(alerts.window_alerts(M.window_metrics(M.decode_metric_log(messages))))
    for part in range(4):  # the burst lies across two of them
        some = messages.where(F.floor((F.unix_micros("published_at") - F.unix_micros(F.lit(at(0)))) / 1_000_000 / 905) == part) if part < 3 else messages.where(F.col("published_at") >= at(2715))
        some.coalesce(1).write.mode("append").parquet(f"{root}/src")
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
        live.alert_stream(stream, f"{root}/out", f"{root}/state", trigger={"availableNow": True}, compact_every=2).awaitTermination()
    assert rows(live.read_alerts(spark, f"{root}/out")) == want
