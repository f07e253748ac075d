"""Streaming jobs over a file source, one file per micro-batch."""

import tempfile

from pyspark.sql import functions as F

from tests.topics import BASE_SECONDS, at, topic
from zonewise.operators import answers as A
from zonewise.operators import lookups as L
from zonewise.operators import metrics as M
from zonewise.operators import requests as R
from zonewise.sources.tables import TOPIC_SCHEMA
from zonewise.streaming import jobs as S


def ev(t):
    return {"timestamp": None if t is None else BASE_SECONDS + t, "tipo": "hit", "clave": "k", "retry_count": 0,
            "latencia": 0.0, "service": "cache"}


def write_batches(spark, folder, batches):
    offset = 0
    for i, times in enumerate(batches):
        msgs = []
        for t in times:
            msgs.append((0, offset, at(t if t is not None else 0), __import__("json").dumps(ev(t))))
            offset += 1
        spark.createDataFrame(msgs, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        yield i


def run_metrics(spark, batches):
    root = tempfile.mkdtemp(prefix="zw-stream-")
    src = f"{root}/src"
    for _ in write_batches(spark, src, batches):
        pass
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    raw, windows = S.window_metrics_stream(stream, f"{root}/raw", f"{root}/metrics", checkpoint=f"{root}/ckpt",
                                           trigger={"availableNow": True})
    raw.awaitTermination()
    windows.awaitTermination()
    return root, {r.window_start: r.throughput for r in S.read_window_metrics(spark, f"{root}/metrics").collect()}


def test_late_data_is_dropped_per_window(spark):
    _, got = run_metrics(spark, [[10, 600, None], [610], [11, 470, 500]])
    assert got == {at(-30): 1, at(0): 1, at(570): 2, at(600): 2, at(450): 2, at(480): 1}


def test_stream_equals_batch_for_in_order_events(spark):
    times = [[1, 2, 40], [61, 90, 91], [120, 150]]
    root, got = run_metrics(spark, times)
    assert spark.read.parquet(f"{root}/raw").count() == 8
    log = topic(spark, [(t, ev(t)) for b in times for t in b])
    want = {r.window_start: r.throughput for r in M.window_metrics(M.decode_metric_log(log)).collect()}
    assert got == want


def test_result_store_stream_resumes_from_checkpoint(spark):
    import json
    root = tempfile.mkdtemp(prefix="zw-store-")
    src = f"{root}/src"
    replies = [(1, {"key": "a", "resultado": {"conteo": 1}}), (2, {"key": "b", "resultado": {"conteo": 2}}),
               (3, {"key": "a", "resultado": {"conteo": 3}})]
    for i, (t, p) in enumerate(replies):
        spark.createDataFrame([(0, i, at(t), json.dumps(p))], TOPIC_SCHEMA).write.mode("append").parquet(src)
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        S.store_results_stream(stream, f"{root}/store", checkpoint=f"{root}/ckpt",
                               trigger={"availableNow": True}).awaitTermination()
    got = {r.key: (r.writes, r.result_json) for r in S.read_results(spark, f"{root}/store").collect()}
    batch = {r.key: (r.writes, r.result_json) for r in
             L.store_response_results(spark.read.parquet(src)).collect()}
    assert got == batch == {"a": (2, '{"conteo":3}'), "b": (1, '{"conteo":2}')}


def test_dead_letter_stream_appends_every_message(spark):
    root = tempfile.mkdtemp(prefix="zw-dlq-")
    # made-up dead letters, one unreadable
    spark.createDataFrame([(0, 0, at(1), '{"key": "k", "retry_count": 3, "inicio": 1.5, "request": {}}'),
                           (0, 1, at(2), "oops")], TOPIC_SCHEMA).write.parquet(f"{root}/src")
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{root}/src")
    S.dead_letter_stream(stream, f"{root}/table", checkpoint=f"{root}/ckpt",
                         trigger={"availableNow": True}).awaitTermination()
    rows = {r.msg_offset: r for r in spark.read.parquet(f"{root}/table").collect()}
    assert rows[0].key == "k" and rows[0].retry_count == 3 and rows[1].key is None
    assert spark.read.parquet(f"{root}/table").where(F.col("key").isNull()).count() == 1


def test_answering_streams_equal_the_batch_job_and_release_their_tables(spark):
    root = tempfile.mkdtemp(prefix="zw-answers-")
    features = spark.createDataFrame([(i, z, float(i), i / 10) for z in ("Z1", "Z2") for i in range(10)],
                                     "feature_id long, zone string, area double, confidence double")
    zones = spark.createDataFrame([("Z1", 0.5), ("Z2", 2.0)], "zone string, zone_area double")
    # made-up requests: every operation, a zone without features, an unreadable threshold, an unknown operation
    asked = [{"operacion": op, "zona_id": "Z1", "zona_id_a": "Z1", "zona_id_b": "Z2", "confidence_min": 0.5, "bins": 2}
             for op in ("Q1", "Q2", "Q3", "Q4", "Q5", "Q9")]
    asked += [{"operacion": "Q1", "zona_id": "Z7"}, {"operacion": "Q1", "zona_id": "Z1", "confidence_min": "high"}]
    log = topic(spark, list(enumerate(asked)))
    for k in range(2):
        log.where(F.col("msg_offset") % 2 == k).coalesce(1).write.mode("append").parquet(f"{root}/src")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
    S.answer_requests_stream(stream, features, zones, f"{root}/answers", checkpoint=f"{root}/ckpt",
                             trigger={"availableNow": True}).awaitTermination()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
    rows = {r.msg_offset: r for r in spark.read.parquet(f"{root}/answers").collect()}
    assert (rows[0].feature_count, rows[1].avg_area, rows[1].total_area, rows[2].density) == (5, 7.0, 35.0, 10.0)
    assert (rows[3].density_a, rows[3].density_b, rows[3].winner) == (10.0, 2.5, "Z1")
    assert [h.frequency for h in rows[4].histogram] == [3, 2] and rows[5].feature_count is None
    assert rows[6].feature_count == 0 and rows[7].error is not None
    want = A.answer_requests(R.decode_requests(log), features, zones).select("msg_offset", "op", *A.RESULT_COLS, "error")
    assert sorted(map(str, want.collect())) == sorted(map(str, spark.read.parquet(f"{root}/answers").select(*want.columns).collect()))
