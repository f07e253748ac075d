"""Streaming jobs: the metrics job, the result store, the responder and the
dead-letter worker, each reading a topic as a stream.

Every job keeps its progress in a checkpoint folder (under the cluster's
``spark.checkpoint.dir`` unless given), so a restart resumes where it stopped.
Table outputs are written per micro-batch and idempotently (see
``zonewise.sources.sinks``); file sinks are exactly-once, a Kafka sink is
at-least-once on a replayed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.functions.timefns import add_seconds
from zonewise.operators import answers as A
from zonewise.operators import lookups as L
from zonewise.operators import metrics as M
from zonewise.operators import requests as R
from zonewise.operators.common import held, releasing
from zonewise.session import checkpoint_dir
from zonewise.sources.sinks import COMPACT_EVERY, compact, newest_rows, read_batches, read_upserted, write_batch
from zonewise.sources.topics import publish


def _ckpt(spark: SparkSession, name: str, checkpoint: str | None) -> str:
    return checkpoint or f"{checkpoint_dir(spark)}/{name}"


def _start(writer, trigger: dict | None):
    return (writer.trigger(**trigger) if trigger else writer).start()


# -- metrics ---------------------------------------------------------------------

def window_metrics_stream(topic: DataFrame, raw_path: str, metrics_path: str, checkpoint: str | None = None,
                          lateness: str = M.LATENESS, size: str = M.WINDOW_SIZE, slide: str = M.WINDOW_SLIDE,
                          trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    """The streaming metrics job.  Starts two queries: every decoded event is
    appended to ``raw_path``; the seventeen window measures, under a watermark
    of ``lateness``, are emitted for each changed window on every trigger and
    upserted by window start into ``metrics_path``, which is compacted every
    ``compact_every`` batches.  Returns both queries."""
    spark = topic.sparkSession
    root = _ckpt(spark, "window_metrics", checkpoint)
    decoded = M.decode_metric_log(topic)
    raw = _start(decoded.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{root}/raw").option("path", raw_path), trigger)
    events = M.with_kind_flags(decoded.where(F.col("event_time").isNotNull())).withWatermark("event_time", lateness)
    agg = events.groupBy(F.window("event_time", size, slide)).agg(*M.window_measures())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.finish_windows(batch), metrics_path, batch_id)
        compact(spark, metrics_path, batch_id, newest_rows(["window_start"]), compact_every)

    windows = _start(agg.writeStream.outputMode("update").foreachBatch(upsert)
                     .option("checkpointLocation", f"{root}/windows"), trigger)
    return raw, windows


def read_window_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The metrics table: the latest emitted row of each window."""
    return read_upserted(spark, metrics_path, ["window_start"]).select(*M.WINDOW_COLUMNS)


def running_totals_stream(topic: DataFrame, totals_path: str, checkpoint: str | None = None,
                          trigger: dict | None = None):
    """Unwindowed totals, re-emitted whole on every trigger (complete mode)."""
    spark = topic.sparkSession
    totals = M.running_totals(M.decode_metric_log(topic))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(replace)
                  .option("checkpointLocation", _ckpt(spark, "running_totals", checkpoint)), trigger)


# -- result store -------------------------------------------------------------------

def merged_results(parts: DataFrame) -> DataFrame:
    """Batches of the result store as one: per key the newest write and all writes counted."""
    return parts.groupBy("key").agg(F.max("newest").alias("newest"), F.sum("writes").alias("writes"), F.max("seen_until").alias("seen_until"), F.max("batch_id").alias("batch_id"))


def store_results_stream(topic: DataFrame, results_path: str, checkpoint: str | None = None,
                         trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    """Merge each micro-batch of replies into the result store: per key the
    newest write of the batch and the batch's write count.  The store is
    compacted every ``compact_every`` batches."""
    spark = topic.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        w = L.writes(batch)
        part = w.groupBy("key").agg(
            F.max(F.struct("written_at", "msg_partition", "msg_offset",
                           J.json_text(F.col("v"), "resultado").alias("result_json"))).alias("newest"),
            F.count(F.lit(1)).alias("writes"))
        seen = batch.agg(F.max("published_at")).scalar()
        write_batch(part.withColumn("seen_until", seen), results_path, batch_id)
        compact(spark, results_path, batch_id, merged_results, compact_every)

    return _start(topic.writeStream.foreachBatch(merge)
                  .option("checkpointLocation", _ckpt(spark, "result_store", checkpoint)), trigger)


def read_results(spark: SparkSession, results_path: str, ttl_seconds: int = L.TTL_SECONDS) -> DataFrame:
    """The result store as of the newest reply seen: newest result per key,
    writes counted over all batches, expiry and liveness."""
    df = read_batches(spark, results_path)
    g = merged_results(df)
    as_of = df.agg(F.max("seen_until")).scalar()
    out = g.select("key", F.col("newest.written_at").alias("written_at"), "writes",
                   F.col("newest.result_json").alias("result_json"))
    out = out.withColumn("expires_at", add_seconds(F.col("written_at"), ttl_seconds))
    return out.select("key", "written_at", "expires_at", "writes", "result_json",
                      (F.col("expires_at") > as_of).alias("live"))


# -- responder ------------------------------------------------------------------------

def response_result(answer: DataFrame) -> Column:
    """The reply's ``resultado`` object with the responder's wire names; fields
    that do not apply are null and left out of the JSON."""
    hist = F.transform("histogram", lambda h: F.struct(h["interval"].alias("intervalo"),
                                                       h["frequency"].alias("frecuencia")))
    return F.struct(
        F.col("feature_count").alias("conteo"), F.col("avg_area").alias("promedio_area"),
        F.col("total_area").alias("total_area"), F.col("density").alias("densidad"),
        F.col("density_a").alias("zona_a"), F.col("density_b").alias("zona_b"), F.col("winner").alias("ganador"),
        F.col("bins").alias("bins"), hist.alias("histograma"), F.col("error").alias("error"))


def response_json(answer: DataFrame) -> Column:
    return F.to_json(F.struct(F.col("key"), response_result(answer).alias("resultado"),
                              (F.unix_micros("started_at") / F.lit(1_000_000.0)).alias("inicio"),
                              F.col("retry_count")))


def answer_misses_stream(topic: DataFrame, features: DataFrame, zones: DataFrame, answers_path: str,
                         errors_path: str, checkpoint: str | None = None, out_topic: str = "responses",
                         out_format: str = "parquet", out_options: dict | None = None, trigger: dict | None = None):
    """The responder: answer every forwarded miss of each micro-batch over the
    static feature table.  Answers are written per batch to ``answers_path`` and
    published as reply JSON to ``out_topic``: in Kafka, or as files of that
    format in the folder ``answers_path-out_topic``; messages that are not readable objects go to ``errors_path``."""
    spark = topic.sparkSession

    def answer(batch: DataFrame, batch_id: int) -> None:
        with releasing():
            parsed = batch.withColumn("_v", J.parse(F.col("payload")))
            readable = J.is_object(F.col("_v")) & J.is_object(J.sub(F.col("_v"), "request"))
            parsed.where(~readable).drop("_v").write.mode("overwrite").parquet(f"{errors_path}/batch_id={batch_id}")
            out = held(A.answer_requests(R.bind_misses(batch), features, zones))
            write_batch(out.select("msg_partition", "msg_offset", "key", "started_at", "retry_count", "op",
                                   *A.RESULT_COLS, "error"), answers_path, batch_id)
            if out_format == "kafka":
                publish(out, response_json(out), out_topic, "kafka", options=out_options)
            else:  # a replayed batch replaces its own messages
                write_batch(out.select(response_json(out).alias("value")), f"{answers_path.rstrip('/')}-{out_topic}", batch_id, out_format)

    return _start(topic.writeStream.foreachBatch(answer)
                  .option("checkpointLocation", _ckpt(spark, "responder", checkpoint)), trigger)


def answer_requests_stream(topic: DataFrame, features: DataFrame, zones: DataFrame, answers_path: str,
                           checkpoint: str | None = None, trigger: dict | None = None):
    """Answer each micro-batch of the queries topic; the table equals the batch job's."""
    spark = topic.sparkSession

    def answer(batch: DataFrame, batch_id: int) -> None:
        with releasing():
            bound = R.decode_requests(batch).where(F.col("parsed"))
            out = A.answer_requests(bound, features, zones)
            write_batch(out.select("msg_partition", "msg_offset", "request_id", "op", *A.RESULT_COLS, "error"),
                        answers_path, batch_id)

    return _start(topic.writeStream.foreachBatch(answer)
                  .option("checkpointLocation", _ckpt(spark, "request_answers", checkpoint)), trigger)


# -- dead letters and collector -----------------------------------------------------------

def dead_letter_stream(topic: DataFrame, table_path: str, checkpoint: str | None = None,
                       trigger: dict | None = None):
    """Append every dead letter, decoded, to the dead-letter table."""
    from zonewise.operators.episodes import logged_dead_letters
    spark = topic.sparkSession
    return _start(logged_dead_letters(topic).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", _ckpt(spark, "dead_letters", checkpoint))
                  .option("path", table_path), trigger)
