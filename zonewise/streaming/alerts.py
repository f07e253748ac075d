"""Alerts on the live service metrics, raised once for each window when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import alerts
from zonewise.operators import metrics as M
from zonewise.sources.sinks import COMPACT_EVERY, compact, read_batches, write_batch


def alert_stream(topic: DataFrame, path: str, checkpoint: str, lateness: str = M.LATENESS, trigger: dict | None = None, compact_every: int = COMPACT_EVERY, **limits):
    """Compare each window of the metrics topic with those before it, as soon as the watermark has passed it.

    Closed windows are kept in ``path/windows`` and alerts in ``path/alerts``.  A
    window closes after all that ended earlier, so its history is complete, and
    a replayed batch replaces its own rows: the alerts do not depend on how the
    windows fall into micro-batches.  ``limits`` go to ``window_alerts``.
    """
    spark = topic.sparkSession
    events = M.with_kind_flags(M.decode_metric_log(topic).where(F.col("event_time").isNotNull())).withWatermark("event_time", lateness)
    closed = events.groupBy(F.window("event_time", M.WINDOW_SIZE, M.WINDOW_SLIDE)).agg(*M.window_measures())

    def judge(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.finish_windows(batch), f"{path}/windows", batch_id)
        compact(spark, f"{path}/windows", batch_id, lambda rows: rows, compact_every)
        windows = read_batches(spark, f"{path}/windows").where(F.col("batch_id") <= batch_id)
        new = spark.read.schema(windows.drop("batch_id").schema).parquet(f"{path}/windows/batch_id={batch_id}").select("window_start")
        first = new.agg(F.min(F.unix_micros("window_start"))).first()[0] or 0
        reach = first - int(limits.get("hours", alerts.USUAL_HOURS) * 3_600_000_000)
        recent = windows.where(F.col("window_start") >= F.timestamp_micros(F.lit(reach)))
        write_batch(alerts.window_alerts(recent, **limits).join(new, "window_start", "left_semi"), f"{path}/alerts", batch_id)

    writer = closed.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, f"{path}/alerts").drop("batch_id")
