"""Windows of the service metrics that depart from what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Measures that are watched, with the least spread that counts as usual for each; counts spread by their square root at least.
WATCHED = {"throughput": None, "retries": None, "dlq": None, "hit_rate": 0.05, "p95_latency": 0.25}
#: A window is compared with those of the hours before it, if there are enough, and may depart by so many standard deviations.
USUAL_HOURS, ENOUGH_WINDOWS, DEVIATIONS = 6, 30, 5.0

WINDOW_US = 60_000_000  # how long a window of the metrics job lasts


def window_alerts(windows: DataFrame, hours: float = USUAL_HOURS, enough: int = ENOUGH_WINDOWS, deviations: float = DEVIATIONS) -> DataFrame:
    """One row per window and measure that departs: value, the usual mean and spread, and whether it is 'high' or 'low'.

    A window is judged by windows that ended before it began, so a burst does not
    hide itself.  There is one row per window and measure, however many events
    the service has, so a measure's history stays small.
    """
    values = windows.select("window_start", "window_end", F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value"), F.lit(least).cast("double").alias("least")) for name, least in WATCHED.items()))).alias("m"))
    values = values.select("window_start", "window_end", "m.*", F.unix_micros("window_start").alias("_at")).where("value is not null")
    before = Window.partitionBy("measure").orderBy("_at").rangeBetween(-int(hours * 3_600_000_000), -WINDOW_US)
    usual = values.withColumns({"usual": F.avg("value").over(before), "_sd": F.stddev_pop("value").over(before), "_n": F.count("value").over(before)})
    usual = usual.withColumn("spread", F.greatest("_sd", F.coalesce("least", F.sqrt(F.greatest("usual", F.lit(1.0))))))
    off = F.col("value") - F.col("usual")
    return usual.where((F.col("_n") >= enough) & (F.abs(off) > deviations * F.col("spread"))).select(
        "window_start", "window_end", "measure", "value", "usual", "spread", F.when(off > 0, "high").otherwise("low").alias("direction"))
