"""Stretches of time in which the responder left requests overdue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.operators import episodes as E
from zonewise.operators.common import total
from zonewise.operators.scans import numbered, running_sum
from zonewise.session import saved


def incidents(overdue: DataFrame) -> DataFrame:
    """Joins the intervals of ``overdue`` that overlap or touch, whatever their keys.

    overdue: key, start_us, end_us (both ends included), dead_letter, open.  The
    intervals begun and ended at each instant are added up in the order of time;
    an incident begins where none was going on.  The running sums go over ranges
    of instants, each with a carry from those before it.
    """
    begun = overdue.select(F.col("start_us").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ended = overdue.select(F.col("end_us").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    instants = begun.union(ended).groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    instants = running_sum(numbered(instants, [F.col("at")], "n").withColumn("change", F.col("starts") - F.col("ends")), "change", "n", "left")
    instants = instants.withColumn("at_once", F.col("left") + F.col("ends"))  # those that end now still count now
    instants = saved(running_sum(instants.withColumn("first", (F.col("at_once") == F.col("starts")).cast("int")), "first", "n", "incident"))

    spans = instants.groupBy("incident").agg(F.min("at").alias("from_us"), F.max("at").alias("to_us"), F.max("at_once").alias("peak"))
    members = overdue.join(instants.select(F.col("at").alias("start_us"), "incident"), "start_us")
    # copies of a key are counted before the keys are
    members = members.groupBy("incident", "key").agg(F.count("*").alias("episodes"), F.count_if("dead_letter").alias("dead_letters"), F.bool_or("open").alias("open"))
    members = members.groupBy("incident").agg(F.sum("episodes").alias("episodes"), F.count("*").alias("keys"), F.sum("dead_letters").alias("dead_letters"), F.bool_or("open").alias("ongoing"))
    return spans.join(members, "incident").select(
        F.timestamp_micros("from_us").alias("started_at"), F.timestamp_micros("to_us").alias("ended_at"), "episodes", "keys", "peak", "dead_letters", "ongoing")


def overdue_times(episodes: DataFrame, as_of: Column, timeout_seconds: int = E.TIMEOUT_SECONDS) -> DataFrame:
    """When each episode that missed a deadline was overdue: from the first deadline until it closed, or until as_of."""
    late = episodes.where(F.col("retries") > 0)
    return late.select("key", (F.unix_micros("opened_at") + timeout_seconds * E.US).alias("start_us"), F.unix_micros(F.coalesce("closed_at", as_of)).alias("end_us"),
                       (F.col("outcome") == "dead_letter").alias("dead_letter"), (F.col("outcome") == "open").alias("open"))


def service_incidents(miss_log: DataFrame, response_log: DataFrame, episodes: DataFrame | None = None) -> DataFrame:
    """One row per incident, from the episodes of both topics (computed unless given)."""
    episodes = saved(E.request_episodes(miss_log, response_log)) if episodes is None else episodes
    times = E.first_misses(miss_log).select("t").union(E.responses(response_log).select("published_at"))
    return incidents(saved(overdue_times(episodes, total(times, F.max("t")))))
