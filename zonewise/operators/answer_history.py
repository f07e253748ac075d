"""The periods in which the responder kept giving the same answer to a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J
from zonewise.operators.common import held
from zonewise.operators.lookups import decode_responses
from zonewise.operators.scans import DEFAULT_BUCKET_US


def history(replies: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """One row per longest run of equal results of a key, in the order of time, partition and offset.

    replies: key, published_at, msg_partition, msg_offset, result_json (text that
    is equal for equal results; null is a result too).  Runs are found within
    each minute of a key.  What lies before and after a minute comes from one row
    per key and minute, so no task holds all replies to a busy key.
    """
    slot, order = ["key", "slot"], ["published_at", "msg_partition", "msg_offset"]
    inside, slots = Window.partitionBy(*slot).orderBy(*order), Window.partitionBy("key").orderBy("slot")
    earlier = slots.rowsBetween(Window.unboundedPreceding, -1)

    rows = replies.withColumn("slot", F.floor(F.unix_micros("published_at") / F.lit(bucket_us)))
    rows = held(rows.withColumns({"n": F.row_number().over(inside), "previous": F.lag("result_json").over(inside), "last": F.lead("published_at").over(inside).isNull()}))
    ends = rows.where("last").select(
        *slot, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.lag("result_json").over(slots).alias("carried"),
        F.sum("n").over(Window.partitionBy("key")).alias("all"))
    rows = rows.join(ends, slot).withColumn("previous", F.when(F.col("n") == 1, F.col("carried")).otherwise(F.col("previous"))).withColumn("n", F.col("before") + F.col("n"))
    starts = held(rows.where((F.col("n") == 1) | ~F.col("result_json").eqNullSafe(F.col("previous"))).select(*slot, *order, "n", "all", "result_json"))

    begin = F.struct("n", "published_at")
    after = starts.groupBy(*slot).agg(F.count("*").alias("size"), F.min(begin).alias("first")).select(
        *slot, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.lead("first").over(slots).alias("later"))
    found = starts.withColumns({"place": F.row_number().over(inside), "next": F.lead(begin).over(inside)}).join(after, slot)
    found = found.withColumn("next", F.coalesce("next", "later"))
    return found.select("key", (F.col("before") + F.col("place")).alias("period"), F.col("published_at").alias("valid_from"), F.col("next.published_at").alias("valid_to"),
                        (F.coalesce(F.col("next.n"), F.col("all") + 1) - F.col("n")).alias("replies"), "result_json")


def equal_text(value: Column) -> Column:
    """A VARIANT as JSON text that is the same for equal values; null for JSON null.

    Members come in the order of their names.  Numbers are written out without
    an exponent or closing zeros, so 1, 1.0 and 1e0 agree.
    """
    text = F.when(J.kind(value) != "VOID", F.to_json(value))
    tokens = F.regexp_extract_all(text, F.lit(r'("(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9eE]*+|[^"0-9-]++)'), F.lit(1))
    return F.when(F.regexp_like(text, F.lit(r"[0-9](\.0(?![0-9])|E)")), F.array_join(F.transform(tokens, _plain_number), "")).otherwise(text)


def _plain_number(token: Column) -> Column:
    small = F.abs(token.try_cast("double")) < 1
    written = F.coalesce(F.when(small, token.try_cast("decimal(38,37)").cast("string")), token.try_cast("decimal(38,18)").cast("string"), token.try_cast("decimal(38,0)").cast("string"))
    return F.when(F.regexp_like(token, F.lit("^-?[0-9]")), F.coalesce(F.regexp_replace(F.regexp_replace(written, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ""), token)).otherwise(token)


def answer_history(response_log: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """The history of the results in a log of replies; an absent result counts as null."""
    replies = decode_responses(response_log).withColumn("result", J.sub(F.col("v"), "resultado"))
    return history(replies.select("key", "published_at", "msg_partition", "msg_offset", equal_text(F.col("result")).alias("result_json")), bucket_us)
