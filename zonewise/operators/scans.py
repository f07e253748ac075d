"""Ordered scans (running max / running min) without one task per key.

A window ``PARTITION BY key ORDER BY time`` sends every row of a key to one
task, which fails when one key carries a third of the data, and a global
running value sends the whole table to one task.  These helpers split the
order into fixed-width buckets instead: rows are scanned inside their
(key, bucket), and each bucket receives a carry from the buckets before it,
computed on the small per-bucket aggregate.  The answer is exact; only the
bucket aggregate (keys x buckets rows) is ever scanned as a whole.  A scan over
all rows takes ranges of equal size for buckets, so a busy minute is split too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.session import saved

DEFAULT_BUCKET_US = 60 * 1_000_000  # one minute of event time per bucket


def _bucket(order: str, bucket_us: int):
    return F.floor(F.col(order) / F.lit(bucket_us)).cast("long")


def ranged(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """``df`` in ranges of about equal size by ``order``, numbered in ``out``.

    Kept in the shared folder, since another run could draw other borders.
    """
    return saved(df.repartitionByRange(*order).withColumn(out, F.spark_partition_id().cast("long")))


def numbered(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the place of each row in ``order``, from 1, which must not have ties.

    Each range is sorted by itself and begins after all rows of those before it.
    """
    split = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    split = saved(split.withColumns({"_range": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND((1 << 33) - 1)}))
    sizes = split.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_range", before.alias("_start"))  # one row for each range
    return split.join(F.broadcast(starts), "_range").withColumn(out, F.col("_start") + F.col("_place") + 1).drop("_id", "_range", "_place", "_start")


def running_sum(df: DataFrame, value: str, order: str, out: str, bucket: int = 1 << 16) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and with each row, by ``order``, a whole number without ties."""
    d = df.withColumn("_scan_bucket", _bucket(order, bucket))
    per_bucket = d.groupBy("_scan_bucket").agg(F.sum(value).alias("_sum"))
    carry = per_bucket.select("_scan_bucket", F.coalesce(F.sum("_sum").over(Window.orderBy("_scan_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    inner = F.sum(value).over(Window.partitionBy("_scan_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return d.withColumn(out, inner).join(carry, "_scan_bucket").withColumn(out, F.col(out) + F.col("_carry")).drop("_scan_bucket", "_carry")


def running_max(df: DataFrame, value, order: str, out, keys: Sequence[str] = (),
                tie: Sequence[str] = (), strict: bool = False, bucket_us: int = DEFAULT_BUCKET_US,
                reverse: bool = False) -> DataFrame:
    """Add ``out``: the max (or, with ``reverse``, the min) of ``value`` over the
    rows of the same ``keys`` that come before the row in ``order``.

    ``order`` is a long column (e.g. epoch microseconds).  With ``strict`` only
    rows whose ``order`` is strictly smaller count; otherwise rows sorted at or
    before this one by (order, *tie) count, itself included.  ``reverse`` scans
    from the end: rows after the row, and the min instead of the max.
    ``value`` and ``out`` may be lists, to scan several columns in one pass.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    keys, tie = list(keys), list(tie)
    agg_fn = F.min if reverse else F.max
    b = "_scan_bucket"
    d = df.withColumn(b, _bucket(order, bucket_us)) if keys else ranged(df, [F.col(order)], b)

    per_bucket = d.groupBy(*keys, b).agg(*[agg_fn(v).alias(f"_bv{i}") for i, v in enumerate(values)])
    bw = Window.partitionBy(*keys) if keys else Window.partitionBy()
    bw = bw.orderBy(F.desc(b) if reverse else F.asc(b)).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, b, *[agg_fn(f"_bv{i}").over(bw).alias(f"_carry{i}")
                                          for i in range(len(values))])

    if strict:
        w = Window.partitionBy(*keys, b).orderBy(F.col(order).desc() if reverse else F.col(order).asc()) \
                  .rangeBetween(Window.unboundedPreceding, -1)
    else:
        cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in [order, *tie]]
        w = Window.partitionBy(*keys, b).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.withColumns({f"_inner{i}": agg_fn(v).over(w) for i, v in enumerate(values)})
    joined = inner.join(carry, [*keys, b], "left")
    best = F.least if reverse else F.greatest
    joined = joined.withColumns({o: best(F.col(f"_carry{i}"), F.col(f"_inner{i}")) for i, o in enumerate(outs)})
    return joined.drop(b, *[f"_carry{i}" for i in range(len(values))], *[f"_inner{i}" for i in range(len(values))])
