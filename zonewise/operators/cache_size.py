"""The share of requests that a recency cache of each size would serve.

A request is served if fewer other keys than the cache holds were asked for
since its key was last asked for: its reuse distance.  No replay is needed.
The log is numbered and cut into blocks.  What lies between a request and the
one before of its key is then the sum of three counts: the end of the block of
the earlier request, the whole blocks between, and the start of the block of
the later one.  A key asked for several times in between counts where it is
asked for last (in the first two) or first (in the third), so each task needs
only its own block and where each key comes up next and came up before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.operators.lookups import keyed_request_log
from zonewise.operators.scans import numbered, running_sum
from zonewise.session import saved

#: Requests in a block, and blocks at most: their pairs are counted on the driver.
BLOCK, MOST_BLOCKS = 200_000, 2_000


def count_below(values: np.ndarray, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of values[start:end] are smaller than limit.

    Sorts the places by one bit of the values' ranks after another, from the
    highest, and follows all queries at once.
    """
    order = np.argsort(values, kind="stable")
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    limit = np.searchsorted(values[order], limit, "left")
    start, end, found = start.copy(), np.maximum(start, end), np.zeros(len(start), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        high = (rank >> bit & 1).astype(bool)
        lows = np.append(0, np.cumsum(~high))
        up = (limit >> bit & 1).astype(bool)
        found += np.where(up, lows[end] - lows[start], 0)
        start, end = (np.where(up, lows[-1] + at - lows[at], lows[at]) for at in (start, end))
        rank = np.concatenate([rank[~high], rank[high]])
    return found


def _neighbours(requests: DataFrame) -> DataFrame:
    """Add before and next: the numbers of the same key's requests around each one, without a task for a whole key."""
    inside = Window.partitionBy("key", "block").orderBy("n")
    ends = requests.groupBy("key", "block").agg(F.min("n").alias("first"), F.max("n").alias("last"))
    blocks = Window.partitionBy("key").orderBy("block")
    ends = ends.select("key", "block", F.lag("last").over(blocks).alias("earlier"), F.lead("first").over(blocks).alias("later"))
    near = requests.withColumns({"before": F.lag("n").over(inside), "next": F.lead("n").over(inside)}).join(ends, ["key", "block"])
    return near.select("n", "block", F.coalesce("before", "earlier", F.lit(0)).alias("before"), F.coalesce("next", "later").alias("next"))


def reuse_distances(requests: DataFrame, block: int = BLOCK) -> DataFrame:
    """distance and requests: how many requests there are with each number of other keys since the last of their own.

    requests has n (its place in the log, from 1) and key.  A key's first request has no distance.
    """
    total = requests.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    block = max(block, -(-total // MOST_BLOCKS))
    count = total // block + 1
    near = saved(_neighbours(requests.select("key", "n", F.floor(F.col("n") / block).alias("block"))))
    following = F.coalesce(F.floor(F.col("next") / block), F.lit(count))
    # kept[a, b]: keys whose last request before block b is in block a; then the sum over all blocks up to a
    kept = np.zeros((count, count + 1), np.int64)
    for a, b, n in near.groupBy("block", following.alias("following")).count().toArrow().to_pandas().itertuples(index=False):
        kept[a, b] = n
    kept = np.cumsum(np.cumsum(kept[:, ::-1], axis=1)[:, ::-1], axis=0)

    def distances(part: pa.Table) -> pa.Table:
        part = part.sort_by("n")
        n, before = part["n"].to_numpy(), part["before"].to_numpy()
        later = part["next"].fill_null((count + 1) * block).to_numpy() // block
        here, places = int(part["block"][0].as_py()), np.arange(len(n))
        again = np.flatnonzero(before)
        start = np.searchsorted(n, before[again], "right")
        new = count_below(before, start, again, before[again])  # not asked for since, before this place in the block
        # the rest of a distance is counted here, at the request before, and added to that of the next one
        last = np.flatnonzero((later > here) & (later < count))
        left = len(n) - places[last] - 1 - count_below(later, last + 1, np.full(len(last), len(n)), later[last])
        left += kept[later[last] - 1, later[last]] - kept[here, later[last]]
        return pa.table({"n": np.concatenate([n[again], part["next"].fill_null(0).to_numpy()[last]]), "keys": np.concatenate([new, left])})

    parts = near.groupBy("block").applyInArrow(distances, "n long, keys long")
    return parts.groupBy("n").agg(F.sum("keys").alias("distance")).groupBy("distance").agg(F.count("*").alias("requests"))


def cache_size_curve(request_log: DataFrame, block: int = BLOCK) -> DataFrame:
    """capacity, requests, hits and hit_ratio for every capacity up to the number of keys.

    Every requested key counts as stored at once and never expires.
    """
    order = ("requested_at", "msg_partition", "msg_offset")
    requests = numbered(keyed_request_log(request_log).select("key", *order), [F.col(c) for c in order], "n")
    found = reuse_distances(requests, block)
    keys, total = requests.agg(F.countDistinct("key"), F.count("*")).first()
    sizes = request_log.sparkSession.range(1, keys + 1).withColumnRenamed("id", "capacity")
    served = sizes.join(found.select((F.col("distance") + 1).alias("capacity"), F.col("requests").alias("more")), "capacity", "left")
    curve = running_sum(served.withColumn("more", F.coalesce("more", F.lit(0))), "more", "capacity", "hits")
    return curve.select("capacity", F.lit(total).cast("long").alias("requests"), "hits", (F.col("hits") / F.lit(total)).alias("hit_ratio"))
