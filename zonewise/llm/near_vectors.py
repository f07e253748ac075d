"""Near-duplicate vectors through a pivot-permutation index.

A few reference points, the pivots, are picked far apart from a bounded sample.
Each vector is described by the pivots nearest to it.  Vectors that are almost
the same have almost the same description, so those that share enough pivots
meet in an inverted list, and their cosine is verified there.  Long lists are
verified block by block, in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.components import connected_components
from zonewise.session import saved

#: Vectors that pivots are picked from, pivots, those that describe a vector, and those that two must share.
SAMPLE, PIVOTS, NEAREST, SHARED = 4_000, 128, 6, 3
#: Vectors in one half of a block.
BLOCK = 1_024


def matrix(column: pa.ListArray) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def far_apart(x: np.ndarray, most: int) -> np.ndarray:
    """Rows of unit length picked one after another, each with the smallest cosine to those before it."""
    if not len(x):
        return x
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    picked, nearest = [0], x @ x[0]
    while len(picked) < min(most, len(x)):
        picked.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, x @ x[picked[-1]])
    return x[picked]


def descriptions(x: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """The numbers of the pivots nearest to each row, in ascending order."""
    k = min(nearest, len(pivots))
    near = np.argpartition(-(x @ pivots.T), k - 1, axis=1)[:, :k]
    return np.sort(near, axis=1)


def _code(pivots: np.ndarray, shared: int) -> np.ndarray:
    return pivots @ (np.int64(1 << 12) ** np.arange(shared, dtype=np.int64))


def list_keys(near: np.ndarray, shared: int = SHARED) -> np.ndarray:
    """One key for every choice of shared pivots from each description."""
    shared = min(shared, near.shape[1])
    return np.stack([_code(near[:, list(c)].astype(np.int64), shared) for c in combinations(range(near.shape[1]), shared)], axis=1)


def verified_links(threshold: float, shared: int):
    """For each vector of a list that links there: how many others it links to, and the smallest row in its reach.

    Works on rows that are sorted by list and block, all lists of a batch at
    once: every row is compared with the next of its block, then with the one
    after that, and so on.  Two vectors may meet in several lists; only the
    list of their first shared pivots counts them.
    """
    def links(rows: pa.Table) -> pa.RecordBatch:
        row, weight, part, code, block = (rows[c].to_numpy() for c in ("row", "copies", "part", "list", "block"))
        x = matrix(rows["vector"].combine_chunks())
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = matrix(rows["near"].combine_chunks()).astype(np.int64)
        halves = rows["low"].to_numpy() != rows["high"].to_numpy()
        need = min(shared, near.shape[1])
        found, step, left = [], 1, np.arange(len(row) - 1)
        while len(left):
            left = left[left + step < len(row)]
            left = left[(block[left] == block[left + step])]
            for at in range(0, len(left), 50_000):
                a = left[at:at + 50_000]
                b = a + step
                a = a[(np.einsum("ij,ij->i", x[a], x[b]) >= threshold) & (~halves[a] | (part[a] != part[b]))]
                b = a + step
                both = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
                first = both & (np.cumsum(both, axis=1) <= need)
                here = first.sum(axis=1) == need
                a, first = a[here], first[here]
                found.append(np.stack([a, a + step], axis=1)[_code(near[a][first].reshape(-1, need), need) == code[a]])
            step += 1
        a, b = np.concatenate([np.zeros((0, 2), np.int64), *found]).T
        count = np.bincount(a, weight[b], len(row)) + np.bincount(b, weight[a], len(row))
        least, before = row.copy(), None
        while before is None or (before != least).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
        some = count > 0
        return pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(count[some].astype(np.int64)), pa.array(least[some])], ["row", "links", "least"])

    def whole_blocks(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        size = rows["size"].to_numpy()
        for n in np.unique(size):
            yield links(rows.filter(pa.array(size == n)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # of one block, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch["block"].to_numpy()
            last = int(np.searchsorted(block, block[-1]))
            if last or not waiting or waiting[0]["block"][0].as_py() != block[0]:
                yield from whole_blocks([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from whole_blocks(waiting)

    return run


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", within: str = "label", threshold: float = 0.98) -> DataFrame:
    """key, n_links, component_id (the smallest key that links reach) and kept (whether that is the row's own).

    Rows link when within is equal and not null and the cosine is at least
    threshold.  Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing, nor do vectors of different lengths.
    """
    whole = F.col(vector).cast("array<double>")
    usable = F.col(within).isNotNull() & (F.size(vector) > 0) & F.forall(whole, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(whole, lambda v: v != 0)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(within).alias("within"), whole.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable")).withColumn("print", F.when(F.col("usable"), F.xxhash64("within", "vector")))
    distinct = saved(rows.where("usable").groupBy("within", "print", "vector").agg(F.min("row").alias("row"), F.min("id").alias("least_id"), F.count("*").alias("copies")))

    total = max(distinct.count(), 1)
    drawn = distinct.where(F.pmod(F.xxhash64("print"), F.lit(1 << 20)) < int(min(1.0, SAMPLE / total) * (1 << 20))).orderBy("print").limit(2 * SAMPLE)
    lists = [np.array(r.vector) for r in drawn.select("vector").collect()]
    pivots = {n: far_apart(np.stack([v for v in lists if len(v) == n]), PIVOTS) for n in sorted({len(v) for v in lists})}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(length).tolist():
                part = batch.filter(pa.array(length == n))
                x = matrix(part.column("vector"))
                near = descriptions(x / np.linalg.norm(x, axis=1, keepdims=True), pivots.get(n, np.eye(1, n)))
                both = (pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * k.shape[1]), pa.array(k.ravel().astype(np.int64))) for k in (near, list_keys(near)))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("within"), pa.array(np.full(len(x), n)), *both], ["row", "within", "size", "near", "lists"])

    kind = distinct.schema["within"].dataType.simpleString()
    posted = distinct.select("row", "within", "vector").mapInArrow(describe, f"row long, within {kind}, size long, near array<long>, lists array<long>").select("row", "within", "size", "near", F.explode("lists").alias("list"))
    where = ["within", "size", "list"]
    parts = posted.groupBy(*where).agg(F.count("*").alias("members")).where("members > 1").select(*where, F.ceil(F.col("members") / BLOCK).cast("int").alias("parts"))
    spread = posted.join(parts, where).withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = spread.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).join(distinct.select("row", "vector", "copies"), "row")

    block = F.xxhash64(*where, "low", "high")
    blocks = blocks.withColumn("block", block).repartition("block").sortWithinPartitions("block", "row").drop("within")
    found = saved(blocks.mapInArrow(verified_links(threshold, SHARED), "row long, links long, least long"))
    counted = found.groupBy("row").agg(F.sum("links").alias("links"))
    near = connected_components(found.select(F.col("row").alias("a"), F.col("least").alias("b")))
    joined = distinct.drop("vector").join(counted, "row", "left").join(near, F.col("row") == F.col("node"), "left").withColumn("component", F.coalesce("component", "row"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = joined.join(least, "component").select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("id", "print").join(known, "print", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
