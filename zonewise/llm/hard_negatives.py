"""Hard negatives for contrastive training, by threshold joins over an inverted index.

For each anchor the most similar rows of its own label are its positives.  Hard
negatives are the most similar rows of other labels whose score lies within a
band below the positive's.  Both are searches for the best few rows in windows
of scores, and both run as threshold joins:

The rows of a block are indexed by component.  A few rows of the block give each
anchor a threshold: as many of them as it may keep already reach it, so the best
rows of the block do as well.  The components at the end of a row, whose norm
alone can't reach any threshold, stay out of the lists.  Scores are summed up
list by list, and rows that what is left of their norm can't lift over a
threshold any more are dropped.  A window with too few of the first rows is
searched to its lower end, so no row is missed.

Anchors are a stated part of the table and meet all its rows, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.llm.near_vectors import matrix
from zonewise.session import saved

#: Rows and anchors in a block, anchors handled at once, components whose lists are read at once, and rows that give the thresholds.
BLOCK_ROWS, BLOCK_ANCHORS, AT_ONCE, LISTS, FIRST_ROWS = 8_192, 8_192, 128, 32, 1_024


class InvertedIndex:
    """Rows by component, the components with the largest values first."""

    def __init__(self, x: np.ndarray):
        self.order = np.argsort(-(x * x).sum(axis=0), kind="stable")
        self.x = x[:, self.order]
        self.cuts = np.arange(0, x.shape[1] + LISTS, LISTS)
        self.rest = self.norms(self.x)

    def norms(self, x: np.ndarray) -> np.ndarray:
        """For each row, the norm of what follows each cut."""
        squares = np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.stack([squares[:, c] if c < x.shape[1] else np.zeros(len(x)) for c in self.cuts], axis=1)) * (1 + 1e-9)

    def reaching(self, q: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row: all whose product is at least the query's threshold, and few others.

        The components of the queries are in the order of the index.
        """
        rest = self.norms(q)
        # a row is in the lists up to its own cut; behind that it can't reach any threshold by itself
        listed = (self.rest * rest.max(axis=0) >= threshold.min()).sum(axis=1)
        rows = np.argsort(-listed, kind="stable")[:np.count_nonzero(listed)]  # each list holds the first of these
        x, listed, left = self.x[rows], listed[rows], self.rest[rows]
        total = np.zeros((len(q), len(rows)))
        for k, cut in enumerate(self.cuts[:-1]):
            n = np.count_nonzero(listed > k)
            total[:, :n] += q[:, cut:cut + LISTS] @ x[:n, cut:cut + LISTS].T
            # after its last list, or after this one, only the rest of its norm can still add to a row's total
            behind = left[np.arange(len(rows)), np.minimum(listed, k + 1)]
            able = total + rest[:, np.minimum(listed, k + 1)] * behind >= threshold[:, None]
            some = able.any(axis=0)
            if np.count_nonzero(some) < 0.7 * len(some):
                rows, x, listed, left, total, able = rows[some], x[some], listed[some], left[some], total[:, some], able[:, some]
        a, b = np.nonzero(able)
        return a, rows[b]


def best_in_windows(rows: pa.Table, anchors: pa.Table, same_label: bool, most: int) -> pa.Table:
    """For each window (low to high) of each anchor: the best rows of the block, at most so many.

    Only rows with the anchor's label count, or only others; never the anchor itself.
    """
    x, q = (matrix(t["vector"].combine_chunks()) for t in (rows, anchors))
    index = InvertedIndex(x)
    x, q = index.x, q[:, index.order]
    ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
    codes = pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    label, of_anchor = codes[:len(ids)], codes[len(ids):]
    low, high = (matrix(anchors[c].combine_chunks()) for c in ("low", "high"))
    reach = index.rest[:, 0].max() * index.norms(q)[:, :1] + 1
    low, high = np.maximum(low, -reach), np.minimum(high, reach)
    alike = np.argsort(of_anchor, kind="stable")  # anchors of a label drop much the same rows
    found = []
    for at in range(0, len(own), AT_ONCE):
        some = alike[at:at + AT_ONCE]
        first = q[some] @ x[:FIRST_ROWS].T
        fits = ((label[:FIRST_ROWS] == of_anchor[some, None]) == same_label) & (ids[:FIRST_ROWS] != own[some, None])
        threshold = np.full(len(some), np.inf)
        for w in range(low.shape[1]):
            inside = np.where(fits & (first >= low[some, w, None]) & (first <= high[some, w, None]), first, -np.inf)
            reached = np.partition(inside, -most, axis=1)[:, -most] if most <= inside.shape[1] else -np.inf
            threshold = np.minimum(threshold, np.maximum(reached, low[some, w]))
        a, b = index.reaching(q[some], threshold)
        fits = ((label[b] == of_anchor[some[a]]) == same_label) & (ids[b] != own[some[a]])
        a, b = a[fits], b[fits]
        score = np.einsum("ij,ij->i", q[some[a]], x[b])
        best = np.lexsort((ids[b], -score, a))
        a, b, score = some[a[best]], b[best], score[best]
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[a, w]) & (score <= high[a, w]))
            new = np.append(True, np.diff(a[inside]) != 0)[:len(inside)]
            place = np.arange(len(inside)) - np.maximum.accumulate(np.where(new, np.arange(len(inside)), 0))
            k = inside[place < most]
            found.append((own[a[k]], np.full(len(k), w), ids[b[k]], score[k].astype(np.int64)))
    return pa.table(dict(zip(("anchor", "window", "row", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def search(rows: DataFrame, anchors: DataFrame, total: int, same_label: bool, most: int) -> DataFrame:
    """anchor, window, row, score and rank of the best rows of the table in each window of each anchor."""
    parts, groups = max(1, -(-total // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(name: str, n: int, other: str, m: int) -> list[Column]:
        return [F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return best_in_windows(left, right, same_label, most)
        return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "window", "row", "score")})

    cell = ["size", "part", "group"]
    blocks = rows.select("id", "label", "vector", *dealt("part", parts, "group", groups)).groupBy(*cell)
    asked = anchors.select("id", "label", "vector", "low", "high", *dealt("group", groups, "part", parts)).groupBy(*cell)
    found = blocks.cogroup(asked).applyInArrow(run, "anchor long, window long, row long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row")))
    return ranked.where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: float = 256,
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components are scaled and rounded down, so scores are whole numbers; they
    are exact below 2**53.  An anchor (a row for which the condition anchors
    holds) has the best `positives` other rows of its label as positives.  For
    each, the best `negatives` rows of other labels follow whose score is
    between low and high percent of the positive's.  Ties go to the smaller
    key; an anchor with too few partners has fewer rows.

    key holds whole numbers.  Rows take no part if their key, label or vector is
    null, or the vector is empty or has a null or non-finite component.  Of rows with the same
    key, the one with the smallest label and vector counts.  Vectors of
    different lengths are never compared.
    """
    whole = F.col(vector).cast("array<double>")
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & F.forall(whole, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    scaled = F.transform(whole, lambda v: F.floor(v * F.lit(float(scale))).cast("double"))
    table = vectors.where(usable).select(F.col(key).cast("long").alias("id"), anchors.alias("asked"), F.struct(F.col(label).alias("label"), scaled.alias("vector")).alias("is"))
    rows = saved(table.groupBy("id").agg(F.min("is").alias("is"), F.max("asked").alias("asked")).select("id", "is.*", "asked"))
    total = rows.count()

    every = F.array(F.lit(float("inf")))
    asked = rows.where("asked").withColumns({"low": F.transform(every, lambda v: -v), "high": every})
    near = saved(search(rows, asked, total, True, positives).select("anchor", F.col("row").alias("positive"), F.col("score").alias("positive_score"), "rank"))

    # one window of scores for each positive, by its rank; where positives are missing, the last one's window stands again
    ranked = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("by_rank"))
    scores = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.get("by_rank", F.least(k, F.size("by_rank") - 1)).positive_score)
    bands = ranked.select(F.col("anchor").alias("id"), F.transform(scores, lambda s: F.ceil(s * low / 100).cast("double")).alias("low"),
                          F.transform(scores, lambda s: F.floor(s * high / 100).cast("double")).alias("high"))
    hard = search(rows, saved(rows.where("asked").join(bands, "id")), total, False, negatives).withColumnRenamed("rank", "place")
    return near.join(hard, (hard.anchor == near.anchor) & (F.col("window") + 1 == near["rank"])).select(
        near.anchor.alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"), F.col("row").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
