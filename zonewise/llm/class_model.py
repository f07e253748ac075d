"""A class-based bigram language model over all words of a corpus.

Frequent words belong to classes found by exchange clustering: each word moves
to the class where the bigrams of classes become likeliest, until none moves.
Every further word that the corpus has at least twice then joins the class that
is likeliest by the classes before and after it.  Words seen once show how unseen
ones behave: both belong to one of three classes by their last character.  The probability of a word is
that of its class after the class before it, times that of the word within its
class.

Word counts cover the whole corpus and are never gathered in one place.  The
most frequent words, a fixed number, are sent to all tasks, which score them as
they read.  The rest are joined with their counts and classes; no single one of
them can be frequent, so no task gets a hot key.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.llm.bytetext import flat_text, slices, word_hashes, words
from zonewise.session import saved

#: Words that are clustered, classes for them, and words whose counts all tasks hold.
CLUSTERED, CLASSES, FREQUENT = 1_000, 64, 100_000
#: Further words join a class if the corpus has them so often; rarer ones stand for unseen words.  Tokens of such words that one task counts.
ENOUGH, TASK_TOKENS = 2, 2_000_000
#: The token after each text.
END = np.uint64(1)
#: Kinds of words without a learned class: ending in a full stop, in a comma, in anything else; then the end token.
LAST = {ord("."): 0, ord(","): 1}
OTHER, CLOSING = 2, 3
_KIND = np.full(256, OTHER, np.int8)
_KIND[[*LAST]] = [*LAST.values()]
#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 1_000_000


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and kind of every token of all texts, the end tokens included, and the index of each text's first token."""
    data, offsets = flat_text(column)
    starts, ends, first = words(data, offsets)
    hashes, kinds = word_hashes(data, starts, ends), _KIND[data[ends - 1]]
    return np.insert(hashes, first[1:], END), np.insert(kinds, first[1:], CLOSING), first + np.arange(len(first))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """word (a 64-bit hash), kind and n of every token of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts):
            h, k, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            u, at, back = np.unique(h, return_index=True, return_inverse=True)
            return u, k[at], np.bincount(back, n).astype(np.int64)

        parts, size = [], 0
        for batch in batches:
            for part in slices(batch, text):
                h, k, _ = token_stream(part.column(text))
                u, at, n = np.unique(h, return_index=True, return_counts=True)
                parts.append((u, k[at], n))
                size += len(u)
                if size > 2 * GATHERED:
                    parts = [summed(parts)]
                    size = len(parts[0][0])
                    if size > GATHERED:
                        yield pa.RecordBatch.from_arrays([_signed(parts[0][0]), *map(pa.array, parts[0][1:])], ["word", "kind", "n"])
                        parts, size = [], 0
        if parts:
            u, k, n = summed(parts)
            yield pa.RecordBatch.from_arrays([_signed(u), pa.array(k), pa.array(n)], ["word", "kind", "n"])

    return docs.select(text).mapInArrow(run, "word long, kind byte, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, symbol: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, text: str = "text") -> np.ndarray:
    """How often each symbol follows another.  symbol() numbers tokens by hash and kind; pairs with a negative one are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                hashes, kinds, _ = token_stream(part.column(text))
                right = symbol(hashes, kinds)
                left = np.insert(right[:-1], 0, size - 1)  # an end token, the last symbol, stands before each text
                both = (left >= 0) & (right >= 0)
                total += np.bincount(left[both] * size + right[both], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return _matrix(docs.select(text).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), size)


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    found, out = pairs.toArrow(), np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def symbols(hashes: np.ndarray, kinds: np.ndarray, clustered: np.ndarray) -> np.ndarray:
    if not len(clustered):
        return kinds.astype(np.int64)
    at = np.minimum(np.searchsorted(clustered, hashes), len(clustered) - 1)
    return np.where(clustered[at] == hashes, at, len(clustered) + kinds.astype(np.int64))


def exchange_classes(bigrams: np.ndarray, movable: int, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """A class for each symbol.  The first movable ones share classes; each other symbol keeps one of its own."""
    size = len(bigrams)
    classes = max(1, min(classes, movable))
    of = np.concatenate([np.argsort(np.argsort(-bigrams[:movable].sum(axis=1), kind="stable")) % classes, classes + np.arange(size - movable)])
    total = classes + size - movable
    member = np.zeros((size, total))
    member[np.arange(size), of] = 1
    pairs = member.T @ bigrams @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in range(movable):
            a, own = of[w], bigrams[w, w]
            after, before = np.bincount(of, bigrams[w], total), np.bincount(of, bigrams[:, w], total)
            after[a] -= own
            before[a] -= own
            pairs[a] -= after
            pairs[:, a] -= before
            pairs[a, a] -= own
            # what the likelihood wins if w joins class b: row b, column b, and the cell where they cross
            rows, columns, cross = pairs[:classes], pairs.T[:classes], np.diag(pairs)[:classes]
            b = np.arange(classes)
            won = (gain(rows + after) - gain(rows)).sum(axis=1) + (gain(columns + before) - gain(columns)).sum(axis=1)
            won += gain(cross + after[b] + before[b] + own) + gain(cross) - gain(cross + after[b]) - gain(cross + before[b])
            left, right = rows.sum(axis=1) + before[b], columns.sum(axis=1) + after[b]  # w follows and precedes them wherever it goes
            won -= gain(left + after.sum() + own) - gain(left) + gain(right + before.sum() + own) - gain(right)
            best = int(np.argmax(won))
            best = a if won[best] <= won[a] + 1e-9 else best
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += own
            moved += best != a
            of[w] = best
        if not moved:
            break
    return of


def transitions(pairs: np.ndarray) -> np.ndarray:
    """Log probability of a class after a class, from how often they follow one another."""
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))
    return np.log10((pairs + 5 * share) / (pairs.sum(axis=1, keepdims=True) + 5))


def further_classes(docs: DataFrame, clustered: np.ndarray, class_of: np.ndarray, pairs: np.ndarray, tasks: int, text: str = "text") -> DataFrame:
    """word, kind, n and class of every word that is not clustered but that docs have ENOUGH times.

    Its class is the learned one that makes the classes before and after all its occurrences likeliest.
    """
    size, buckets = len(pairs), 4 * tasks
    learned = size - 4
    follows, inside = transitions(pairs), np.log10(np.maximum(pairs.sum(axis=0), 1))[:learned]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                hashes, kinds, _ = token_stream(part.column(text))
                own = class_of[symbols(hashes, kinds, clustered)]
                at = np.flatnonzero((own >= learned) & (kinds != CLOSING))
                at = at[np.argsort(hashes[at] % np.uint64(buckets), kind="stable")]
                bucket = (hashes[at] % np.uint64(buckets)).astype(np.int32)
                sides = np.stack([np.insert(own[:-1], 0, size - 1)[at], own[np.minimum(at + 1, len(own) - 1)], kinds[at]], axis=1).astype(np.uint8)
                begin = np.flatnonzero(np.diff(bucket, prepend=-1))
                spans = list(zip(begin.tolist(), [*begin[1:].tolist(), len(at)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[begin]), pa.array([hashes[at[a:b]].tobytes() for a, b in spans], pa.binary()),
                    pa.array([sides[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "words", "sides"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = [(w, s) for batch in batches for w, s in zip(batch.column("words").to_pylist(), batch.column("sides").to_pylist(), strict=True)]
        hashes = np.frombuffer(b"".join(w for w, _ in coded), np.uint64)
        sides = np.frombuffer(b"".join(s for _, s in coded), np.uint8).reshape(-1, 3)
        order = np.argsort(hashes)
        hashes, sides = hashes[order], sides[order]
        begin = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        n = np.diff(np.append(begin, len(hashes)))
        begin, n = begin[n >= ENOUGH], n[n >= ENOUGH]
        for k in range(0, len(n), 20_000):
            first, times = begin[k:k + 20_000], n[k:k + 20_000]
            word = np.repeat(np.arange(len(times)), times)
            at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(word))
            before, after = (np.bincount(word * size + sides[at, side], minlength=len(times) * size).reshape(-1, size) for side in (0, 1))
            likely = before @ follows[:, :learned] + after @ follows[:learned].T - times[:, None] * inside
            yield pa.RecordBatch.from_arrays(
                [_signed(hashes[first]), pa.array(sides[first, 2].astype(np.int8)), pa.array(times), pa.array(likely.argmax(axis=1))], ["word", "kind", "n", "class"])

    dealt = docs.select(text).mapInArrow(deal, "bucket int, words binary, sides binary")
    return dealt.repartition(tasks, "bucket").mapInArrow(choose, "word long, kind byte, n long, class long")


@dataclass(frozen=True)
class Frequent:
    """What every task knows of the most frequent words and the end token, by sorted hashes."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each token; 0 and -1 for all others."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        here = self.hashes[at] == hashes
        return np.where(here, self.counts[at], 0), np.where(here, self.classes[at], -1)


@dataclass(frozen=True)
class ClassModel:
    """Counts and classes of words, and logarithms to base 10.  The last four classes are those of the kinds."""

    frequent: Frequent
    classes: DataFrame  # word and class of all words that joined a class after the clustering
    follows: np.ndarray  # log probability of a class after a class
    inside: np.ndarray  # log of the counts in a class
    tokens: int
    distinct: int
    discount: float  # taken from the count of each word without a learned class
    unseen: float  # what stands for the count of each word that the corpus does not have


REST = "row long, pos long, word long, fallback long, left long, right long"


def _rest(part: pa.RecordBatch, hashes: np.ndarray, kinds: np.ndarray, first: np.ndarray, own: np.ndarray, size: int) -> tuple[np.ndarray, list[pa.Array]]:
    """The text of each token without a known class (own is -1), and the columns of REST: left and right are classes beside it, if known."""
    at = np.flatnonzero(own < 0)
    text = np.searchsorted(first, at, "right") - 1
    left, right = np.insert(own[:-1], 0, size - 1)[at], own[np.minimum(at + 1, len(own) - 1)]
    return text, [part.column("row").take(pa.array(text)), pa.array(at - first[text]), _signed(hashes[at]), pa.array(size - 4 + kinds[at].astype(np.int64)),
                  pa.array(left, mask=left < 0), pa.array(right, mask=right < 0)]


def _classed(rest: DataFrame, counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Add to tokens of REST n, class, and before: the class of the token before."""
    known = counts.select("word", "n").join(classes.select("word", "class"), "word", "left")
    found = rest.join(known, "word", "left").withColumn("class", F.coalesce("class", "fallback")).withColumn("n", F.coalesce("n", F.lit(0)))
    return found.withColumn("before", F.coalesce("left", F.lag("class").over(Window.partitionBy("row").orderBy("pos"))))


def class_pairs(docs: DataFrame, frequent: Frequent, counts: DataFrame, classes: DataFrame, size: int, text: str = "text") -> np.ndarray:
    """How often each class follows another, over all tokens of docs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                hashes, kinds, first = token_stream(part.column(text))
                yield pa.RecordBatch.from_arrays(_rest(part, hashes, kinds, first, frequent.find(hashes)[1], size)[1], ["row", "pos", "word", "fallback", "left", "right"])

    rest = docs.select(F.monotonically_increasing_id().alias("row"), text).mapInArrow(run, REST)
    beside = F.explode(F.array(F.col("before") * size + F.col("class"), F.col("class") * size + F.col("right")))
    found = _classed(rest, counts, classes).select(beside.alias("pair")).where("pair is not null").groupBy("pair").agg(F.count("*").alias("n"))
    return pair_counts(docs, lambda hashes, kinds: frequent.find(hashes)[1], size, text) + _matrix(found, size)


def fit_class_model(docs: DataFrame, counts: DataFrame, text: str = "text") -> ClassModel:
    """Fit on the whole corpus docs, of which counts is word_counts, written or checkpointed."""
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    tokens = sum(r.n for r in kinds)
    top = counts.where(F.col("kind") != CLOSING).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    n, kind, hashes = top["n"].to_numpy(), top["kind"].to_numpy().astype(np.int64), top["word"].to_numpy().view(np.uint64)
    picked = np.argsort(hashes[:CLUSTERED])
    clustered = hashes[picked]
    bigrams = pair_counts(docs, lambda h, k: symbols(h, k, clustered), len(clustered) + 4, text)
    class_of = exchange_classes(bigrams, len(clustered))
    size = int(class_of.max()) + 1
    member = np.zeros((len(class_of), size))
    member[np.arange(len(class_of)), class_of] = 1
    classes = saved(further_classes(docs, clustered, class_of, member.T @ bigrams @ member, max(8, -(-tokens // TASK_TOKENS)), text))

    own = size - 4 + kind
    own[picked] = class_of[:len(clustered)]
    joined = classes.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    place = {w: k for w, k in zip(joined["word"].to_pylist(), joined["class"].to_pylist(), strict=True)}
    own = np.array([place.get(w, k) for w, k in zip(top["word"].to_pylist(), own.tolist(), strict=True)], np.int64)
    ends = sum(r.n for r in kinds if r.kind == CLOSING)
    order = np.argsort(np.append(hashes, END))
    frequent = Frequent(np.append(hashes, END)[order], np.append(n, ends)[order], np.append(own, size - 1)[order])

    inside, types = np.zeros(size), np.zeros(size)
    for r in kinds:
        inside[size - 4 + r.kind], types[size - 4 + r.kind] = r.n, r.v
    moved = [(r["class"], r.kind, r.n, r.v) for r in classes.groupBy("class", "kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()]
    for k, old, times, v in [*moved, *zip(class_of[:len(clustered)].tolist(), kind[picked].tolist(), n[picked].tolist(), [1] * len(clustered), strict=True)]:
        inside[k] += times
        inside[size - 4 + old] -= times
        types[size - 4 + old] -= v
    once, twice = sum(r.once for r in kinds), sum(r.twice for r in kinds)
    discount = once / (once + 2 * twice) if twice else 0.5
    reserved = max(discount * types[-4:-1].sum() / 3, 1.0)  # in each class of words without a learned one
    missing = max(once**2 / (2 * max(twice, 1)), 1.0)  # estimated number of words that the corpus has not shown yet
    inside[-4:-1] += reserved - discount * types[-4:-1]
    follows = transitions(class_pairs(docs, frequent, counts, classes, size, text))
    return ClassModel(frequent, classes, follows, np.log10(np.maximum(inside, 1)), tokens, sum(r.v for r in kinds), discount, 3 * reserved / missing)


def _constant(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.ravel().tolist())), "array<double>")


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The columns in keep, then n_tokens, n_known, base_score and score of the whole text.

    n_known counts tokens that the corpus has.  base_score is the log10
    probability by single words with one added to each count; score is that of
    the class model.  A null or empty text is its end token alone.
    """
    frequent, follows, inside, discount, size = model.frequent, model.follows, model.inside, model.discount, len(model.inside)
    total = math.log10(model.tokens + model.distinct + 1)
    names = ["row", "pos", "word", "fallback", "left", "right", "n_tokens", "n_known", "base", "sum", *(f"keep{i}" for i in range(len(keep)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                hashes, kinds, first = token_stream(part.column(text))
                count, own = frequent.find(hashes)
                left = np.insert(own[:-1], 0, size - 1)
                mass = np.where((own < size - 4) | (own == size - 1), np.maximum(count, 1), count - discount)
                score = np.where(own >= 0, np.log10(np.maximum(mass, 1e-9)) - inside[own] + np.where(left >= 0, follows[left, own], 0), 0)
                base = np.log10(count + 1) - total
                sums = [np.add.reduceat(x, first[:-1]) for x in ((count > 0).astype(np.int64), base, score)]
                # one row for each text, at -1, with what its frequent tokens add up to; its number as the word spreads these rows in the join
                none, row = pa.nulls(part.num_rows, pa.int64()), part.column("row")
                yield pa.RecordBatch.from_arrays([
                    row, pa.array(np.full(part.num_rows, -1)), row, none, none, none, pa.array(np.diff(first)), *map(pa.array, sums),
                    *(part.column(f"keep{i}") for i in range(len(keep)))], names)
                at, rest = _rest(part, hashes, kinds, first, own, size)
                yield pa.RecordBatch.from_arrays([*rest, *(pa.nulls(len(at), part.column(c).type if c in part.schema.names else pa.float64() if c in ("base", "sum") else pa.int64()) for c in names[6:])], names)

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text), *(F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)))
    schema = f"{REST}, n_tokens long, n_known long, base double, sum double" + "".join(f", keep{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    found = _classed(source.mapInArrow(run, schema), counts, model.classes)
    n, whole, after = F.col("n"), F.col("pos") < 0, _constant(follows)
    mass = F.when(F.col("class") < size - 4, n).when(n > 0, n - discount).otherwise(model.unseen)
    score = F.log10(mass) - _constant(inside)[F.col("class")] + after[F.col("before") * size + F.col("class")] + F.coalesce(after[F.col("class") * size + F.col("right")], F.lit(0.0))
    return found.groupBy("row").agg(
        *(F.first(f"keep{i}", ignorenulls=True).alias(c) for i, c in enumerate(keep)), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(whole, F.col("n_known")).otherwise((n > 0).cast("long"))).alias("n_known"),
        F.sum(F.when(whole, F.col("base")).otherwise(F.log10(n + 1))).alias("base_score"),
        F.sum(F.when(whole, F.col("sum")).otherwise(score)).alias("score")).drop("row")
