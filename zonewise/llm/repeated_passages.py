"""Removal of passages that occur more than once in a collection, by suffix automata.

Every window of a given number of words is dealt to a place by its anchor: the
rarest-looking short run of words in it.  Equal windows have the same anchor,
so it is enough to compare stretches with one anchor.  Anchors seen once drop
out early, and equal stretches count as one that occurs several times.

The others are the reference.  They are dealt out in shards of bounded size,
and a suffix automaton is built over each.  A stretch then streams through the
automaton of its shard: the state after each word knows the longest text that
ends there and occurs at least twice (the matching statistics).  Where that is
long enough, all words in reach go.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.bytetext import flat_text, run_hashes, shingle_hashes, slices, word_hashes, words
from zonewise.llm.columns import add_columns
from zonewise.session import checkpoint_dir, written

#: Words in a window and in an anchor.
LENGTH, ANCHOR = 35, 8
#: Words in a shard of the reference; all stretches of one anchor stay together.
SHARD_WORDS = 50_000
#: Anchors in so large a share of a sample of so many documents are common: a window takes one only if it has no other.
COMMON_SHARE, COMMON_SAMPLE = 0.01, 5_000
_COMMON = np.uint64(1 << 63)


class SuffixAutomaton:
    """All runs of words in some stretches of text, with the number of places where each occurs."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]

    def _state(self, length: int, link: int, ways: dict[bytes, int]) -> int:
        self.next.append(ways)
        self.link.append(link)
        self.length.append(length)
        self.times.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """A state for the part of `to` that is no longer than what `state` and the word spell."""
        link, ways = self.link, self.next
        short = self._state(self.length[state] + 1, link[to], dict(ways[to]))
        link[to] = short
        while state >= 0 and ways[state].get(word) == to:
            ways[state][word] = short
            state = link[state]
        return short

    def add(self, stretch: Sequence[bytes], times: int = 1) -> None:
        """Take in a stretch that occurs so many times."""
        link, length, ways, at = self.link, self.length, self.next, 0
        for word in stretch:
            to = ways[at].get(word)
            if to is not None:
                at = to if length[to] == length[at] + 1 else self._split(at, word, to)
            else:
                new, state = self._state(length[at] + 1, 0, {}), at
                while state >= 0 and word not in ways[state]:
                    ways[state][word] = new
                    state = link[state]
                if state >= 0:
                    to = ways[state][word]
                    link[new] = to if length[to] == length[state] + 1 else self._split(state, word, to)
                at = new
            self.times[at] += times

    def repeated(self, least: int = 2) -> list[int]:
        """For each state, the length of its longest run of words, or suffix of one, with so many places."""
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        times = self.times[:]
        for state in reversed(order):
            times[self.link[state]] += times[state]
        longest = [0] * len(times)
        for state in order:
            longest[state] = self.length[state] if times[state] >= least else longest[self.link[state]]
        return longest

    def matches(self, stretch: Sequence[bytes], longest: Sequence[int]) -> Iterator[int]:
        """After each word of a stretch that was added: the longest text ending there that longest allows."""
        at = 0
        for n, word in enumerate(stretch, 1):
            at = self.next[at][word]
            yield min(n, longest[at])


def covered(matches: Iterator[int], length: int) -> list[tuple[int, int]]:
    """The spans of words that lie in a match of at least length words."""
    spans: list[tuple[int, int]] = []
    for end, match in enumerate(matches, 1):
        if match >= length:
            start = end - match
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return spans


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value among every width values in a row."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        at = np.where(values[at[step:]] < values[at[:-step]], at[step:], at[:-step])
        size += step
    return at


def among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """The places of values that are in the sorted array some, which holds few of them."""
    near = np.zeros(1 << 20, bool)
    near[some & np.uint64(len(near) - 1)] = True
    places = np.flatnonzero(near[values & np.uint64(len(near) - 1)])
    return places[np.isin(values[places], some)]


def _anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flat_text(column)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends, lower=False)
    return first, hashes, shingle_hashes(hashes, ANCHOR) & ~_COMMON


def common_anchors(docs: DataFrame, text: str, total: int) -> np.ndarray:
    """Runs of words that at least COMMON_SHARE of a sample of documents have.  Their number is bounded by that share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_anchors(batch.column(text).slice(k, 1))[-1]).view(np.int64))], ["anchor"])

    drawn = docs.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(min(1.0, COMMON_SAMPLE / max(total, 1)) * (1 << 20)))
    found = drawn.select(text).mapInArrow(run, "anchor long").groupBy("anchor").count()
    return np.array(sorted(r.anchor for r in found.where(F.col("count") >= max(COMMON_SHARE * min(total, COMMON_SAMPLE), 20)).collect()), np.uint64)


def stretches(docs: DataFrame, text: str, length: int, common: np.ndarray) -> DataFrame:
    """One row for each run of windows of a document (row) with the same anchor.

    print stands for the words of the stretch that the windows cover, and place
    for where it is: the number of its first word, times length, plus the
    number of windows after the first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, text)):
            first, hashes, anchors = _anchors(part.column(text))
            anchors[among(anchors, common)] |= _COMMON
            at = least_of_each(anchors, length - ANCHOR + 1)
            doc = np.repeat(np.arange(part.num_rows), np.diff(first))[:len(at)]
            windows = np.flatnonzero(np.arange(len(at)) + length <= first[1:][doc])
            new = np.diff(at[windows], prepend=-1) != 0
            new |= np.diff(doc[windows], prepend=-1) != 0
            begin, more = windows[new], np.diff(np.append(np.flatnonzero(new), len(windows))) - 1
            doc = doc[begin]
            yield pa.RecordBatch.from_arrays([
                part.column("row").take(pa.array(doc)), pa.array(anchors[at[begin]].view(np.int64)),
                pa.array(run_hashes(hashes, begin, begin + length + more).view(np.int64)), pa.array((begin - first[doc]) * length + more)], ["row", "anchor", "print", "place"])

    return docs.select("row", text).mapInArrow(run, "row long, anchor long, print long, place long")


def cut_out(spots: DataFrame, length: int) -> DataFrame:
    """anchor, print, times and stretch (its words) for every element of spots, a list of places in text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found = part.column("spots").flatten()
            texts = []
            for text, places in zip(part.column("text").to_pylist(), part.column("spots").to_pylist(), strict=True):
                every = text.encode().split()
                for spot in places:
                    first, more = divmod(spot["place"], length)
                    texts.append(b" ".join(every[first:first + length + more]))
            yield pa.RecordBatch.from_arrays([*(found.field(c) for c in ("anchor", "print", "times")), pa.array(texts, pa.binary())], ["anchor", "print", "times", "stretch"])

    return spots.select("text", "spots").mapInArrow(run, "anchor long, print long, times long, stretch binary")


def repeated_spans(length: int):
    """For stretches sorted by anchor: the spans of words in them that occur at least twice in at least length words."""
    def judged(shard: list[tuple[int, int, int, list[bytes]]]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        for _, _, times, stretch in shard:
            automaton.add(stretch, times)
        longest = automaton.repeated()
        found = [(a, p, x, y) for a, p, _, stretch in shard for x, y in covered(automaton.matches(stretch, longest), length)]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                                          ["anchor", "print", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("anchor", "print", "times", "stretch")), strict=True))
        shard, size = [], 0
        for _, same in groupby(rows, lambda r: r[0]):
            some = [(a, p, n, t.split()) for a, p, n, t in same]
            shard, size = shard + some, size + sum(len(t) for *_, t in some)
            if size >= SHARD_WORDS:
                yield judged(shard)
                shard, size = [], 0
        if shard:
            yield judged(shard)

    return run


def stored_by_row(docs: DataFrame) -> DataFrame:
    """docs in the shared folder, dealt out by row: joins on it then leave the texts where they are."""
    spark, name = docs.sparkSession, f"texts_{uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.repartition(parts, "row").write.bucketBy(parts, "row")
    dealt.option("compression", "zstd").option("path", f"{checkpoint_dir(spark)}/{name}").saveAsTable(name)
    return spark.table(name)


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """All rows of docs with n_words, n_removed and kept_text: the words that no repeated window covers, with one blank between.

    A window is length words in a row of one text, at least ANCHOR; it is
    repeated if the same words also start anywhere else, in the same text
    included.  Equal rows are different places.  All windows are judged on the
    texts as given.  A null text has no words.  Columns of docs with the names
    of the new ones give way.
    """
    if length < ANCHOR:
        raise ValueError(f"a window needs at least {ANCHOR} words")
    new = ("n_words", "n_removed", "kept_text")
    table = stored_by_row(docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.struct(*(F.col(c) for c in docs.columns if c not in (*new, text))).alias("others")))
    spots = written(stretches(table, "text", length, common_anchors(table, "text", table.count())))

    # written, so that the join below shuffles both sides afresh and Spark can split an anchor that very many documents have
    often = written(spots.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1").select("anchor"))
    shared = written(spots.join(often, "anchor"))
    distinct = shared.groupBy("anchor", "print").agg(F.count("*").alias("times"), F.first("row").alias("row"), F.first("place").alias("place"))
    asked = distinct.groupBy("row").agg(F.collect_list(F.struct("anchor", "print", "times", "place")).alias("spots"))
    reference = cut_out(table.join(asked, "row"), length).repartition("anchor").sortWithinPartitions("anchor")
    found = reference.mapInArrow(repeated_spans(length), "anchor long, print long, from int, to int")

    word = F.floor(F.col("place") / length)
    spans = shared.join(found, ["anchor", "print"]).groupBy("row").agg(F.collect_list(F.struct((word + F.col("from")).alias("from"), (word + F.col("to")).alias("to"))).alias("spans"))

    def compute():
        def kept(text: str | None, gone: list[dict] | None) -> tuple[int, int, str]:
            every = (text or "").encode().split()
            if not gone:
                return len(every), 0, b" ".join(every).decode()
            stays = np.ones(len(every), bool)
            for span in gone:
                stays[span["from"]:span["to"]] = False
            left = [every[k] for k in np.flatnonzero(stays).tolist()]
            return len(every), len(every) - len(left), b" ".join(left).decode()

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            rows = [kept(t, g) for t, g in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True)]
            return [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()), strict=True)]
        return run

    judged = add_columns(table.join(spans, "row", "left"), compute, "n_words long, n_removed long, kept_text string", keep=["others", "text", "spans"])
    return judged.select(*(F.col("text").alias(text) if c == text else f"others.`{c}`" for c in docs.columns if c not in new), *new)
