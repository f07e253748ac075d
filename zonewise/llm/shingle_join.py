"""A grouped prefix join of documents on the Jaccard similarity of their word shingles.

Documents with the same set of shingles are one from the start.  The shingles
of the others are ordered by rarity.  Two sets that are similar enough share a
shingle among the first few of each, the prefix; and since a shingle that only
one document has cannot be shared, most documents have no partner at all and
leave early.  Documents with the same prefix and size form a group.  Groups
that share a prefix shingle, directly or through others, are gathered in
neighbourhoods.  Pairs of groups whose sizes rule out a link are dropped there,
and the members of the others are verified block by block.

What travels is small: six bytes for each shingle while rarity is counted, then
only the shingles that several documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.bytetext import flat_text, mix, shingle_hashes, slices, word_hashes, words
from zonewise.llm.components import connected_components
from zonewise.session import saved, written

WIDTH, PERCENT = 5, 80
#: Shingles counted by one task; documents, and shingles in all, in one half of a block; holders of shingles looked up at once.
TASK_SHINGLES, BLOCK, BLOCK_SHINGLES, LOOKED_UP = 1_000_000, 512, 1_000_000, 4_000_000
#: Shingles in so large a share of a sample of so many documents count as common: they rank last and are not counted.
COMMON_SHARE, COMMON_SAMPLE = 0.01, 5_000
_TOKEN_BITS = 48


def shingle_sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as 48-bit hashes, in order, and the offsets of the texts' sets.

    A text with fewer words than a shingle has its whole sequence as one; a
    text without words has none.
    """
    data, offsets = flat_text(column)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    length = np.diff(first)
    text = np.repeat(np.arange(len(length)), length)
    tokens, owner = [], []
    for n in range(1, width + 1):  # each text's own width: its number of words if it has few
        last = first[1:] - n
        at = np.arange(len(hashes) - n + 1) if n == width else first[:-1][length == n]
        at = at[at <= last[text[at]]] if len(at) else at.astype(np.int64)
        run = shingle_hashes(hashes, n)
        tokens.append(mix(run[at] + np.uint64(n)))
        owner.append(text[at])
    tokens, owner = np.concatenate(tokens), np.concatenate(owner).astype(np.uint64)
    keys = np.unique((owner << np.uint64(_TOKEN_BITS)) | (tokens >> np.uint64(64 - _TOKEN_BITS)))
    return keys & np.uint64((1 << _TOKEN_BITS) - 1), np.searchsorted(keys >> np.uint64(_TOKEN_BITS), np.arange(len(length) + 1, dtype=np.uint64))


def set_prints(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(1)), dtype=np.uint64)])[ends]
    return mix(np.diff(total) ^ np.diff(ends).astype(np.uint64)).view(np.int64)


def _short(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slices with few enough rows for 16-bit numbers."""
    for batch in batches:
        for part in slices(batch, text):
            for at in range(0, part.num_rows, 1 << 15):
                yield part.slice(at, 1 << 15)


def _runs(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Stretches whose row numbers follow one another; a task may read several files."""
    cuts = np.flatnonzero(np.diff(part.column("row").to_numpy()) != 1) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), part.num_rows], strict=True):
        yield part.slice(a, b - a)


def set_sizes(docs: DataFrame, text: str) -> DataFrame:
    """row, n (distinct shingles) and print of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _short(batches, text):
            tokens, ends = shingle_sets(part.column(text))
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), pa.array(np.diff(ends)), pa.array(set_prints(tokens, ends))], ["row", "id", "n", "print"])

    return docs.select("row", "id", text).mapInArrow(run, f"row long, id {docs.schema['id'].dataType.simpleString()}, n long, print long")


def common_shingles(docs: DataFrame, text: str, total: int) -> np.ndarray:
    """Shingles that at least COMMON_SHARE of a sample of documents have.  Their number is bounded by that share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _short(batches, text):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(part.column(text))[0].view(np.int64))], ["token"])

    drawn = docs.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(min(1.0, COMMON_SAMPLE / max(total, 1)) * (1 << 20)))
    found = drawn.select(text).mapInArrow(run, "token long").groupBy("token").count()
    return np.array(sorted(r.token for r in found.where(F.col("count") >= max(COMMON_SHARE * min(total, COMMON_SAMPLE), 20)).collect()), np.uint64)


def shared_shingles(docs: DataFrame, text: str, common: np.ndarray, tasks: int) -> DataFrame:
    """row and token for every shingle that another document has too; rarer tokens are smaller numbers.

    Of equal sets in an unbroken run of rows only the first takes part, so the
    smallest row of all with a set always does.  Common shingles are dealt out
    by row, so that none of them fills a task.
    """
    buckets = 4 * tasks

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, after = set(), None
        for part in chain.from_iterable(map(_runs, _short(batches, text))):
            if part.column("row")[0].as_py() != after:  # the next of several files, which may come in any order
                seen.clear()
            after = part.column("row")[-1].as_py() + 1
            tokens, ends = shingle_sets(part.column(text))
            fresh = np.array([p not in seen and not seen.add(p) for p in set_prints(tokens, ends).tolist()], bool)
            owner = np.repeat(np.arange(part.num_rows), np.diff(ends))
            tokens, owner = tokens[fresh[owner]], owner[fresh[owner]]
            bucket = np.where(np.isin(tokens, common), owner, tokens % np.uint64(1 << 31)) % buckets
            order = np.argsort(bucket, kind="stable")
            bucket, tokens, owner = bucket[order], tokens[order], owner[order].astype("<u2")
            at = np.flatnonzero(np.diff(bucket, prepend=-1))
            spans = list(zip(at.tolist(), [*at[1:].tolist(), len(bucket)]))
            coded = tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            first = part.column("row")[0].as_py()
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[at].astype(np.int32)), pa.array([first] * len(at), pa.int64()), pa.array([coded[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([owner[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "first", "tokens", "owners"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for first, t, o in zip(*(batch.column(c).to_pylist() for c in ("first", "tokens", "owners")), strict=True):
                wide = np.zeros((len(o) // 2, 8), np.uint8)
                wide[:, :6] = np.frombuffer(t, np.uint8).reshape(-1, 6)
                tokens.append(wide.view("<u8").ravel())
                rows.append(first + np.frombuffer(o, "<u2").astype(np.int64))
        tokens, rows = np.concatenate(tokens), np.concatenate(rows)
        order = np.argsort(tokens)
        tokens, rows = tokens[order], rows[order]
        new = np.flatnonzero(np.diff(tokens, prepend=np.uint64(1 << 63)))
        times = np.repeat(np.diff(np.append(new, len(tokens))), np.diff(np.append(new, len(tokens))))
        times = np.where(np.isin(tokens, common), 1 << 14, np.minimum(times, (1 << 14) - 1))
        keep = np.flatnonzero(times > 1)
        for at in range(0, len(keep), 100_000):
            k = keep[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(rows[k]), pa.array((times[k] << _TOKEN_BITS) | tokens[k].astype(np.int64))], ["row", "token"])

    dealt = docs.select("row", text).mapInArrow(deal, "bucket int, first long, tokens binary, owners binary")
    return dealt.repartition(tasks, "bucket").mapInArrow(count, "row long, token long")


def block_links(percent: int):
    """Within one block of sets, each member's smallest partner by verified links, direct or through others."""
    def run(table: pa.Table) -> pa.Table:
        rows, n = table["row"].to_numpy(), table["n"].to_numpy()
        lists = table["tokens"].combine_chunks()
        lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks)
        owner, tokens = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        order = np.argsort(tokens, kind="stable")
        sorted_tokens, holders = tokens[order], owner[order]
        low, high = np.searchsorted(sorted_tokens, tokens, "left"), np.searchsorted(sorted_tokens, tokens, "right")
        ends = np.searchsorted(owner, np.arange(len(rows) + 1))
        root = np.arange(len(rows))
        for i in range(len(rows)):
            both, start, end = np.zeros(len(rows), np.int64), low[ends[i]:ends[i + 1]], high[ends[i]:ends[i + 1]]
            step = max(1, LOOKED_UP // len(rows))
            for at in range(0, len(start), step):
                spans = [holders[a:b] for a, b in zip(start[at:at + step].tolist(), end[at:at + step].tolist())]
                both += np.bincount(np.concatenate(spans), minlength=len(rows))
            both[i] = n[i]  # shingles that only this set has are not in its list
            near = root[np.flatnonzero(100 * both >= percent * (n[i] + n - both))]
            root[np.isin(root, near)] = near.min()
        best = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(best, root, rows)
        linked = best[root] != rows
        return pa.table({"a": rows[linked], "b": best[root][linked]})

    return run


def sized_blocks(placed: DataFrame, percent: int) -> DataFrame:
    """block, row, n and tokens: the members of each neighbourhood in blocks that together hold every pair of groups that can link.

    Sizes fall into classes that each span what percent allows, so groups whose
    classes are neither equal nor next to each other are never paired.
    """
    span = max(log(100 / percent), 1e-9) * (1 + 1e-9)
    members = placed.withColumn("class", F.floor(F.log("n") / span))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.size("tokens")) / BLOCK_SHINGLES)).cast("int")
    classes = saved(members.groupBy("near", "class").agg(F.count("*").alias("members"), parts.alias("parts")))
    near = classes.select("near", F.col("class").alias("other"), F.col("members").alias("others"), F.col("parts").alias("cuts"), F.explode(F.array(*(F.col("class") + k for k in (-1, 0, 1)))).alias("class"))
    pairs = classes.join(near, ["near", "class"]).where("class != other or members > 1")
    pairs = saved(pairs.groupBy("near", "class", "parts").agg(F.collect_list(F.struct("other", "cuts")).alias("others")))  # at most three

    dealt = members.join(pairs, ["near", "class"]).select("near", "row", "n", "tokens", "class", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int").alias("part"), F.inline("others"))
    dealt = dealt.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    here, there = F.struct("class", "part"), F.struct(F.col("other").alias("class"), F.col("cut").alias("part"))
    return dealt.select(F.xxhash64("near", F.least(here, there), F.greatest(here, there)).alias("block"), "row", "n", "tokens")


def similar_rows(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """id, n, component_id and kept for every row of a table with row (a number of its own), id and text.

    Several jobs read the table, so the numbers must be stored in it, not made anew by each.
    """
    sets = saved(set_sizes(rows, "text"))
    total = sets.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tasks = max(8, -(-total.n // TASK_SHINGLES))
    shared = shared_shingles(rows, "text", common_shingles(rows, "text", total.docs), tasks)
    same = sets.where("n > 0").groupBy("print", "n").agg(F.min("row").alias("row"), F.min("id").alias("least"))

    # rarest first; what a set shares with nobody stands before all of these
    needed = F.ceil(F.col("n") * percent / 100)
    members = shared.groupBy("row").agg(F.sort_array(F.collect_list("token")).alias("tokens")).join(same.select("row", "n"), "row").where(F.size("tokens") >= needed)
    members = saved(members.withColumn("prefix", F.slice("tokens", 1, (F.size("tokens") - needed + 1).cast("int"))))

    groups = members.groupBy("prefix", "n").agg(F.min("row").alias("grouped"))
    posted = groups.select("grouped", "n", F.explode("prefix").alias("token"))
    first = posted.groupBy("token").agg(F.min("grouped").alias("first"))
    near = connected_components(posted.join(first, "token").select(F.col("grouped").alias("a"), F.col("first").alias("b")))
    placed = members.join(groups, ["prefix", "n"]).join(near, F.col("grouped") == F.col("node"), "left").select("row", "n", "tokens", F.coalesce("component", "grouped").alias("near"))
    links = sized_blocks(placed, percent).groupBy("block").applyInArrow(block_links(percent), "a long, b long")

    found = connected_components(links)
    joined = same.join(found, F.col("row") == F.col("node"), "left").select("print", "n", "least", F.coalesce("component", "row").alias("component"))
    ids = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    known = joined.join(ids, "component").select("print", "n", "component", "component_id")
    return sets.join(known, ["print", "n"], "left").select(
        "row", "id", "n", F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.col("component") == F.col("row"), F.lit(True)).alias("kept"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """key, n_shingles and component_id: the smallest key of all documents that links reach, the document's own included.

    Two documents link when their sets of five-word shingles, A-Z in lower
    case, have a Jaccard similarity of at least percent.  A null text, or one
    without words, has an empty set and links with nothing.  Rows with the same
    key stay apart unless their texts link.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text")))
    return similar_rows(rows, percent).select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id")


def one_of_each(docs: DataFrame, text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of docs without those whose text is similar to that of a row that stays, directly or through others."""
    own = max(docs.columns, key=len) + "_row"  # a name that docs doesn't have
    numbered = written(docs.withColumn(own, F.monotonically_increasing_id()))
    rows = numbered.select(F.col(own).alias("row"), F.col(own).alias("id"), F.col(text).alias("text"))
    gone = similar_rows(rows, percent).where(~F.col("kept")).select(F.col("row").alias(own))
    return numbered.join(gone, own, "left_anti").drop(own)
