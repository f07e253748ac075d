"""Alignment of the tokens that two tokenizers make of the same texts.

Both token streams of a slice of documents are flat Arrow arrays.  A token's
bytes are taken from its vocabulary, so their running length gives the place
where every token ends, and a hash join on those places finds the ends that
both streams share.  Shared ends cut a document into groups: the shortest
stretches that both tokenizers cover with whole tokens.  The last tokens of a
group are linked, as they end together.

How often two ids are linked is counted within each task and summed by Spark.
Of two tokens that end together one is a suffix of the other.  A vocabulary of
v bytes can thus have v different links at most with any other, and the table
of counts is small enough to send to every task, whatever the size of the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.bpe import byte_symbols, tokenizer_path
from zonewise.llm.bytetext import flat_text, slices
from zonewise.llm.columns import add_columns

#: How byte-level vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beside a blank, or a blank at an end of the text.
BLANKS_TOGETHER = r" [\x09-\x0D\x{85}\pZ]|[\x09-\x0D\x{85}\pZ] |^ | $"
#: Text aligned at once: its tokens take about 100 times as much memory.
SLICE_BYTES = 1 << 19
#: Different links that a task counts before it passes them on.
COUNTED_LINKS = 1_000_000


class ByteTokens:
    """A byte-level tokenizer file whose ids follow its merge list.  Special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        byte = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"][m.replace(" ", "")] for m in merges]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or made != sorted(made):
            raise ValueError(f"{path}: not a kind of tokenizer file that can be aligned")
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        names = {i: b for b, i in ranks.items()}
        self.bytes = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.large_binary())

    def encode(self, texts: list[str]) -> list[Sequence[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentence-piece model that puts a blank before each text and falls back to bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(self.model.is_byte(i), self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for _, p in pieces):
            raise ValueError(f"{path}: pieces of several words can't be aligned")
        self.bytes = pa.array([bytes([int(p[3:5], 16)]) if single else p.replace("▁", " ").encode() for single, p in pieces], pa.large_binary())

    def encode(self, texts: list[str]) -> list[Sequence[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(2)
def tokenizers(a: str, b: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(a), PieceTokens(b)


def id_lists(ids: Sequence[Sequence[int]]) -> pa.LargeListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])))


def ids_by_word(texts: pa.LargeStringArray, encode: Callable[[list[str]], list[Sequence[int]]]) -> pa.LargeListArray:
    """The ids of each text for a tokenizer that never joins anything across a single blank.

    Every different word of a slice is encoded once.  A text whose blanks touch
    other white space, or its ends, counts as one word.
    """
    whole = pc.match_substring_regex(texts, BLANKS_TOGETHER)
    split = pc.split_pattern(texts.filter(pc.invert(whole)), " ").cast(pa.large_list(pa.large_string()))
    rest = texts.filter(whole)
    rest = pa.LargeListArray.from_arrays(pa.array(np.arange(len(rest) + 1)), rest)
    words = pa.concat_arrays([split, rest]).take(pa.array(np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))))
    codes = words.flatten().dictionary_encode()
    ids = id_lists(encode(codes.dictionary.to_pylist())).take(codes.indices)
    return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(ids.value_lengths().to_numpy()))[words.offsets.to_numpy()]), ids.flatten())


def token_ends(ids: pa.LargeListArray, names: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of all tokens, and where each token ends in them."""
    raw = names.take(ids.flatten())
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset:raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8), offsets[1:] - offsets[0]


def restored(ids: pa.LargeListArray, names: pa.LargeBinaryArray, texts: list[str]) -> np.ndarray:
    """Whether the joined tokens of each document are a blank and then its text, byte for byte."""
    data, ends = token_ends(ids, names)
    plain, offsets = flat_text(pa.array([" " + t for t in texts], pa.large_string()))
    if len(data) == len(plain) and (data == plain).all():
        same = np.append(0, ends)[ids.offsets.to_numpy()] == offsets
        if same.all():
            return np.ones(len(texts), bool)
    ends = np.append(0, ends)[ids.offsets.to_numpy()]
    return np.array([data[a:b].tobytes() == plain[c:d].tobytes() for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])], bool)


def group_names(ids: pa.Array, last: np.ndarray) -> pa.Array:
    """The ids of each group in decimal, with commas between; last: the place of each group's last token."""
    numbers = ids.cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), numbers), ",")


def aligned(texts: pa.Array, a: ByteTokens, b: PieceTokens) -> list[pa.Array]:
    """For each text: its numbers of tokens of both kinds, the linked ids of both in order, and its groups as text."""
    known = texts.fill_null("").to_pylist()
    some = [k for k, t in enumerate(known) if t]
    full = [known[k] for k in some]
    of_a, of_b = id_lists(a.encode(full)), ids_by_word(pa.array(full, pa.large_string()), b.encode)
    good = restored(of_a, a.bytes, full) & restored(of_b, b.bytes, full)
    if not good.all():
        of_a, of_b = of_a.filter(pa.array(good)), of_b.filter(pa.array(good))
    row = np.array(some, np.int64)[good]

    # both kinds have the same bytes now, so a place in them stands for a document and an end in it;
    # a slice is a few megabytes, or one text, which Spark holds to less than 2 GB
    sides = []
    for side, ids, names in (("a", of_a, a.bytes), ("b", of_b, b.bytes)):
        ends = token_ends(ids, names)[1]
        sides.append(pa.table({"end": ends.astype(np.int32), side: np.arange(len(ends), dtype=np.int32)}))
    shared = sides[0].join(sides[1], "end", join_type="inner", use_threads=False)
    last_a, last_b = np.sort(shared["a"].to_numpy()), np.sort(shared["b"].to_numpy())  # both grow with the end
    flat_a, flat_b = of_a.flatten(), of_b.flatten()
    names = pc.binary_join_element_wise(group_names(flat_a, last_a), group_names(flat_b, last_b), "|")

    parent = pc.list_parent_indices(of_a).to_numpy()[last_a]
    counts = np.zeros((3, len(known)), np.int64)
    counts[0, row], counts[1, row] = of_a.value_lengths().to_numpy(), of_b.value_lengths().to_numpy()
    counts[2, row] = np.bincount(parent, minlength=len(row))
    ends = pa.array(np.append(0, np.cumsum(counts[2])), pa.int32())
    linked = (pa.ListArray.from_arrays(ends, ids.take(pa.array(last))) for ids, last in ((flat_a, last_a), (flat_b, last_b)))
    return [pa.array(counts[0]), pa.array(counts[1]), *linked, pc.binary_join(pa.ListArray.from_arrays(ends, names), ";")]


def align_tokens(docs: DataFrame, path_a: str | None = None, path_b: str | None = None, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add n_a, n_b (tokens), linked_a, linked_b (ids that end together, in order) and groups (like ``a1,a2|b1;a3|b2,b3``).

    Both tokenizers see a blank and then the text.  A text that is null or
    empty, or that the tokens of either kind do not give back byte for byte,
    has no tokens: its counts are 0 and its lists and groups are empty.
    Columns of docs with these names give way.
    """
    def compute():
        both = tokenizers(tokenizer_path(path_a, "byte_bpe_50k.json"), tokenizer_path(path_b, "piece_bpe_32k.model"))

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            found = [aligned(p.column(text), *both) for p in slices(part, text, SLICE_BYTES)]
            return [pa.concat_arrays(c) for c in zip(*found, strict=True)]
        return run

    return add_columns(docs, compute, "n_a long, n_b long, linked_a array<int>, linked_b array<int>, groups string", text=text, keep=keep)


def link_counts(aligned_docs: DataFrame) -> DataFrame:
    """a, b and count: how often the two ids are linked in all documents."""
    def merged(parts: list[pa.Table], how: str) -> pa.Table:
        found = pa.concat_tables(parts).group_by(["a", "b"], use_threads=False).aggregate([("count", how)])
        return found.rename_columns({f"count_{how}": "count"}).select(["a", "b", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far: list[pa.Table] = []
        for batch in batches:
            a, b = (batch.column(c).flatten() for c in ("linked_a", "linked_b"))
            once = pa.table({"a": a, "b": b, "count": pa.array(np.ones(len(a), np.int64))})
            so_far = [merged([*so_far, merged([once], "sum")], "sum")]
            if so_far[0].num_rows > COUNTED_LINKS:
                yield from so_far.pop().combine_chunks().to_batches()
        for table in so_far:
            yield from table.combine_chunks().to_batches()

    return aligned_docs.select("linked_a", "linked_b").mapInArrow(run, "a int, b int, count long").groupBy("a", "b").agg(F.sum("count").alias("count"))


def score_links(aligned_docs: DataFrame, counts: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add n_best (links that are the most frequent of their b id, ties included) and count_sum (over the links).

    counts has at most as many rows as one vocabulary has bytes, so it goes to every task.
    """
    table = counts.toArrow()
    a, b, count = (table[c].to_numpy() for c in ("a", "b", "count"))
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, count)
    code = b.astype(np.int64) << 32 | a
    order = np.argsort(code)
    code, count, best = code[order], count[order], (count == most[b])[order]

    def compute():
        def run(part: pa.RecordBatch) -> list[pa.Array]:
            a, b = (part.column(c) for c in ("linked_a", "linked_b"))
            ends = np.append(0, np.cumsum(a.value_lengths().to_numpy()))
            at = np.searchsorted(code, b.flatten().to_numpy().astype(np.int64) << 32 | a.flatten().to_numpy())
            return [pa.array(np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[ends])) for x in (best, count)]
        return run

    columns = aligned_docs.columns if keep is None else keep
    return add_columns(aligned_docs, compute, "n_best long, count_sum long", text="linked_a", keep=[*dict.fromkeys([*columns, "linked_a", "linked_b"])]).select(
        *(c for c in columns if c not in ("n_best", "count_sum")), "n_best", "count_sum")
