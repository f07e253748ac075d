"""Packing documents into training sequences of a fixed length.

Documents become runs of token ids that end with a closing token.  Only runs
longer than a sequence are cut.  Bounded-space best fit then places the pieces
one after another: each goes to the open sequence with the least free space
that takes it, found in a bitset with one bit for each amount of free space.
Only a fixed number of sequences is open at a time; when one more is needed,
the fullest closes.
"""

from __future__ import annotations

import zlib
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from zonewise.llm.bpe import byte_symbols, tokenizer_path
from zonewise.llm.bytetext import flat_text
from zonewise.llm.columns import add_columns

#: Runs of text whose ids one worker remembers.  When half of them are new, those not used since are forgotten.
REMEMBERED_WORDS = 800_000
#: Sequences open at a time in each task.
OPEN_SEQUENCES = 256


#: Symbols that often close a word.  Tokenizers that split at white space also part them from letters and digits.
CLOSERS = b".,!&*$%#|;:?"
_SYMBOLS = byte_symbols()
_ALNUM = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz")


class WordIds(dict):
    """Ids of runs of text without ASCII white space, as the tokenizer gives them, little-endian unsigned 32-bit.

    The tokenizer must compose characters, ignore case, split at white space
    and drop it, and part letters from digits and symbols before a byte-level
    model.  Runs not seen before are looked up by their lower-case word and its
    closing symbols.  A new word of letters alone goes straight to the model,
    which is much faster than the steps before it; anything else takes them all.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.before: dict[bytes, bytes] = {}

    def fresh(self, run: bytes) -> bytes:
        """The ids of a run that is no longer cut, in lower case unless it may hold a special token."""
        word = run.decode()
        if word.isalpha() and word.isascii():
            ids = [t.id for t in self.tokenize(word)]
        elif (low := word.lower()).isalpha() and "Σ" not in word and is_normalized("NFC", word):
            ids = [t.id for t in self.tokenize("".join(map(_SYMBOLS.__getitem__, low.encode())))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __missing__(self, run: bytes) -> bytes:
        found = self.before.get(run)
        if found is None:
            low = run if b"<" in run else run.lower()  # special tokens have a case
            word = low.rstrip(CLOSERS)
            if word and len(word) < len(low) and word[-1] in _ALNUM and b"<" not in run:
                found = self[word] + self[low[len(word):]]
            else:
                found = self.fresh(low) if low == run else self[low]
        if len(self) >= REMEMBERED_WORDS // 2:
            self.before = dict(self)
            self.clear()
        self[run] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    """One memory of words for all tasks of a worker."""
    return WordIds(path)


PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>"


def cut_documents(docs: DataFrame, path: str | None = None, text: str = "text", most: int = 4096, closing: int = 1,
                  keep: Sequence[str] | None = None, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: its number, start, length and a checksum of its ids, and the ids.

    A document is the ids of its whole text and then the closing id; a null or
    empty text is the closing id alone.  Each piece but the last has most ids.
    """
    def compute():
        known, end = word_ids(tokenizer_path(path)), np.array([closing], "<u4").tobytes()

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = flat_text(part.column(text))
            raw, step = data.tobytes(), 4 * most
            texts = [known.encode(raw[a:b]) + end for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            pieces = [(n, t[at:at + step]) for t in texts for n, at in enumerate(range(0, len(t), step))]
            number = np.array([n for n, _ in pieces], np.int32)
            length = np.array([len(p) // 4 for _, p in pieces], np.int64)
            columns = {"piece": pa.array(number), "start": pa.array(number.astype(np.int64) * most), "length": pa.array(length),
                       "ids_crc32": pa.array([zlib.crc32(p) for _, p in pieces], pa.int64())}
            if with_ids:
                ids = pa.array(np.frombuffer(b"".join(texts), "<i4"))
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), ids)
            ends = np.cumsum([0, *(-(-len(t) // step) for t in texts)])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([*columns.values()], [*columns]))]
        return run

    kind = PIECES if with_ids else PIECES.replace(",ids:array<int>", "")
    cut = add_columns(docs, compute, f"pieces {kind}", text=text, keep=keep)
    fresh = ("piece", "start", "length", "ids_crc32", "ids")
    return cut.select(*(c for c in cut.columns if c not in (*fresh, "pieces")), F.inline("pieces"))


class OpenSequences:
    """The sequences that can still take pieces, by free space."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open, self.open, self.made = size, most_open, 0, 0
        self.free = 0  # bit s is set if an open sequence has s places left
        self.by_space: list[deque[int]] = [deque() for _ in range(size + 1)]

    def _take(self, space: int) -> int:
        found = self.by_space[space].popleft()
        if not self.by_space[space]:
            self.free ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and its place there."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open >= self.most_open:  # the fullest closes
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.size - space


def pack_pieces(pieces: DataFrame, size: int = 4096, most_open: int = OPEN_SEQUENCES, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to every piece.  Each task fills sequences of its own.

    Columns of these names give way.  A piece of null, no or negative length,
    or longer than a sequence, stands alone at offset 0.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    source = pieces.select(*kept, F.spark_partition_id().cast("long").alias("sequence_id"))
    schema = StructType([*source.schema.fields, StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(size, most_open)
        for batch in batches:
            first = (batch.column(len(kept))[0].as_py() if batch.num_rows else 0) << 36
            placed = [sequences.place(n if n and 0 < n <= size else size) for n in batch.column(length).to_pylist()]
            ids, offsets = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids + first), pa.array(offsets)], schema.names)

    return source.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, path: str | None = None, text: str = "text", size: int = 4096,
                   keep: Sequence[str] | None = None, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and pack those into sequences of at most size ids."""
    return pack_pieces(cut_documents(docs, path, text, size, keep=keep, with_ids=with_ids), size)
