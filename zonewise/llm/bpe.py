"""Byte-pair encoding and decoding as streaming transducers.

Encoding turns text into token ids by the merge list of a tokenizer file.  How
far text that is still to come can change the tokens before it is computed from
the merge list (`lookahead`).  A long word is therefore encoded in windows: a
token leaves as soon as it lies further back than that from the window's end,
so memory does not grow with the word.  Decoding feeds the bytes of one token
after another to an incremental UTF-8 decoder, which emits each character when
its last byte arrives.

Supported files: BPE models with or without an end-of-word mark, split by a
regular expression, over byte-level symbols.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from zonewise.llm.bytetext import flat_text
from zonewise.llm.columns import add_columns

#: Words whose ids one worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 1_000_000
#: Places of the left token in a pair, and of the rank in a merge, above the id.
_LEFT = 32
_ID = (1 << _LEFT) - 1
_NONE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def lookahead(merges: Sequence[tuple[str, str]], size=len) -> int:
    """The most symbols before a point whose tokens depend on what follows that point.

    Two texts with a common start have the same tokens up to a frontier, which
    is at first the point where they part.  Only a merge whose right half
    begins at the frontier can move it, by the size of its left half, and each
    later move needs a merge further down the list.  One pass down the list
    thus gives the furthest that a frontier can come for every token that may
    stand right of it.
    """
    reach: dict[str, int] = {}
    most = 0
    for left, right in merges:
        moved = reach.get(right, 0) + size(left)
        reach[left + right] = max(reach.get(left + right, 0), reach.get(left, 0), moved)
        reach[left] = max(reach.get(left, 0), moved)
        most = max(most, moved)
    return most


class Encoder(dict):
    """Maps a run of text without ASCII white space, as UTF-8, to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = spec["normalizer"].get("normalizers", [spec["normalizer"]]) if spec["normalizer"] else []
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or {s["type"] for s in steps} - {"NFC", "Replace", "Lowercase"} or split["type"] != "Split":
            raise ValueError(f"{path}: not a kind of tokenizer file that can be encoded here")
        self.compose = any(s["type"] == "NFC" for s in steps)
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.mark = os.path.commonprefix([*self.special])  # a text without it holds no special token
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner, self.final = [ids[s] for s in symbols], [ids[s + end] for s in symbols]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {ids[a] << _LEFT | ids[b]: rank << _LEFT | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.lookahead = lookahead(merges, lambda s: len(s.removesuffix(end)) if end else len(s))
        self.width = {ids[s]: 1 for s in symbols} | {ids[s + end]: 1 for s in symbols}
        for a, b in merges:
            self.width[ids[a + b]] = self.width[ids[a]] + self.width[ids[b]]

    def merged(self, tokens: list[int]) -> list[int]:
        """Apply the merge list: always the first merge in the list that fits, from left to right."""
        find = self.merges.get
        ways = [find(a << _LEFT | b, _NONE) for a, b in zip(tokens, tokens[1:])]
        while ways and (best := min(ways)) < _NONE:
            i = ways.index(best)
            token = tokens[i] = best & _ID
            del tokens[i + 1], ways[i]
            if i:
                ways[i - 1] = find(tokens[i - 1] << _LEFT | token, _NONE)
            if i < len(ways):
                ways[i] = find(token << _LEFT | tokens[i + 1], _NONE)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word of any length, each as soon as nothing that follows can change it."""
        window, most = [], 4 * self.lookahead
        for s in symbols:
            window.append(s)
            if len(window) > most:
                end = 0
                for token in self.merged(window[:]):
                    if end + self.width[token] > most - self.lookahead:
                        break
                    end += self.width[token]
                    yield token
                window = window[end:]
        yield from self.merged(window)

    def word(self, piece: str) -> list[int]:
        raw = piece.encode()
        symbols = [self.inner[b] for b in raw]
        symbols[-1] = self.final[raw[-1]]
        return self.merged(symbols) if len(symbols) <= 64 else list(self.stream(symbols))

    def ids(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens in it stand for those tokens."""
        if text.isascii() and text.isalpha():
            return self.word(text.lower() if self.lower else text)
        out: list[int] = []
        for part in self.cut.split(text) if self.cut and self.mark in text else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if self.compose:
                part = unicodedata.normalize("NFC", part)
            if self.lower:  # by character: no rule looks at the neighbours
                part = part.lower() if "Σ" not in part else "".join(c.lower() for c in part)
            for m in self.pieces.finditer(part):
                out.extend(self.word(m[0]))
        return out

    def __missing__(self, run: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        out = self.pack(*self.ids(run.decode()))
        if len(run) <= 64:
            self[run] = out
        return out

    @staticmethod
    def pack(*ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, which no merge joins across white space."""
        return b"".join(map(self.__getitem__, text.split()))


class Decoder:
    """Maps ids to text, token by token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t["id"] for t in spec["added_tokens"]}
        if spec["decoder"] is None:  # tokens as they are, apart
            self.between = b" "
            self.raw = {i: t.encode() for t, i in tokens.items()}
        elif spec["decoder"]["type"] == "ByteLevel":
            self.between = b""
            byte = {s: b for b, s in enumerate(byte_symbols())}
            self.raw = {i: t.encode() if i in self.special else bytes(byte[c] for c in t) for t, i in tokens.items()}
        else:
            raise ValueError(f"{path}: not a kind of tokenizer file that can be decoded here")

    def stream(self, ids: Iterable[Sequence[int]]) -> Iterator[str]:
        """The text of one run of ids after another; a character split between two comes with the second."""
        state, between = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for some in ids:
            if len(some):
                yield state.decode(between + self.between.join(map(self.raw.__getitem__, some)))
                between = self.between
        yield state.decode(b"", final=True)

    def decode(self, ids: Sequence[int], step: int = 4096) -> str:
        return "".join(self.stream(ids[i:i + step] for i in range(0, len(ids), step)))


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, with the words that it remembers."""
    return Encoder(path)


@lru_cache(2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def tokenizer_path(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The given file, or else the one of that name in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str | None = None, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add tokens: the ids of the whole text, without tokens around it.  A null or empty text has none.

    The tokenizer file must exist under the same path on every executor.
    """
    def compute():
        known = encoder(tokenizer_path(path))

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = flat_text(part.column(text))
            raw = data.tobytes()
            ids = [known.encode(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))]
        return run

    return add_columns(docs, compute, "tokens array<int>", text=text, keep=keep)


def decode_tokens(docs: DataFrame, path: str | None = None, tokens: str = "tokens", keep: Sequence[str] | None = None) -> DataFrame:
    """Add decoded: the text of the ids in tokens, special ones included.  A null or empty list gives an empty text."""
    def compute():
        known = decoder(tokenizer_path(path))

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            column = part.column(tokens)
            ids, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()])
            return [pa.array([known.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())]
        return run

    return add_columns(docs, compute, "decoded string", text=tokens, keep=keep)
