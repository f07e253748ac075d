"""Secret scanning through a trigram index.

Every rule is a regular expression.  Its parse tree yields a Boolean query
over lower-cased trigrams that each of its matches must contain.  Each slice
of documents gets an inverted index of just the trigrams that the rules ask
for; the queries intersect and join its postings, and only the documents left
are matched by the expression itself.  A rule without mandatory trigrams scans
every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonewise.llm.bytetext import flat_text
from zonewise.llm.columns import add_columns

SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Strings that one part of an expression may stand for before its trigrams are taken.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of pattern whose group has at_least characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1
    flags: int = re.ASCII


#: Between the lines of a key: white space, also escaped, and what quotes or indents lines.
_GAP = r"""(?:[\s"',>|#*]|\\+[nrt])"""
#: A whole private key: up to its last line or, where that is missing, headers, long runs of base64 and a short one that ends its line.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----))*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_GAP}*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{_GAP}++[A-Za-z0-9+/]{{16,}}+=*+)++"
    rf"(?:{_GAP}++[A-Za-z0-9+/]++(?:=++|(?=[\x20\t\r]*+(?:[\n\\\"']|\Z))))?"
    r")?")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# A query is None (every document), a trigram, or ("and" | "or", queries).


def _both(queries: Sequence) -> object:
    queries = [q for q in dict.fromkeys(queries) if q is not None]
    return None if not queries else queries[0] if len(queries) == 1 else ("and", tuple(queries))


def _either(queries: Sequence) -> object:
    queries = list(dict.fromkeys(queries))
    return None if None in queries or not queries else queries[0] if len(queries) == 1 else ("or", tuple(queries))


def _of_strings(strings: set[str]) -> object:
    coded = [s.lower().encode() for s in sorted(strings)]
    return _either([_both([s[i:i + 3] for i in range(len(s) - 2)]) for s in coded])


def _read(tree) -> tuple[set[str] | None, object]:
    """All strings that the expression can match, or None and a query that they all meet."""
    strings, queries = {""}, []
    exact = True

    def stop() -> None:
        nonlocal strings, exact
        queries.append(_of_strings(strings))
        strings, exact = {""}, False

    for kind, value in tree:
        part, query = None, None
        if kind is op.LITERAL:
            part = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            part, query = _read(value[3])
        elif kind is op.BRANCH:
            ways = [_read(way) for way in value[1]]
            if all(w is not None for w, _ in ways):
                part = set().union(*(w for w, _ in ways))
            else:
                query = _either([q if w is None else _of_strings(w) for w, q in ways])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, inner = value
            one, query = _read(inner)
            if one is not None and most == 1:
                part = one | ({""} if least == 0 else set())
            elif one is not None and least:
                query = _of_strings(one)
            query = query if least else None
        elif kind is op.AT:
            continue
        if part is not None and len(part) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, part)}
        else:
            stop()
            queries.append(query if part is None else _of_strings(part))
    if exact:
        return strings, None
    stop()
    return None, _both(queries)


def trigram_query(pattern: str, flags: int = 0) -> object:
    """The Boolean query over lower-cased trigrams that every match of pattern meets; None if there is none."""
    strings, query = _read(_parser.parse(pattern, flags))
    return query if strings is None else _of_strings(strings)


def _trigrams(query: object) -> set[bytes]:
    if query is None:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


def trigram_numbers(wanted: Sequence[bytes]) -> np.ndarray:
    """By the value of its three bytes, the place of each wanted trigram, from 1; 0 for all others."""
    number = np.zeros(1 << 24, np.uint8 if len(wanted) < 255 else np.uint32)
    for i, t in enumerate(wanted):
        number[int.from_bytes(t, "big")] = i + 1
    return number


def postings(data: np.ndarray, offsets: np.ndarray, wanted: Sequence[bytes], number: np.ndarray) -> dict[bytes, np.ndarray]:
    """For each wanted trigram the texts that contain it, in order, whatever the case of A-Z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    found = number[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]] if len(low) > 2 else number[:0]
    at = np.flatnonzero(found)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[text + 1]
    which, text = found[at][inside], text[inside]
    return {t: np.unique(text[which == i + 1]) for i, t in enumerate(wanted)}


def candidates(query: object, index: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """The texts, of n, that meet the query."""
    if query is None:
        return np.arange(n)
    if isinstance(query, bytes):
        return index[query]
    found = [candidates(q, index, n) for q in query[1]]
    return reduce(np.intersect1d if query[0] == "and" else np.union1d, found)


def scanner(rules: Sequence[Rule] = RULES) -> Callable[[pa.Array], dict[int, list[tuple[str, int, int]]]]:
    """A function from a text column to the secrets of each row that has any, by start, then in the order of rules."""
    ready = [(r, re.compile(r.pattern, r.flags), trigram_query(r.pattern, r.flags)) for r in rules]
    wanted = sorted(set().union(*(_trigrams(q) for *_, q in ready)))
    number = trigram_numbers(wanted)

    def scan(column: pa.Array) -> dict[int, list[tuple[str, int, int]]]:
        data, offsets = flat_text(column)
        index = postings(data, offsets, wanted, number)
        found: dict[int, list[tuple[int, int, int]]] = {}
        raw = data.tobytes()
        for order, (rule, pattern, query) in enumerate(ready):
            for i in candidates(query, index, len(column)).tolist():
                text = raw[offsets[i]:offsets[i + 1]].decode()
                for m in pattern.finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.at_least:
                        found.setdefault(i, []).append((m.start(), order, m.end()))
        return {i: [(rules[k].kind, a, b) for a, k, b in sorted(spans)] for i, spans in found.items()}

    return scan


def find_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None) -> DataFrame:
    """Add secrets: kind, start and end (exclusive, in code points) of every secret in the whole text.

    Spans are ordered by start, then by the order of rules; those of one rule
    do not overlap.  A null or empty text has an empty list.
    """
    def compute():
        scan, kind = scanner(rules), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            found = scan(part.column(text))
            return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found.get(i, ())] for i in range(part.num_rows)], kind)]
        return run

    return add_columns(docs, compute, f"secrets {SPANS}", text=text, keep=keep)


def redact(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """The text with each stretch of secrets replaced by the kind of its first one, in square brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """All rows and columns, with the secrets in text replaced by their kinds; null stays null."""
    def compute():
        scan = scanner(rules)

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            column = part.column(text)
            found = scan(column)
            if not found:
                return [column]
            texts = column.to_pylist()
            for i, spans in found.items():
                texts[i] = redact(texts[i], spans)
            return [pa.array(texts, column.type)]
        return run

    return add_columns(docs, compute, f"{text} string", text=text).select(*docs.columns)
