"""Toxicity from a weighted finite-state grammar of clauses.

The words of a clause become a few symbols: insult, threat, target, negation,
report, intent, or other.  Small machines read them side by side, composed into one:
negation weakens the insults in its reach, reported speech weakens what is
reported, a threat needs an intent before it, and a clause that aims at someone
counts for more.  The weights of matched clauses add up over the text.

Insults are learned from labelled documents as beginnings of words, since many
languages inflect or compound them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from zonewise.llm.bytetext import flat_text, word_hashes, words
from zonewise.llm.columns import add_columns
from zonewise.llm.logistic import fit_logistic, sigmoid

#: Labelled documents that terms and weights are learned from.
TRAINING_ROWS = 12_000
#: Lengths in bytes of the beginnings of words that may be terms.
STEMS = (4, 5, 6, 8)

# Function words of the grammar in English, German, French and Spanish.
TARGETS = "you your yours yourself he she they them him her u du dich dir dein deine ihr euch sie er tu te toi ton ta vous votre il elle usted ustedes ti él ella"
NEGATIONS = "not no never isn't aren't wasn't don't nobody without nicht kein keine nie pas jamais aucun nunca ningún sin"
REPORTS = "said says say wrote writes called calls claimed reported quoted according sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó"
INTENTS = "will shall gonna going want i'll we'll werde werden vais allons voy vamos"
THREATS = "kill hurt destroy beat shoot stab burn murder töten umbringen verletzen tuer frapper matar golpear"

SYMBOL = {w: s for s, text in (("target", TARGETS), ("not", NEGATIONS), ("report", REPORTS), ("intent", INTENTS), ("threat", THREATS)) for w in text.split()}
SYMBOLS = ("insult", "threat", "target", "not", "report", "intent", "other")


@dataclass(frozen=True)
class Machine:
    """States are numbers from 0.  step gives the next one; here weighs what is said in a state, end the whole clause."""

    step: Callable[[int, str], int]
    here: Callable[[int, str], float] = lambda state, symbol: 1.0
    end: Callable[[int], float] = lambda state: 1.0


GRAMMAR = (
    # the three words after a negation are in its reach
    Machine(lambda s, x: 4 if x == "not" else max(s - 1, 0), lambda s, x: 0.2 if s else 1.0),
    Machine(lambda s, x: 1 if x == "report" else s, lambda s, x: 0.4 if s else 1.0),
    # harmful verbs are threats only within five words of an intent
    Machine(lambda s, x: 5 if x == "intent" else max(s - 1, 0), lambda s, x: float(s > 0) if x == "threat" else 1.0),
    Machine(lambda s, x: 1 if x == "target" else s, end=lambda s: 1.5 if s else 1.0),
)


@dataclass
class Composed:
    """All machines at once, as a table from state and symbol to the next state and the weight of the symbol."""

    arcs: dict[tuple[int, str], tuple[int, float]] = field(default_factory=dict)
    ends: list[float] = field(default_factory=list)


def compose(machines: Sequence[Machine]) -> Composed:
    out, number, fresh = Composed(), {}, count()
    todo = [(0,) * len(machines)]
    number[todo[0]] = next(fresh)
    while todo:
        states = todo.pop(0)
        out.ends.append(float(np.prod([m.end(s) for m, s in zip(machines, states, strict=True)])))
        for x in SYMBOLS:
            then = tuple(m.step(s, x) for m, s in zip(machines, states, strict=True))
            if then not in number:
                number[then] = next(fresh)
                todo.append(then)
            weight = float(np.prod([m.here(s, x) for m, s in zip(machines, states, strict=True)])) if x in ("insult", "threat") else 0.0
            out.arcs[number[states], x] = number[then], weight
    return out


_CLAUSE = regex.compile(r"[^.;:!?\n]+")
_WORD = regex.compile(r"[\p{L}\p{M}'’]+")


def _hashes(strings: Sequence[str]) -> np.ndarray:
    data, offsets = flat_text(pa.array(strings, pa.string()))
    return word_hashes(data, offsets[:-1], offsets[1:])


_THREATS = _hashes(THREATS.split())
_CLOSING = np.isin(np.arange(256), [*b".,;:!?\"')]*_-#"])  # marks that may follow a word


@dataclass
class Terms:
    """Insults: hashes of beginnings of words (by length in bytes) and their weights."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]

    def weights(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The largest weight of a term that each word begins with, or 0."""
        out = np.zeros(len(starts))
        for length, (hashes, weights) in self.by_length.items():
            mine = word_hashes(data, starts, np.minimum(ends, starts + length))
            at = np.minimum(np.searchsorted(hashes, mine), len(hashes) - 1)
            out = np.maximum(out, np.where((hashes[at] == mine) & (ends - starts >= length), weights[at], 0))
        return out


def learn_terms(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, least: int = 5, odds: float = 30.0) -> Terms:
    """Beginnings of words that at least so many toxic texts have, and so many times likelier than other texts."""
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    n1, n0 = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    found = {}
    for length in STEMS:
        long = ends - starts >= length
        hashes = word_hashes(data, starts[long], starts[long] + length)
        order = np.lexsort((text[long], hashes))
        h, t = hashes[order], text[long][order]
        once = np.ones(len(h), bool)
        once[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
        h, bad = h[once], toxic[t[once]]
        terms, at = np.unique(h, return_index=True)
        if not len(terms):
            continue
        d1 = np.add.reduceat(bad, at, dtype=np.int64)
        d0 = np.diff(np.append(at, len(h))) - d1
        ratio = ((d1 + 0.1) / n1) / ((d0 + 0.5) / n0)
        keep = (d1 >= least) & (ratio >= odds)
        if keep.any():
            found[length] = terms[keep], np.log(ratio[keep])
    return Terms(found)


class Grammar:
    """Scores whole texts by the clauses that match."""

    def __init__(self, terms: Terms):
        self.terms, self.machine = terms, compose(GRAMMAR)

    def clause(self, text: str, insults: dict[str, float]) -> tuple[float, int]:
        """Weight of one clause and how many insults and threats it has."""
        state, total, n = 0, 0.0, 0
        for word in _WORD.findall(text.lower().replace("’", "'")):
            weight = insults.get(word, 0.0)
            symbol = "insult" if weight else SYMBOL.get(word, "other")
            state, factor = self.machine.arcs[state, symbol]
            if factor:
                total, n = total + factor * (weight or 3.0), n + 1
        return total * self.machine.ends[state], n

    def evidence(self, column: pa.Array) -> np.ndarray:
        """For each text: the weight of its clauses, their strongest, how many matches there are, and the constant 1."""
        data, offsets = flat_text(column)
        starts, ends, first = words(data, offsets)
        begins = np.flatnonzero(np.isin(data[starts], [*b"\"'(*[_-#"])) if len(starts) else starts
        starts = starts.copy()
        starts[begins] = np.minimum(starts[begins] + 1, ends[begins] - 1)  # a term may stand behind an opening mark
        weights = self.terms.weights(data, starts, ends)
        bare = ends.copy()
        while len(closed := np.flatnonzero(_CLOSING[data[bare - 1]] & (bare - 1 > starts))):
            bare[closed] -= 1
        threat = np.isin(word_hashes(data, starts, bare), _THREATS)
        hit = np.flatnonzero((weights > 0) | threat)
        text = np.searchsorted(first, hit, "right") - 1
        out = np.zeros((len(column), 4))
        out[:, 3] = 1
        raw = data.tobytes()
        for i in np.unique(text).tolist():
            insults = {}
            for k in hit[text == i].tolist():
                if weights[k] and (m := _WORD.match(raw[starts[k]:ends[k]].decode(errors="ignore").lower().replace("’", "'"))):
                    insults[m[0]] = float(weights[k])
            found = [self.clause(c, insults) for c in _CLAUSE.findall(raw[offsets[i]:offsets[i + 1]].decode())]
            total = sum(w for w, _ in found)
            out[i, :3] = np.log1p(total), max(w for w, _ in found) / 5, min(sum(n for _, n in found), 10) / 3
        return out


@dataclass(frozen=True)
class ToxicityModel:
    terms: Terms
    weights: np.ndarray


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn terms on one half of a bounded table of text and label (1: toxic), and the weight of matches on the other."""
    rows = sorted({(r.text, r.label) for r in sample.select("text", "label").collect()})
    half = np.random.default_rng(5).random(len(rows)) < 0.6
    texts, toxic = pa.array([t for t, _ in rows], pa.string()), np.array([y for _, y in rows], bool)
    terms = learn_terms(*flat_text(texts.filter(pa.array(half))), toxic[half]) if len(rows) else Terms({})
    other = texts.filter(pa.array(~half))
    x = Grammar(terms).evidence(other)
    return ToxicityModel(terms, fit_logistic(x, toxic[~half].astype(float)) if len(x) else np.array([0, 0, 0, -20.0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add toxicity: the probability that the whole text is toxic.  A null or empty text counts as one without matches."""
    def compute():
        grammar = Grammar(model.terms)

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(sigmoid(grammar.evidence(part.column(text)) @ model.weights))]
        return run

    return add_columns(docs, compute, "toxicity double", text=text, keep=keep)
