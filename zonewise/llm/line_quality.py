"""Document quality from a conditional random field over lines.

Every line with a word is a state, good or bad, in a linear chain.  What a line
and its neighbours look like speaks for either state, and neighbours prefer to
agree.  Forward and backward passes give each line's probability of being good;
weighted by line length they make up the quality of the document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonewise.llm.bytetext import GAP, flat_text, word_hashes, words
from zonewise.llm.columns import add_columns

#: Labelled documents that a model is fitted on.
TRAINING_ROWS = 4_000

_byte = np.arange(256)
_UPPER = (_byte >= 65) & (_byte <= 90)
_LETTER = _UPPER | (_byte >= 97) & (_byte <= 122) | (_byte >= 128)
_DIGIT = (_byte >= 48) & (_byte <= 57)
_STOP = np.isin(_byte, [*b".,;:'?-()\""])
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | GAP)
#: Columns of a line's own features; those of its neighbours follow, then the constant.
OWN = ("symbols", "symbols_some", "capitals", "digits", "stops", "same_word", "seen_word", "seen_line", "short", "word_length", "long_words")


def repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """1 where a hash has come before in the same text, else 0."""
    out = np.ones(len(hashes))
    out[np.unique(hashes ^ text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = 0
    return out


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and bytes of every line that has a word, and for each text the index of its first line (one more at the end)."""
    starts, ends, first_word = words(data, offsets)
    breaks = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    line = np.searchsorted(breaks, starts, "right") - 1
    lines, first, n_words = np.unique(line, return_index=True, return_counts=True)
    at, to = starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else starts[:0]
    first_line = np.searchsorted(first, first_word)
    if not len(lines):
        return np.zeros((0, 3 * len(OWN) + 1)), np.zeros(0), first_line

    def count(kind: np.ndarray) -> np.ndarray:
        return np.add.reduceat(kind[data], at, dtype=np.int64).astype(float)  # gaps up to the next line count for none of the kinds

    hashes = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    same = np.zeros(len(starts))
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    three = hashes * np.uint64(3)
    three[:-2] ^= hashes[1:-1] * np.uint64(5) ^ hashes[2:] * np.uint64(7)
    place = np.arange(len(starts)) - np.repeat(first, n_words)  # of each word in its line
    whole = np.add.reduceat(hashes * (2 * place + 1).astype(np.uint64), first)
    seen, seen_line = repeated(three, text), repeated(whole, text[first])

    letters = count(_LETTER)
    chars = np.maximum(letters + count(_DIGIT) + count(_STOP) + count(_SYMBOL), 1)
    symbols = count(_SYMBOL) / chars
    size = chars / n_words
    x = np.stack([
        symbols * 4, np.minimum(symbols * 20, 1), count(_UPPER) / np.maximum(letters, 1) * 2, count(_DIGIT) / chars * 4, count(_STOP) / chars * 4,
        np.add.reduceat(same, first) / n_words * 2, np.add.reduceat(seen, first) / n_words * 2, seen_line, 1 / n_words, size / 8, np.minimum(size / 40, 3),
    ], axis=1)
    before, after = np.zeros_like(x), np.zeros_like(x)
    inner = text[first][1:] == text[first][:-1]
    before[1:][inner] = x[:-1][inner]
    after[:-1][inner] = x[1:][inner]
    return np.hstack([x, before, after, np.ones((len(x), 1))]), (to - at).astype(float), first_line


def marginals(evidence: np.ndarray, first: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good for every line, given the evidence of all lines of its text; and those of what follows it.

    All texts advance together, line by line, the longest first in order.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    steps = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(steps), "left")  # texts with more than t lines

    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + agree, 0) - np.logaddexp(odds, agree)

    before, after = np.zeros(len(evidence)), np.zeros(len(evidence))
    for t in range(1, steps):
        i = start[:alive[t]] + t
        before[i] = passed(before[i - 1] + evidence[i - 1])
    for t in range(steps - 1, 0, -1):
        i = start[:alive[t]] + t
        after[i - 1] = passed(after[i] + evidence[i])
    return before + evidence + after, after


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    agree: float
    slope: float = 1.0
    shift: float = 0.0

    def quality(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The length-weighted share of good lines of each text; 0 without any line."""
        good = sigmoid(marginals(x @ self.weights, first, self.agree)[0])
        total = np.concatenate([[0], np.cumsum(good * size)])[first]
        return np.diff(total) / np.maximum(np.diff(np.concatenate([[0], np.cumsum(size)])[first]), 1)

    def score(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        q = np.clip(self.quality(x, size, first), 1e-6, 1 - 1e-6)
        return np.where(np.diff(first) > 0, sigmoid(self.slope * np.log(q / (1 - q)) + self.shift), 0.0)


def fit(texts: Sequence[str], labels: Sequence[int], steps: int = 200, rate: float = 0.05, decay: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the lines' states, where all lines of a document have its label.

    Without both labels, every line counts as good or bad alike.
    """
    x, size, first = line_features(*flat_text(pa.array(texts, pa.string())))
    y = np.asarray(labels, float)
    if not len(x) or y.min() == y.max():
        return LineModel(np.zeros(3 * len(OWN) + 1), 0.0, 0.0, 40.0 * (y.mean() > 0.5 if len(y) else 1) - 20.0)
    state = np.repeat(y, np.diff(first))
    weight = np.repeat(1 / np.maximum(np.diff(first), 1), np.diff(first))  # each document counts once
    joined = np.ones(len(x), bool)
    joined[first[:-1][np.diff(first) > 0]] = False  # lines with one before them
    back = np.flatnonzero(joined) - 1
    w = np.zeros(x.shape[1] + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        evidence, agree = x @ w[:-1], w[-1]
        odds, after = marginals(evidence, first, agree)
        slope = x.T @ ((state - sigmoid(odds)) * weight)
        left, right = odds[back] - after[back], (evidence + after)[back + 1]
        same = np.logaddexp(left + right + agree, agree)
        slope = np.append(slope, ((1 - np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))) * weight[back]).sum())
        slope = slope / len(y) - decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w = w + rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
    model = LineModel(w[:-1], float(w[-1]))
    q = np.clip(model.quality(x, size, first), 1e-6, 1 - 1e-6)
    logit, a, b = np.log(q / (1 - q)), 1.0, 0.0
    for _ in range(50):  # Newton's method for the two numbers that turn quality into a probability
        p = sigmoid(a * logit + b)
        h = p * (1 - p)
        g = np.array([((y - p) * logit).sum() - 0.1 * a, (y - p).sum() - 0.1 * b])
        hess = np.array([[(h * logit**2).sum() + 0.1, (h * logit).sum()], [(h * logit).sum(), h.sum() + 0.1]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(hess, g), -1, 1)
    return LineModel(model.weights, model.agree, float(a), float(b))


def fit_quality(sample: DataFrame) -> LineModel:
    """Fit on a bounded table of text and label (1: good)."""
    rows = sorted((r.text, r.label) for r in sample.select("text", "label").collect())
    return fit([t for t, _ in rows], [y for _, y in rows])


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add quality: the probability that the whole text is good; 0 for a text that is null or has no word."""
    def compute():
        def run(part: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(model.score(*line_features(*flat_text(part.column(text)))))]
        return run

    return add_columns(docs, compute, "quality double", text=text, keep=keep)
