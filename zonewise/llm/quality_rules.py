"""Quality rules learned from labelled statistics.

Every document gets a few counts of its words, lines and symbols, all from
built-in column functions.  Sequential covering then learns an ordered list of
rules on labelled rows: one rule at a time grows by the threshold that best
separates bad documents from good ones, loses the conditions that do not help
on rows it has not seen, and takes the bad documents that it covers out of the
further search.  The list becomes one conditional column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that rules are learned from.
TRAINING_ROWS = 6_000
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
#: Ratios that rules may test, by name.
RATIOS = ("words", "word_length", "symbol_share", "capital_share", "mark_share", "digit_share", "repeat_share", "distinct_share", "dup_line_share", "line_words")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: Column, width: int = WINDOW) -> Column:
    """How many words lie in a run of width words that is found twice or more, given the hashes of all words."""
    def runs(h: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(h) - (width - 1))
        return F.when(F.size(h) >= width, F.transform(at, lambda i: F.xxhash64(*(F.element_at(h, i + k) for k in range(width)))))

    def covered(run: Column) -> Column:
        ordered = F.array_sort(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1).h == x.h) | F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda x: x.i))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, none, lambda a, i: F.struct((i + width).alias("end"), (a.n + width - F.greatest(a.end - i, F.lit(0))).alias("n"))).n

    return F.coalesce(let(runs(hashes), lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r))), F.lit(0))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add stats: counts of the whole text, and the ratios that rules test.  A null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)).cast("long")

    def all_counts(words: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"), F.size(x).alias("n"))).alias("lines"),
            let(hashes, lambda h: F.struct(repeated_words(h).cast("long").alias("repeat"), F.size(F.array_distinct(h)).alias("distinct"))).alias("runs"),
            count(r"[A-Z]").alias("capitals"), count(r"[!?]").alias("marks"), count(r"[0-9]").alias("digits"),
        )

    counted = docs.withColumn("stats", let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), all_counts))
    c = F.col("stats")
    words, chars = F.greatest(c.n_words, F.lit(1)), F.greatest(c.word_chars, F.lit(1))
    ratios = {
        "words": c.n_words, "word_length": c.word_chars / words, "symbol_share": c.n_symbols / chars, "capital_share": c.capitals / chars,
        "mark_share": c.marks / chars, "digit_share": c.digits / chars, "repeat_share": c.runs.repeat / words, "distinct_share": c.runs.distinct / words,
        "dup_line_share": c.lines.dup / F.greatest(c.lines.n, F.lit(1)), "line_words": c.n_words / F.greatest(c.lines.n, F.lit(1)),
    }
    return counted.withColumn("stats", F.struct(
        "stats.n_words", "stats.word_chars", "stats.n_symbols", c.lines.dup.alias("n_dup_lines"), c.runs.repeat.alias("n_repeat_words"),
        *(ratios[k].cast("double").alias(k) for k in RATIOS)))


@dataclass(frozen=True)
class Condition:
    """name >= value if above, else name <= value."""

    name: str
    above: bool
    value: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        column = x[:, RATIOS.index(self.name)]
        return column >= self.value if self.above else column <= self.value

    def column(self, stats: Column) -> Column:
        value = stats.getField(self.name)
        return value >= self.value if self.above else value <= self.value


Rule = tuple[Condition, ...]


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(x) for c in rule), np.ones(len(x), bool))


def _grow(x: np.ndarray, bad: np.ndarray, cuts: int) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while (inside & ~bad).any() and len(rule) < 6:
        p, n = (inside & bad).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, column in zip(RATIOS, x.T, strict=True):
            seen = np.unique(column[inside])
            between = (seen[1:] + seen[:-1]) / 2
            for value in between[np.linspace(0, len(between) - 1, min(cuts, len(between))).astype(int)] if len(between) else ():
                for above in (True, False):
                    now = inside & (column >= value if above else column <= value)
                    p1, n1 = (now & bad).sum(), now.sum()
                    if p1 and (g := p1 * (np.log2(p1 / n1) - np.log2(p / n))) > gain:
                        best, gain = Condition(name, above, float(value)), g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(x)
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    inside = covers(rule, x)
    p, n = (inside & bad).sum(), (inside & ~bad).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(x: np.ndarray, good: np.ndarray, least_precision: float = 0.9, cuts: int = 64, seed: int = 7) -> list[Rule]:
    """An ordered list of rules for bad rows.  x has one column for each of RATIOS.

    Two thirds of the rows grow a rule, the others prune it.  The search ends
    with the first rule that is not precise enough on the rows that pruned it.
    """
    rules: list[Rule] = []
    left, bad = np.ones(len(x), bool), ~good.astype(bool)
    chance = np.random.default_rng(seed)
    while (left & bad).any():
        grows = left & (chance.random(len(x)) < 2 / 3)
        prunes = left & ~grows
        rule = _grow(x[grows], bad[grows], cuts)
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (_worth(r, x[prunes], bad[prunes]), -len(r)))
        if (_worth(rule, x[prunes], bad[prunes]) + 1) / 2 < least_precision:
            break
        rules.append(rule)
        left &= ~covers(rule, x)
    return rules


def fit_rules(sample: DataFrame) -> list[Rule]:
    """Learn rules from a bounded table of text and label (1: good)."""
    rows = sorted((r.label, *r.stats) for r in with_statistics(sample.select("text", "label")).select("label", F.struct(*(f"stats.{k}" for k in RATIOS)).alias("stats")).collect())
    if not rows:
        return []
    return learn_rules(np.array([r[1:] for r in rows], float), np.array([r[0] for r in rows]))


def verdict(rules: Sequence[Rule], stats: Column) -> Column:
    """True unless a rule covers the document: the first rule that holds decides."""
    decided = None
    for rule in rules:
        holds = reduce(Column.__and__, (c.column(stats) for c in rule))
        decided = F.when(holds, False) if decided is None else decided.when(holds, False)
    return F.lit(True) if decided is None else decided.otherwise(True)


def judge(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Add stats, base_failed (under 10 words, or over a fifth of them in repeated runs) and kept."""
    stats = F.col("stats")
    failed = (stats.n_words < 10) | (100 * stats.n_repeat_words > 20 * stats.n_words)
    return with_statistics(docs, text).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules, stats))
