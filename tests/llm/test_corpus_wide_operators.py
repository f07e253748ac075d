"""Hard negatives, repeated passages and token alignment against brute force, on rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from zonewise.llm import hard_negatives, repeated_passages
from zonewise.llm.bpe import byte_symbols


def brute_negatives(rows, every, positives, negatives):
    usable = sorted((i, label, np.floor(256 * np.array(v, float))) for i, label, v in rows
                    if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for i, label, x in usable:
        best = sorted((-int(x @ y), j, other) for j, other, y in usable if j != i and len(y) == len(x)) if i % every == 0 else []
        for p, j, _ in [b for b in best if b[2] == label][:positives]:
            hard = [(s, k) for s, k, other in best if other != label and -50 * p <= -100 * s <= -95 * p][:negatives]  # scores are negated here
            out += [(i, j, n, k, -p, -s) for n, (s, k) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8_192, 7])
def test_hard_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(3, 20))
    rows = [(i, i % 4 % 3, [round(float(v), 2) for v in centres[i % 3] + chance.normal(size=20) * 0.4]) for i in range(60)]
    rows += [(60, 0, rows[0][2]), (61, 1, rows[0][2]), (62, 0, [0.0] * 20), (63, None, rows[0][2]), (64, 0, None), (66, 0, []), (68, 1, [float("nan")] * 20),
             (70, 1, [None, *rows[0][2][1:]]), (None, 1, rows[0][2]), (72, 2, [1.0, 2.0]), (75, 1, [1.5, 1.0]), (76, 2, [2.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    for positives, negatives in ((2, 3), (100, 100)):
        found = hard_negatives.hard_negatives(table.union(table.limit(5)), F.col("vec_id") % 3 == 0, positives=positives, negatives=negatives)
        assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 3, positives, negatives)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_read_the_lists_of_a_block_once_for_each_anchor(monkeypatch):
    chance = np.random.default_rng(5)
    x = np.floor(256 * (chance.normal(size=(4, 16))[np.arange(3_000) % 4] + chance.normal(size=(3_000, 16))))
    rows = pa.table({"id": np.arange(3_000), "label": np.arange(3_000) // 2 % 4, "vector": list(x)})
    ends = {c: pa.array([[v]] * 300, pa.list_(pa.float64())) for c, v in (("low", -np.inf), ("high", np.inf))}
    asked, reaching = [], hard_negatives.InvertedIndex.reaching

    def counted(index, q, threshold):
        found = reaching(index, q, threshold)
        asked.append((len(q), len(found[0])))
        return found

    monkeypatch.setattr(hard_negatives.InvertedIndex, "reaching", counted)
    found = hard_negatives.best_in_windows(rows, rows.slice(0, 300).append_column("low", ends["low"]).append_column("high", ends["high"]), False, 3)
    queries, pairs = map(sum, zip(*asked, strict=True))
    assert found.num_rows == 900 and queries == 300 and pairs < 300 * 3_000 / 10


def brute_repeats(texts, length):
    every = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in every for i in range(len(w) - length + 1))
    out = []
    for w in every:
        stays = [True] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                stays[i:i + length] = [False] * length
        out.append((len(w), len(w) - sum(stays), b" ".join(x for x, s in zip(w, stays) if s).decode()))
    return out


def test_common_anchors_do_not_change_the_result(spark):
    chance = random.Random(6)
    common = "this notice is on very many of the pages and says nothing new at all"
    texts = [f"{' '.join(chance.choices('abc', k=chance.randint(0, 4)))} {common} {' '.join(chance.choices('abc', k=4))}" for _ in range(120)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    rows = table.withColumnRenamed("id", "row")
    assert len(repeated_passages.common_anchors(rows, "text", len(texts))) > 5
    found = repeated_passages.without_repeats(table, length=17).orderBy("id").collect()
    assert [tuple(r)[-3:] for r in found] == brute_repeats(texts, 17)


def test_an_automaton_knows_what_occurs_twice():
    automaton = repeated_passages.SuffixAutomaton()
    automaton.add("a b c a b d".split())
    automaton.add("b c a".split())
    longest = automaton.repeated()
    assert list(automaton.matches("a b c a b d".split(), longest)) == [1, 2, 2, 3, 2, 0]
    assert repeated_passages.covered(iter([1, 2, 2, 3, 2, 0]), 2) == [(0, 5)]


def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_groups(text, a, b):
    """Groups of both tokenizers' ids by a walk over the byte offsets."""
    plain = (" " + (text or "")).encode()
    if not text or "▁" in text:  # the second tokenizer reads that letter as a blank
        return []
    symbols = byte_symbols()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    size_a = [len(bytes(symbols.index(c) for c in a.id_to_token(i))) for i in ids_a]
    size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
    groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(ids_a) or j < len(ids_b):
        if end_a <= end_b and i < len(ids_a):
            groups[-1][0].append(ids_a[i])
            end_a, i = end_a + size_a[i], i + 1
        else:
            groups[-1][1].append(ids_b[j])
            end_b, j = end_b + size_b[j], j + 1
        if end_a == end_b:
            groups.append(([], []))
    assert end_a == end_b == len(plain)
    return groups[:-1]
