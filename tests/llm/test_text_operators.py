"""Operators against plain readings of what they promise, on rows made up for the tests."""

import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from zonewise.llm import bpe, class_model, components, language, line_quality, near_vectors, packing, quality_rules, secret_scan, shingle_join, toxicity


def table(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_a_character_split_between_tokens_comes_whole(tmp_path):
    vocab = {s: i for i, s in enumerate(bpe.byte_symbols())}
    path = tmp_path / "bytes.json"
    path.write_text(json.dumps({"model": {"vocab": vocab}, "added_tokens": [], "decoder": {"type": "ByteLevel"}}))
    ids = [[vocab[bpe.byte_symbols()[b]]] for b in "né 한".encode()]
    assert [*bpe.Decoder(str(path)).stream(ids)] == ["n", "", "é", " ", "", "", "한", ""]


def test_best_fit_takes_the_fullest_sequence_and_closes_it_first():
    open_sequences = packing.OpenSequences(10, most_open=2)
    assert [open_sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [open_sequences.place(n) for n in (6, 8, 9, 2, 4)] == [(2, 0), (3, 0), (4, 0), (2, 6), (5, 0)]


def test_redaction_leaves_nothing_of_a_private_key(spark):
    # keys made up for the test
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIMadeUp/" + c * 54 for c in "aB+"] + ["Qx9=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233", ""]
    bodies = [gap.join([begin, *head, *lines]) + last for gap in ("\n", "\r\n", "\\n", "\n    ") for head in ([], headers) for last in (gap + end, "")]
    texts = [f"before {body}\nAfter it." for body in [*bodies, " ".join([begin, *lines]), "\n".join([begin, *lines[:2], "cutOff"]), begin]]
    left = {r.text for r in secret_scan.redact_secrets(table(spark, texts)).collect()}
    assert left == {"before [private_key]\nAfter it."}
    two = f"{begin} opens a key.\n" + "\n".join([begin, *lines, end, "and", begin, *lines, end])
    assert secret_scan.redact(two, secret_scan.scanner()(pa.array([two]))[0]) == "[private_key] opens a key.\n[private_key]\nand\n[private_key]"


def test_every_match_meets_its_trigram_query():
    query = secret_scan.trigram_query("(cat|dog)s?[0-9]+fish")
    assert query == ("and", (("or", (b"cat", ("and", (b"cat", b"ats")), b"dog", ("and", (b"dog", b"ogs")))), ("and", (b"fis", b"ish"))))
    assert secret_scan.trigram_query("[a-f]+") is None


def brute_components(sets, percent=80):
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return least


def test_near_duplicates_do_not_depend_on_how_a_job_splits_the_files(spark, tmp_path, monkeypatch):
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(20 + i // 2)) for i in range(24)]
    table(spark, texts).repartitionByRange(4, "doc_id").write.parquet(str(tmp_path / "docs"))
    docs, common, split = spark.read.parquet(str(tmp_path / "docs")), shingle_join.common_shingles, "spark.sql.files.minPartitionNum"

    def fewer_cores(*args):
        spark.conf.set(split, "1")
        return common(*args)

    monkeypatch.setattr(shingle_join, "common_shingles", fewer_cores)
    try:
        spark.conf.set(split, "4")
        found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
        spark.conf.set(split, "4")
        left = sorted(r.doc_id // 2 for r in shingle_join.one_of_each(docs).collect())
    finally:
        spark.conf.unset(split)
    assert found == {i: i - i % 2 for i in range(24)}
    assert left == [*range(12)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_near_vectors_equal_all_pairs(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 16))
    x = [list(map(float, c + chance.normal(size=16) * s)) for c in centres for s in (0, 0, 0.02, 0.05, 0.1, 0.4)]
    rows = [(i, v, i % 2) for i, v in enumerate(x)] + [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, x[0], None), (94, [], 0), (95, [1.0, None], 0)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    least = np.arange(len(x))
    for _ in x:
        least = np.array([least[near[i]].min() for i in range(len(x))])
    assert found == {**{i: (int(near[i].sum()) - 1, int(least[i]), int(least[i]) == i) for i in range(len(x))}, **{i: (0, i, True) for i in range(90, 96)}}


def test_rules_find_the_threshold_that_parts_good_from_bad():
    x = np.random.default_rng(2).random((600, len(quality_rules.RATIOS)))
    good = ~((x[:, 2] > 0.7) & (x[:, 4] < 0.5))
    rules = quality_rules.learn_rules(x, good)
    caught = np.any([quality_rules.covers(r, x) for r in rules], axis=0)
    assert (caught == ~good).mean() > 0.97


def test_marginals_equal_a_sum_over_all_states():
    evidence, agree = np.array([0.3, -1.0, 2.0, 0.5]), 0.8
    total, good = 0.0, np.zeros(3)
    for states in np.ndindex(2, 2, 2):
        weight = np.exp(sum(e for e, s in zip(evidence, states) if s) + agree * sum(a == b for a, b in zip(states, states[1:])))
        total, good = total + weight, good + weight * np.array(states)
    odds, _ = line_quality.marginals(evidence, np.array([0, 3, 4]), agree)
    assert np.allclose(line_quality.sigmoid(odds), [*good / total, line_quality.sigmoid(np.array(0.5))])


def test_languages_by_their_letters():
    one = language.classify({"en": "the water and the river with other things that they thought " * 20, "de": "das wasser und der fluss mit anderen dingen die sie dachten " * 20})
    assert [one(t)[0] for t in ("THE OTHER RIVER with the water!", "das wasser und der fluss, 1234 dingen", "123 !!", None)] == ["en", "de", "und", "und"]


def test_the_margin_of_a_language_does_not_shrink_with_the_text():
    chance = random.Random(7)
    words = {k: ["".join(chance.choices(letters, k=7)) for _ in range(600)] for k, letters in (("one", "abcdefghijklm"), ("two", "nopqrstuvwxyz"))}
    one = language.classify({k: " ".join(w) for k, w in words.items()})
    short, long = (one(" ".join(chance.choices(words["one"], k=n))) for n in (500, 100_000))
    assert short[0] == long[0] == "one"
    assert long[1] > 0.8 * short[1] > language.MARGIN


def test_clauses_weigh_insults_by_what_is_said():
    # insults made up for the test
    grammar = toxicity.Grammar(toxicity.Terms({}))
    insults = {"blockhead": 5.0}
    aimed, plain, negated, reported = (grammar.clause(t, insults)[0] for t in (
        "you are a blockhead", "what a blockhead", "surely not a blockhead", "she said what a blockhead"))
    assert aimed > plain > reported > 0 and plain > negated > 0
    assert grammar.clause("we will hurt you", {})[0] > 0 == grammar.clause("apples hurt nobody", {})[0]


def test_words_beyond_the_clustered_ones_learn_classes(spark, monkeypatch):
    chance = random.Random(5)
    first, second = ([f"{c}{i}" for i in range(30)] for c in "xy")
    texts = [" ".join(chance.choices(w, range(40, 10, -1))[0] for _ in range(10) for w in (first, second)) for _ in range(120)]
    docs, rare = table(spark, texts), range(20, 30)
    asked = table(spark, [" ".join(w[i] for i in rare for w in (first, second)), " ".join(w[i] for w in (first, second) for i in rare), "x29 unseen y29 new, x1"])
    monkeypatch.setattr(class_model, "CLUSTERED", 12)
    scores = []
    for frequent in (1_000, 20):  # with and without the rare words in every task
        monkeypatch.setattr(class_model, "FREQUENT", frequent)
        counts = class_model.word_counts(docs)
        model = class_model.fit_class_model(docs, counts)
        scores.append([r.score for r in class_model.score_texts(asked, model, counts, keep=["doc_id"]).orderBy("doc_id").collect()])
    assert np.allclose(*scores)
    assert scores[0][0] > scores[0][1] + 3


def test_no_single_move_makes_the_classes_likelier():
    bigrams = np.random.default_rng(9).integers(0, 60, (14, 14)) ** 2.0

    def likelihood(of):
        pairs = np.zeros((of.max() + 1,) * 2)
        np.add.at(pairs, (of[:, None], of[None, :]), bigrams)
        return sum(sign * (x * np.log(np.maximum(x, 1))).sum() for sign, x in ((1, pairs), (-1, pairs.sum(axis=0)), (-1, pairs.sum(axis=1))))

    of = class_model.exchange_classes(bigrams, 12, classes=4, rounds=100)
    assert of[12:].tolist() == [4, 5]
    for word in range(12):
        for other in range(4):
            moved = of.copy()
            moved[word] = other
            assert likelihood(moved) <= likelihood(of) + 1e-6


def test_copies_in_several_files_of_one_task_keep_their_links(spark, tmp_path):
    """Spark reads larger files first, so the first copy read is not the one with the smallest number."""
    words = [f"word{k}" for k in range(200)]
    copy, near = " ".join(words), " ".join([*words[:-1], "other"])
    texts = {0: [copy], 2: [copy], 10: [near]}
    docs = None
    for k in range(16):
        rows = [(10 * k + i, t) for i, t in enumerate(texts.get(k, []) + [" ".join(f"{k}x{j}y{i}" for j in range(40 + 200 * (k == 2))) for i in range(3)])]
        part = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        docs = part if docs is None else docs.union(part)
    docs = docs.withColumn("row", F.monotonically_increasing_id()).withColumnRenamed("doc_id", "id")
    docs.write.parquet(str(tmp_path / "docs"))
    found = {r.id: (r.component_id, r.kept) for r in shingle_join.similar_rows(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert [found[k][0] for k in (0, 20, 100)] == [0, 0, 0]
    assert shingle_join.one_of_each(docs.drop("row")).where(F.col("id").isin(0, 20, 100)).count() == 1


def test_blocks_of_one_neighbourhood_hold_all_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    monkeypatch.setattr(shingle_join, "LOOKED_UP", 10)
    chance = random.Random(8)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join(base[:chance.randint(20, 60)] + [f"v{chance.randint(0, 3)}"]) for _ in range(40)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_components(sets)


@pytest.mark.parametrize("end", ["", ".", "!!", '."', ", friend"])
def test_a_threat_counts_before_any_mark(end):
    evidence = toxicity.Grammar(toxicity.Terms({})).evidence(pa.array([f"you know that we will kill{end}", f"they did not kill{end}"]))  # made up
    assert evidence[0, 0] > 1 and evidence[1, 0] == 0
