"""The text operators applied to whole tables: (session, folder of tables) -> one row per document, vector or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import bpe, class_model, language, line_quality, near_vectors, packing, quality_rules, repeated_passages, samples, secret_scan, shingle_join, token_alignment, toxicity
from zonewise.session import saved, written

#: Documents with a lower quality are rejected.
KEEP_QUALITY = 0.7


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts of the common kinds and all spans as text."""
    common = ("assign", "access", "hex")

    def of(kind: str) -> Column:
        return F.filter("secrets", lambda s: s.kind == kind)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = secret_scan.find_secrets(documents(spark, tables), keep=["doc_id"])
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in common),
        F.sha2(joined(F.filter("secrets", lambda s: s.kind.isin(*common))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    encoded = bpe.encode_texts(documents(spark, tables), keep=["doc_id"])
    return bpe.decode_tokens(encoded).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document is set apart from training: by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.cut_documents(documents(spark, tables), keep=["doc_id"], with_ids=False)
    return packing.pack_pieces(pieces.hint("rebalance", "doc_id"))  # few rows without their ids: large tasks fill sequences best


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = documents(spark, tables)
    learned = language.language_samples(docs.where(~held_out(4, 2)))
    found = language.identify_languages(docs, learned, keep=["doc_id"])
    return found.select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"),
        F.col("language_accepted").alias("accepted"),
    )


def quality_sample(spark: SparkSession, tables: str, most_rows: int) -> DataFrame:
    """Text and quality label of a bounded number of documents that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(4, 2))
    return samples.labelled_sample(documents(spark, tables), labels, "quality", most_rows)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of each document by the states of its lines."""
    model = line_quality.fit_quality(quality_sample(spark, tables, line_quality.TRAINING_ROWS))
    scored = line_quality.score_quality(documents(spark, tables), model, keep=["doc_id"])
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= KEEP_QUALITY).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word, line and symbol counts of each document, and whether the learned rules keep it."""
    rules = quality_rules.fit_rules(quality_sample(spark, tables, quality_rules.TRAINING_ROWS))
    judged = quality_rules.judge(documents(spark, tables).select("doc_id", "text"), rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"stats.{c}" for c in counts), "base_failed", "kept")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of each document by its clauses, learned from the labelled ones that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(5, 0))
    model = toxicity.fit_toxicity(samples.labelled_sample(documents(spark, tables), labels, "toxic", toxicity.TRAINING_ROWS))
    scored = toxicity.score_toxicity(documents(spark, tables), model, keep=["doc_id"])
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of each document by a class-based model of all documents that are not held out."""
    docs = documents(spark, tables)
    training = docs.where(~held_out(7, 2))
    counts = saved(class_model.word_counts(training))
    model = class_model.fit_class_model(training, counts)
    scored = class_model.score_texts(docs.select("doc_id", "text"), model, counts, keep=["doc_id"])
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with mostly the same five-word shingles, by component."""
    return shingle_join.similar_documents(documents(spark, tables))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label that are almost the same, by component."""
    return near_vectors.near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the passages of 35 words or more that also occur elsewhere, as a digest."""
    found = repeated_passages.without_repeats(documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in each document, and how usual these links are in all."""
    found = token_alignment.align_tokens(documents(spark, tables), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    known = written(found.select("doc_id", "n_a", "n_b", "linked_a", "linked_b", F.size("linked_a").cast("long").alias("n_links"), digest.alias("groups_sha256")))
    scored = token_alignment.score_links(known, token_alignment.link_counts(known), keep=["doc_id", "n_a", "n_b", "n_links", "groups_sha256"])
    # a shared end closes one group and links its last tokens
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
