"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before has kept.  Stages are
written as Parquet and read again, so a lost executor costs no more than the
stage it worked on.  What a stage has written for itself goes when it is done,
and its result when the next one is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import line_quality, packing, quality_rules, queries, secret_scan, shingle_join
from zonewise.session import temporary_tables, written


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows of docs for which the condition keep holds on the columns that judge adds.

    The other columns have names of their own meanwhile, so that none gives way to a computed one.
    """
    aside = {c: c if c == "text" else f"document column {k}" for k, c in enumerate(docs.columns)}
    found = judge(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in aside.items()))).where(keep)
    return found.select(*(F.col(f"`{name}`").alias(c) for c, name in aside.items()))


def good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good.  A null or empty text is judged as one that says nothing."""
    model = line_quality.fit_quality(queries.quality_sample(spark, sf_dir, line_quality.TRAINING_ROWS))
    return judged(docs, lambda d: line_quality.score_quality(d, model), F.col("quality") >= queries.KEEP_QUALITY)


def good_counts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned rules keep.  Null texts and those of few words go."""
    rules = quality_rules.fit_rules(queries.quality_sample(spark, sf_dir, quality_rules.TRAINING_ROWS))
    return judged(docs, lambda d: quality_rules.judge(d, rules), F.col("kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Texts without words are nobody's duplicate and stay."""
    return shingle_join.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and n_chars, if there is such a column, counted anew.  A null text stays null."""
    clean = secret_scan.redact_secrets(docs).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of up to 4096.  A null or empty text is its closing id alone."""
    return packing.pack_pieces(packing.cut_documents(docs, keep=["doc_id"]).hint("rebalance"))  # few large tasks fill sequences best


STAGES = [
    ("quality classifier", good_lines),
    ("quality rules", good_counts),
    ("near duplicates", distinct_texts),
    ("secret scan", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before: list[str] = []
    for _, stage in STAGES:
        with temporary_tables(spark) as made:
            docs = written(stage(spark, docs, sf_dir))
            result = made.pop()  # stays until the next stage is done
            made += before
        before = [result]
    return docs
