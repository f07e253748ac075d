"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, text: str = "text", key: str = "doc_id",
                    most_chars: int = 20_000) -> DataFrame:
    """About most_rows documents with a non-null label, drawn over all labelled rows by a hash of their key.

    Returns key, text and label.  Only documents of up to most_chars characters
    are drawn, so the sample fits on the driver.  The draw of labels is bounded
    by most_rows and therefore goes to the documents; they are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    total = known.count()
    if total > most_rows:
        known = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(most_rows / total * (1 << 20)))
    texts = docs.select(key, F.col(text).alias("text")).where(F.length("text").between(1, most_chars))
    return texts.join(F.broadcast(known.dropDuplicates([key])), key)
