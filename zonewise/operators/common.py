"""Helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that the operators broadcast, in characters of its rows as text.
BROADCAST_MAX_CHARS = 32_000_000

_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


def held(df: DataFrame) -> DataFrame:
    """``df`` kept in memory or on disk, for a side that several steps read."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (frames := _held.get()) is not None:
        frames.append(df)
    return df


@contextmanager
def releasing() -> Iterator[None]:
    """Release at the end what operators hold inside this block.

    For work that is complete within the block, such as a micro-batch; a table
    that is returned for later use would have to compute its sides anew.
    """
    frames: list[DataFrame] = []
    before = _held.set(frames)
    try:
        yield
    finally:
        _held.reset(before)
        for df in frames:
            df.unpersist()


def bounded_broadcast(df: DataFrame, max_chars: int = BROADCAST_MAX_CHARS) -> DataFrame:
    """Broadcast ``df``, a side joined to the feature table, after measuring it.

    Its rows are measured as text, so long labels and long lists count.  The
    side is held so that the measurement and the join compute it once.  Beyond
    the bound the frame is returned as it is and Spark plans a shuffle join.
    """
    df = held(df)
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_chars else df


def total(df: DataFrame, expr=None):
    """A scalar subquery column holding one aggregate over all of ``df``."""
    return df.agg(expr if expr is not None else F.count(F.lit(1))).scalar()


def valid_confidence(c="confidence"):
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)
