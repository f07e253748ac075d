"""Time conversions shared by the jobs (all UTC, microsecond precision)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp holds microseconds in 64 bits; epoch seconds beyond them read as null.
MAX_EPOCH_SECONDS = float(2**63 // 10**6)


def epoch_to_timestamp(x: Column) -> Column:
    """Epoch seconds (double) to a timestamp, rounded to the microsecond."""
    return F.when(F.abs(x) < MAX_EPOCH_SECONDS,
                  F.timestamp_micros(F.round(x * F.lit(1_000_000.0)).cast("long")))


def event_time(x: Column) -> Column:
    """Epoch seconds to a timestamp with the fraction of a second dropped."""
    return F.when(F.abs(x) < MAX_EPOCH_SECONDS, F.timestamp_seconds(F.floor(x)))


def utc_floor(ts: Column, seconds: int) -> Column:
    """The start of the UTC stretch of so many seconds, whatever the session's zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_date(ts: Column) -> Column:
    """The UTC day, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as epoch seconds (double)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def add_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * 1_000_000))))
