"""Per-key work on two topics at once, in event time, with state that stays small.

Messages of a key can only be judged in the order of their times, and they
arrive in another.  Each key therefore keeps the events that are newer than the
watermark, and the few older ones that still matter.  When the watermark moves
on, the events behind it are settled for good by a function that knows the
key's rules; a timer wakes keys that get no more messages.

The state lies in parts, which the stream names: a key, or several keys during a
stretch of time.  A topic that is read from its start keeps all its messages
until the watermark moves, and a busy key would fill a task with them.  Where a
key's rules look back only so far, its stretches of time are parts of their own.

What is not settled yet is written as a snapshot with every update of the part.
A reader adds it up: settled rows stay as they are, and the batch operator
judges the newest snapshots.  Read to their end, the topics thus give the batch
job's table, wherever they were cut into micro-batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonewise.sources.sinks import write_batch

#: How far a message may lag behind the newest of its topic.
LATENESS = "2 minutes"
WAITING = "waiting"
#: Rows that a task hands over at once.
ROWS_AT_ONCE = 10_000


class Event(NamedTuple):
    """A message: its time, its kind (smaller ones come first at one instant), its place in the topic, and texts."""

    t_us: int
    rank: int
    msg_partition: int
    msg_offset: int
    name: str | None
    text: str | None


#: settle(events in order, settled so far, settle until now) -> settled rows, events to keep, next time to wake up.
Settle = Callable[[list[Event], int, int], tuple[list[dict[str, Any]], list[Event], int | None]]

EVENTS = "part string, key string, published_at timestamp, t_us long, rank int, msg_partition int, msg_offset long, name string, text string"
ROWS = "kind string, part string, key string, t_us long, rank int, msg_partition int, msg_offset long, name string, text string, end_us long, outcome string, times int"
_COLUMNS = [c.split()[0] for c in ROWS.split(", ")]


def _updates(settle: Settle):
    def update(group: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before, kept = state.get if state.exists else (0, "[]")
        by_key = {key: [Event(*e) for e in events] for key, events in json.loads(kept)}
        until = max(before, state.getCurrentWatermarkMs() * 1000)
        if not state.hasTimedOut:
            for batch in batches:
                some = batch[["key", *Event._fields]].astype(object).where(batch[["key", *Event._fields]].notna(), None)
                for key, *event in some.itertuples(index=False, name=None):
                    if event[0] >= before:
                        by_key.setdefault(key, []).append(Event(*event))
        settled, waiting, wakes = [], {}, []
        for key, events in by_key.items():
            events.sort(key=lambda e: e[:4])
            rows, events, wake = settle(events, before, until)
            settled += [{**row, "key": key} for row in rows]
            if events:
                waiting[key] = events
                wakes.append(min([e.t_us for e in events if e.t_us >= until] + ([wake] if wake is not None else []), default=events[-1].t_us))
        if waiting:
            state.update((until, json.dumps(list(waiting.items()))))
            state.setTimeoutTimestamp(max(min(wakes), until) // 1000 + 1)
        else:
            state.remove()
        # one row without a time, so that an empty snapshot replaces the one before as well
        rows = chain(settled, [{"kind": WAITING}], ({"kind": WAITING, "key": key, **e._asdict()} for key, events in waiting.items() for e in events))
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pd.DataFrame(some, columns=_COLUMNS).assign(part=group[0]).astype(
                {"t_us": "Int64", "rank": "Int32", "msg_partition": "Int32", "msg_offset": "Int64", "end_us": "Int64", "times": "Int32"})

    return update


def settled_stream(events: DataFrame, settle: Settle, path: str, checkpoint: str, publish: Callable[[DataFrame, int], None] | None = None,
                   trigger: dict | None = None):
    """Start the stream over events with the columns EVENTS.  Each micro-batch writes its rows below path and then publishes from them.

    A batch that is replayed after a stop replaces its own rows.
    """
    spark = events.sparkSession
    found = events.groupBy("part").applyInPandasWithState(_updates(settle), ROWS, "until long, events string", "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if publish:
            publish(spark.read.schema(ROWS).parquet(f"{path.rstrip('/')}/batch_id={batch_id}"), batch_id)

    writer = found.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def settled_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.schema(f"{ROWS}, batch_id long").parquet(path).where(F.col("kind") == kind)


def waiting_events(spark: SparkSession, path: str) -> DataFrame:
    """What the newest snapshot of every part holds."""
    rows = settled_rows(spark, path, WAITING)
    newest = rows.groupBy("part").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["part", "batch_id"]).where(F.col("t_us").isNotNull())
