"""Run a function over Arrow slices of a table and add what it computes as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zonewise.llm.bytetext import slices


def add_columns(docs: DataFrame, compute: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]], fields: str, *,
                text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns named in keep (default: all), then the computed ones.

    compute() runs once in each task and returns a function from a slice of a
    few megabytes of text to one array for each of fields (a DDL string).  A
    column of docs with the name of a computed one gives way to it; the
    computed text itself may be replaced in that way.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    source = docs.select(*dict.fromkeys([*kept, text]))
    schema = StructType([*(source.schema[c] for c in kept), *new.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *function(part)], names)

    return source.mapInArrow(run, schema)
