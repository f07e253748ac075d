"""Table sinks: append-only tables and upserted tables keyed by a column set.

Without a transactional table format on the classpath, an upserted table is
kept as one folder per micro-batch (``batch_id=N``).  Writing a batch
overwrites only its own folder, so a batch replayed after a restart replaces
itself instead of adding twice; reading resolves each key to the row of its
newest batch.  With Delta or Iceberg available, ``MERGE INTO`` does the same.

``compact`` merges all batches before a given one into a snapshot, so a reader
touches the newest snapshot and the batches after it only.  A snapshot counts
once its job has committed (its folder then holds ``_SUCCESS``): readers see the
old state or the new one, never half of it.  Folders that a snapshot replaces
are left for the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOTS = "_snapshots"  # the underscore hides the folder from plain reads of the table
#: Micro-batches between two snapshots of a table.
COMPACT_EVERY = 50

#: Merges rows of several batches (with their batch_id) into fewer rows of the same columns.
Merge = Callable[[DataFrame], DataFrame]


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch of an upserted table, idempotently."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def _committed(spark: SparkSession, folder: str) -> list[int]:
    """The numbers N of the folders ``batch_id=N`` in ``folder`` whose job has committed."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place, "batch_id=*/_SUCCESS"))
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def read_batches(spark: SparkSession, path: str, before: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The rows of the newest snapshot and of the batches after it, with their batch_id; only batches ``before`` one if given."""
    path = path.rstrip("/")
    snapshots, batches = ([n for n in _committed(spark, folder) if before is None or n < before] for folder in (f"{path}/{SNAPSHOTS}", path))
    after = [f"{path}/batch_id={n}" for n in batches if not snapshots or n > snapshots[-1]]
    parts = [spark.read.format(fmt).load(f"{path}/{SNAPSHOTS}/batch_id={snapshots[-1]}/")] if snapshots else []
    if after or not parts:
        parts.append(spark.read.format(fmt).option("basePath", path).load(after or path).withColumn("batch_id", F.col("batch_id").cast("long")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def newest_rows(keys: Sequence[str]) -> Merge:
    """Per key, the row of the newest batch."""
    def merge(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")

    return merge


def compact(spark: SparkSession, path: str, batch_id: int, merge: Merge, every: int = COMPACT_EVERY, fmt: str = "parquet") -> None:
    """Write a snapshot of all batches before ``batch_id``, if it is the turn of one.

    To be called while ``batch_id`` is being written: those before it are then
    complete and are not replayed any more.
    """
    if batch_id and batch_id % every == 0:
        rows = merge(read_batches(spark, path, before=batch_id, fmt=fmt))
        rows.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{SNAPSHOTS}/batch_id={batch_id - 1}")


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """The current rows of an upserted table: per key, the row of the newest batch."""
    return newest_rows(keys)(read_batches(spark, path, fmt=fmt)).drop("batch_id")
