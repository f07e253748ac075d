"""Spark session settings shared by the jobs."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic, AQE for
# runtime coalescing and skew splitting, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go with the DataFrames that need them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Plans of the request-answering jobs print to tens of MB; bound the text
    # the driver builds for each execution and re-plan.
    "spark.sql.maxPlanStringLength": "1000000",
}


def get_session(app: str = "zonewise", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it.  A session on
    one machine that names none gets a temporary folder; on a cluster that is an
    error, because a machine-local folder does not survive the loss of an
    executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir is not set on this session")
        path = tempfile.mkdtemp(prefix="zonewise-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, where it survives the loss of executors."""
    path = checkpoint_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(path)
    return df.checkpoint()


#: For each open temporary_tables, the folders that written() has made within.
_temporary: list[list[str]] = []


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: every later job reads the same rows, however it splits them."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    if _temporary:
        _temporary[-1].append(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Removes, at its end, the tables that ``written`` has made within.  Those taken off the list stay."""
    made: list[str] = []
    _temporary.append(made)
    try:
        yield made
    finally:
        _temporary.remove(made)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
