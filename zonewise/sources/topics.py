"""Topics as sources and sinks, for batch and streaming.

A topic is read either from Kafka (``format="kafka"``) or from a folder of
files holding the same four columns the Kafka source gives (partition,
offset, broker time, text value).  Messages are published as JSON text, with
every replica acknowledging each write and no message key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions import json_fields
from zonewise.sources.tables import TOPIC_SCHEMA, table_path


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("payload"))


def read_topic(spark: SparkSession, topic: str, fmt: str = "parquet", path: str | None = None,
               options: dict | None = None) -> DataFrame:
    """A whole topic as a batch table, from the earliest offset."""
    options = options or {}
    json_fields.allow_repeated_names(spark)
    if fmt == "kafka":
        r = spark.read.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        return _from_kafka(r.options(**options).load())
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).options(**options).load(path)


def read_topic_stream(spark: SparkSession, topic: str, fmt: str = "parquet", path: str | None = None,
                      options: dict | None = None) -> DataFrame:
    """A topic as a stream from the earliest offset (Kafka), or new files in ``path``."""
    options = options or {}
    json_fields.allow_repeated_names(spark)
    if fmt == "kafka":
        r = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        return _from_kafka(r.options(**options).load())
    return spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**options).load(path)


def topic_table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A topic table as a stream.  Its path goes in as a pattern, since a stream's plain path must be a folder."""
    return read_topic_stream(spark, name, path=table_path(base, name) + "*")


def publish(df: DataFrame, value: Column, topic: str, fmt: str = "kafka", path: str | None = None,
            options: dict | None = None) -> None:
    """Write each row's JSON ``value`` to a topic (batch)."""
    out = df.select(value.cast("string").alias("value"))
    if fmt == "kafka":
        out.write.format("kafka").option("topic", topic).option("kafka.acks", "all").options(**(options or {})) \
           .save()
    else:
        out.write.mode("append").format("text").save(path)
