"""Kafka adapters: read a topic as envelope rows, write keyed records to a topic.

These use Spark's Kafka connector (``spark-sql-kafka``), which must be on the
classpath; the rest of the library only needs the envelope columns, so a
Kafka stream can be passed to any streaming job in place of a folder path.
Untested here: no connector or broker is available in this environment.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schemas import ENVELOPE


def starting_offsets(topic: str, start_offsets: Mapping[int, int] | None) -> str:
    """Kafka ``startingOffsets`` for per-partition start positions (earliest when none)."""
    if not start_offsets:
        return "earliest"
    return json.dumps({topic: {str(p): int(o) for p, o in start_offsets.items()}})


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True,
               start_offsets: Mapping[int, int] | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic as envelope rows: key and value cast to strings, nothing decoded."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets(topic, start_offsets)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp").select(*ENVELOPE.fieldNames())


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str | None = None):
    """Write rows with ``key`` and ``value`` string columns to a topic (batch, or a stream given a checkpoint).

    Kafka writes are at least once; consumers dedupe on the ids in the payload.
    """
    out = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint_dir).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None
