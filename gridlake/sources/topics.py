"""Readers for change topics.

A change topic is a table of broker messages with the columns ``key``
(binary), ``value`` (binary, NULL for a tombstone), ``topic``, ``partition``,
``offset`` and ``timestamp`` (broker append time).  Offline, a topic is a
Parquet table named after its source table (``cdc_telemetry`` for
``iot_telemetry``) inside a folder; online it is a Kafka topic read by Spark's
Kafka source, which yields the same columns.

Every reader returns the topic in full, from the earliest retained message,
and selects only the message columns, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlake.entities import FACT, Entity, entity as lookup

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def _resolve(ent: Entity | str) -> Entity:
    return lookup(ent) if isinstance(ent, str) else ent


def topic_path(topics_dir: str, ent: Entity | str) -> str:
    """Location of a topic's table inside a folder of topic tables."""
    ent = _resolve(ent)
    base = topics_dir.rstrip("/")
    plain = f"{base}/{ent.topic_table}.parquet"
    if "://" in base or os.path.exists(plain):
        return plain
    return f"{base}/{ent.topic_table}"


def read_topic(spark: SparkSession, topics_dir: str, ent: Entity | str, spread: bool | None = None) -> DataFrame:
    """Read one change topic in full from a folder of topic tables.

    Decoding JSON is CPU-bound, and a topic stored as one small file scans as a
    single task.  With ``spread`` such a topic (fewer than two scan partitions a
    core) is dealt over all cores before decoding.  A large topic already scans
    as many partitions and is never reshuffled.  By
    default only fact topics are spread; dimension topics are small by nature.
    """
    ent = _resolve(ent)
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path(topics_dir, ent)).select(*MESSAGE_COLUMNS)
    if spread is None:
        spread = ent.model == FACT
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Deal messages evenly over all cores unless their scan has at least two partitions a core.

    A file's row group is read by one task, however many partitions the file is cut into, so
    with fewer partitions most may be empty.  Messages are dealt by their place in the topic.
    Sessions without access to partition counts (Spark Connect) leave the frame as it is.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(max(cores, partitions), "offset", "partition", "timestamp") if partitions < 2 * cores else df


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a bounded batch, from ``starting_offsets`` to its current end.

    Needs the spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def stream_topic(
    spark: SparkSession,
    topics_dir: str,
    ent: Entity | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder-backed topic as a stream; each new file is new messages."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_path(topics_dir, ent)).select(*MESSAGE_COLUMNS)


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream.  The defaults start at the earliest offset
    and fail when the broker has lost offsets; a live tail passes ``latest`` and
    ``False``.  Needs the spark-sql-kafka package on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*MESSAGE_COLUMNS)
