"""Encoding log records as keyed messages, publishing them and reading the topic back.

A deployment with the Kafka connector on its classpath writes to and reads from a real
topic (``format("kafka")``). Where there is none, a folder stands in for the topic: one
sub-folder per topic partition, in the same key/value/partition layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LOG_FIELDS
from ..schemas import MESSAGE_SCHEMA


def encode_messages(records: DataFrame, carry: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Each record as a message: UTF-8 source address as key, a flat JSON object as value.

    The JSON holds exactly the ten field names, NULL fields written as JSON null, so parsing
    the value gives the record back unchanged.
    """
    value = F.to_json(F.struct(*[F.col(n) for n in LOG_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(
        *carry,
        F.encode(F.col("source_ip"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def topic_partition(key, partitions: int):
    """Partition of a keyed message: equal keys always land in the same partition."""
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


def publish_to_folder(
    messages: DataFrame,
    folder: str,
    partitions: int = 8,
    order_by: tuple[str, ...] = ("file_name", "line_no"),
) -> None:
    """Write keyed messages to a folder standing in for the topic, and return once flushed.

    Messages are spread over tasks by (topic partition, source file), so one busy key does
    not put a whole topic partition in one task, and each file's messages stay in line order
    inside every topic partition. The write is a single job that commits atomically, which is
    the folder's equivalent of a producer flush.
    """
    keyed = messages.withColumn("partition", topic_partition(F.col("key"), partitions))
    spread = keyed.repartition("partition", order_by[0]).sortWithinPartitions(
        "partition", *order_by
    )
    spread.write.mode("errorifexists").partitionBy("partition").parquet(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write keyed messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a topic folder, with the partition each landed in."""
    return spark.read.schema("key binary, value binary, file_name string, line_no bigint, partition int").parquet(folder)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """The topic as a stream (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return reader.load()


def landed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """Landed message files in a folder as a stream, in the topic's message schema.

    New files are picked up as they land; ``max_files_per_trigger`` caps each micro-batch
    the way a per-trigger offset cap does on a topic. A landing of few large files is read
    by few tasks; ``spread`` hash-distributes the messages by id over that many tasks
    before any parsing (a topic with many partitions needs no spread).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if spread:
        stream = stream.repartition(spread, "partition", "offset")
    return stream


def landed_partitions(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> int:
    """How many topic partitions the landed message files in a folder hold."""
    landed = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)
    return landed.select("partition").distinct().count()
