"""One typed history of the records on the topic and of those that only log files have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LOG_FIELDS
from ..functions.parsing import bytes_to_long, parse_time_tolerant, utc_day

HISTORY_SCHEMA = (
    "origin string, partition int, offset bigint, file_name string, line_no bigint, event_time timestamp, event_date date, "
    "source_ip string, dest_ip string, protocol string, action string, threat_label string, log_type string, bytes bigint, "
    "user_agent string, request_path string"
)


def _digest() -> Column:
    """Equal for records with the same text in all ten fields; NULL differs from any text."""
    return F.sha2(F.to_json(F.struct(*LOG_FIELDS), {"ignoreNullFields": "false"}), 256)


def unpublished(file_records: DataFrame, message_records: DataFrame) -> DataFrame:
    """File records whose ten fields no message has. Digests cross the network, not the fields."""
    published = message_records.select(_digest().alias("_digest"))
    return file_records.withColumn("_digest", _digest()).join(published, "_digest", "left_anti").drop("_digest")


def log_history(message_records: DataFrame, file_records: DataFrame) -> DataFrame:
    """All usable message records, and the usable file records that were never published.

    Both inputs have the ten fields as text, with what names a record: (partition, offset) or
    (file_name, line_no). Records whose time cannot be read are left out.
    """
    fields = [name for name in LOG_FIELDS if name not in ("timestamp", "bytes_transferred")]
    columns = [part.split()[0] for part in HISTORY_SCHEMA.split(", ")]

    def typed(records: DataFrame, origin: str, *names: str) -> DataFrame:
        return records.select(
            F.lit(origin).alias("origin"), *names, parse_time_tolerant(F.col("timestamp")).alias("event_time"),
            *fields, bytes_to_long(F.col("bytes_transferred")).alias("bytes"),
        )

    topic = typed(message_records, "topic", "partition", "offset")
    files = typed(unpublished(file_records, message_records), "file", "file_name", "line_no")
    both = topic.unionByName(files, allowMissingColumns=True).filter("event_time IS NOT NULL")
    return both.withColumn("event_date", utc_day(F.col("event_time"))).select(*columns)
