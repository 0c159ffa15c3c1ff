"""Named access to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..config import DEFAULT_CONFIG, DetectionConfig
from ..operators.detect import matching_types
from ..schemas import ALERT_LOG_SCHEMA, COUNTERS_SCHEMA, PROFILES_SCHEMA
from ..session import fresh_dir, table_path
from ..sources.csv_logs import read_log_lines
from ..sources.messages import matched_log, read_messages, tolerant_hits, tolerant_log

#: What the detectors read of a log record.
DETECTION_COLUMNS = (
    "partition", "offset", "timestamp", "source_ip", "dest_ip", "protocol", "action",
    "bytes_transferred", "user_agent", "request_path",
)


class Tables:
    """The landed topic, raw CSV lines and stored result tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("log_messages"))

    def tolerant(self, with_broker_time: bool = False) -> DataFrame:
        return tolerant_log(self.messages(), with_broker_time)

    def hits(self, found: Column, *columns: str) -> DataFrame:
        """What ``found`` holds for the records of the tolerant log, with some of their fields."""
        return tolerant_hits(self.messages(), found, *columns)

    def shared_tolerant(self, with_broker_time: bool = False) -> DataFrame:
        """The detectors' columns of the tolerant log, written once to the checkpoint folder.

        For plans that read the log several times (the three detectors of a union): the topic
        is scanned and parsed once, and each reader scans only the Parquet columns it uses.
        """
        path = fresh_dir(self.spark, "cleaned_log")
        columns = [*DETECTION_COLUMNS, *(["broker_time"] if with_broker_time else [])]
        self.tolerant(with_broker_time).select(*columns).write.parquet(path)
        return self.spark.read.parquet(path)

    def shared_matched(self, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
        """Like ``shared_tolerant``, with the alert types each record matches in place of its texts.

        The detectors take them from the column ``matched``. User agents and request paths, most of a
        record, are searched as the topic is parsed and neither shuffled nor written.
        """
        path = fresh_dir(self.spark, "matched_log")
        columns = [name for name in DETECTION_COLUMNS if name not in ("user_agent", "request_path")]
        matched_log(self.messages(), matching_types(config.families), *columns).write.parquet(path)
        return self.spark.read.parquet(path)

    def log_lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.path("log_lines"))

    def ip_counters(self) -> DataFrame:
        return self.spark.read.schema(COUNTERS_SCHEMA).parquet(self.path("ip_counters"))

    def ip_profiles(self) -> DataFrame:
        return self.spark.read.schema(PROFILES_SCHEMA).parquet(self.path("ip_profiles"))

    def alert_log(self) -> DataFrame:
        return self.spark.read.schema(ALERT_LOG_SCHEMA).parquet(self.path("alert_log"))

    def watch_rules(self) -> DataFrame:
        return self.spark.read.parquet(self.path("watch_rules"))
