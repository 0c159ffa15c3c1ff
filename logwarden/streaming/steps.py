"""What a streaming job knows between micro-batches, as small tables.

Every step reads the tables its predecessor left and writes its own. A step thus costs as much as
its new records and what is still open, however long the job has run, and a repeated step replaces
its own output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROGRESS_SCHEMA = "partition int, arrived timestamp, until timestamp"


@dataclass(frozen=True)
class Steps:
    """The step tables under ``root``, and which topic partitions are waited for.

    A time has passed once all ``topic_partitions`` have brought a later message. With
    ``idle_seconds`` a partition whose last message is that much older than the newest one is not
    waited for; without either nothing passes.
    """

    spark: SparkSession
    root: str
    topic_partitions: int | None = None
    idle_seconds: int | None = None

    def read(self, table: str, schema: str, step: int | None) -> DataFrame:
        if step is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/step={step}")

    def write(self, rows: DataFrame, table: str, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/step={step}")

    def latest(self, table: str, schema: str, *steps: int) -> int | None:
        """The first of ``steps`` that has been written."""
        for step in steps:
            try:
                self.read(table, schema, step)
                return step
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return None

    def last(self) -> int | None:
        """The last step of all."""
        self.spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").parquet(f"{self.root}/progress/step=-1")
        written = self.spark.read.schema(f"{PROGRESS_SCHEMA}, step int").parquet(f"{self.root}/progress")
        return written.agg(F.max("step")).first()[0]

    def advance(self, batch: DataFrame, step: int, before: int | None) -> tuple[DataFrame, dt.datetime | None]:
        """The records of a micro-batch that still count, and the time that has passed with it.

        Only a partition that was not waited for can bring records from before the time already
        passed. They are set aside in the table ``late``.
        """
        progress = self.read("progress", PROGRESS_SCHEMA, before)
        passed = progress.agg(F.max("until")).first()[0]
        late = F.lit(False) if passed is None else F.col("broker_time") < F.lit(passed)
        self.write(batch.filter(late), "late", step)
        now = batch.select("partition", F.col("broker_time").alias("arrived"))
        reached = progress.select("partition", "arrived").unionByName(now).groupBy("partition").agg(F.max("arrived").alias("arrived"))
        # One row per topic partition.
        arrived = [row["arrived"] for row in reached.select("arrived").collect()]
        if self.idle_seconds is not None and arrived:
            newest = max(arrived)
            complete, arrived = True, [a for a in arrived if newest - a <= dt.timedelta(seconds=self.idle_seconds)]
        else:
            complete = self.topic_partitions is not None and len(arrived) >= self.topic_partitions
        until = max(filter(None, (passed, min(arrived) if complete and arrived else None)), default=None)
        self.write(reached.withColumn("until", F.lit(until).cast("timestamp")), "progress", step)
        return batch.filter(~late), until
