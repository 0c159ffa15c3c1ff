"""Command line: ``python -m logwarden QUERY DATA_DIR [OUTPUT_DIR]``.

Runs one query over the tables in DATA_DIR and prints the first rows, or writes the whole
result as Parquet to OUTPUT_DIR. Jobs that write (sinks, streams, checkpoints) use the
session's ``spark.checkpoint.dir``, which must name a folder shared by all executors.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from .catalog import QUERIES


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in QUERIES:
        print(__doc__)
        print("queries:", ", ".join(sorted(QUERIES)))
        return 2
    name, data_dir = argv[0], argv[1]
    spark = SparkSession.builder.appName(f"logwarden-{name}").getOrCreate()
    result = QUERIES[name](spark, data_dir)
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
