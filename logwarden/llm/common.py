"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

#: A lookup side with at most this many rows is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 100_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a double in [0, 1), from its upper 53 bits."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def join_lookup(rows: DataFrame, lookup: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a lookup table whose size is counted first.

    ``lookup`` should be cheap to count (checkpointed, or a small aggregate). Up to
    BROADCAST_ROWS rows it is broadcast, so a hot key in ``rows`` is not shuffled at all;
    beyond that Spark shuffles both sides and splits skewed partitions at run time.
    """
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(lookup) if small else lookup, condition, how)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal ``keys`` from batches sorted by them, each as one batch.

    Only one run is held at a time, besides the batch being read.
    """
    waiting: list[pa.RecordBatch] = []

    def key_of(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(name)[row].as_py() for name in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows - 1, bool)
        for name in keys:
            column = batch.column(name).to_numpy(zero_copy_only=False)
            change |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        if waiting and key_of(waiting[-1], -1) != key_of(batch, 0):
            yield pa.concat_batches(waiting)
            waiting = []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            waiting.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.concat_batches(waiting)
                waiting = []
    if waiting:
        yield pa.concat_batches(waiting)
