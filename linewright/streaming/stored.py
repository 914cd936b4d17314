"""A table of one row per key, kept current by a stream as plain Parquet.

Each micro-batch of an ``update``-mode streaming aggregate holds the full
current value of every key it touched.  It is written to one folder per batch
number, ``<root>/batch_id=<n>``, so a batch costs work in proportion to the
batch, and one that Spark replays after a failure overwrites itself.  Reading
takes the newest row of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


class KeyedTable:
    """The newest row of every key, stored under ``root``; ``keys`` are the key columns."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch; this is a ``foreachBatch`` function."""
        batch.write.mode("overwrite").parquet(f"{self.root}/{BATCH}={batch_id}")

    def read(self) -> DataFrame | None:
        """The current table, or None while nothing is stored."""
        try:
            stored = self.spark.read.parquet(self.root)
        except AnalysisException:
            return None
        values = [c for c in stored.columns if c not in self.keys and c != BATCH]
        newest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
        return newest.select(*self.keys, "_row.*")
