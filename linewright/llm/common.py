"""Shared pieces of the corpus operators: word and text expressions, stored intermediate tables, running totals."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.session import materialize, require_checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of a text as bytes of terms, which are runs of ASCII letters (lower-cased) and characters beyond ASCII; all else is a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# monotonically_increasing_id() holds the partition index above this bit.
_ROW_BITS = 33


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())


def words_of(text: Column) -> Column:
    """The words (runs without ASCII white space) of a text as an array; [''] if it has none."""
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")


class Scratch:
    """Intermediate tables of one run, written to the session's shared checkpoint folder.

    A stored table is read back from files that every executor reaches, so a
    lost executor costs no recomputation.  ``drop`` removes a table that this
    object wrote itself, once nothing reads it any more.
    """

    def __init__(self, spark) -> None:
        self._spark = spark
        self._root = f"{require_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._count = 0
        self._paths: dict[int, str] = {}

    def folder(self, name: str) -> str:
        """A folder of this run's own for files that tasks write themselves."""
        return f"{self._root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._root}/{self._count}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(stored)))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def running_totals(df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, str]) -> DataFrame:
    """Add, for each ``{new column: measure column}``, the measure's sum over all earlier rows in ``order_by``.

    Rows are range-partitioned on the order keys and stored once; each
    partition's totals give its starting value, and a window inside the
    partition adds the rest.  Only one row per partition is ever gathered.
    """
    located = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _ROW_BITS))
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = located.groupBy("_part").agg(*(F.sum(m).alias(f"_{name}") for name, m in measures.items()))
    starts = totals.select(
        "_part", *(F.coalesce(F.sum(f"_{n}").over(earlier.orderBy("_part")), F.lit(0)).alias(f"_{n}") for n in measures)
    )
    inside = earlier.partitionBy("_part").orderBy("_row")
    within = located.select("*", *(F.coalesce(F.sum(m).over(inside), F.lit(0)).alias(n) for n, m in measures.items()))
    # One row per partition: the broadcast is bounded by the partition count.
    return within.join(F.broadcast(starts), "_part").select(
        *df.columns, *((F.col(n) + F.col(f"_{n}")).alias(n) for n in measures)
    )
