"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import Scratch, running_totals

ROW_OVERHEAD = 16


def balanced_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Put every row into one of ``shards`` contiguous runs of nearly equal size.

    Rows are ordered by a hash of their text, so equal texts stand together.
    Per-partition byte totals give every row its place on the line from 0 to
    the total size, and the line is cut at equal targets.  Equal texts move
    across a cut together and share one shard, unless they fill more than half
    a shard; then they are divided like other rows, because keeping them
    together would unbalance the shards.

    Returns id_col, size (UTF-8 bytes plus 16 for the row), text_crc32, shard
    (0 to shards - 1), slot (0, 1, ... inside the shard) and ``keep_cols``.  A null text has no
    bytes, a null id is kept, repeated rows each get a slot, and an empty table
    gives no rows.  Other columns of ``docs`` are not used.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD).alias("_size"),
        F.crc32(text.cast("binary")).alias("_crc"),
        F.xxhash64(text).alias("_hash"),
        F.lit(1).cast("bigint").alias("_one"),
        F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep_cols)), F.lit(0).alias("k")).alias("_kept"),
    )
    key = ["_hash", "_crc", "_size"]
    scratch = Scratch(docs.sparkSession)
    placed = scratch.store(running_totals(rows, [*key, "_id"], {"_before": "_size", "_rank": "_one"}))
    total = placed.agg(F.sum("_size")).first()[0] or 1
    groups = scratch.store(
        placed.groupBy(*key)
        .agg(F.min("_before").alias("_start"), F.count(F.lit(1)).alias("_copies"))
        .filter("_copies > 1")
        .withColumn("_bytes", F.col("_copies") * F.col("_size"))
        .filter(F.col("_bytes") * 2 * shards <= total)
    )
    # The middle of a row, or of its group, decides the shard, in whole numbers.
    start = F.coalesce("_start", "_before")
    length = F.coalesce("_bytes", "_size")
    sharded = (
        placed.join(groups, key, "left")
        .withColumn("_twice", (2 * start + length) * shards)
        .withColumn("_shard", F.expr(f"_twice div {2 * total}").cast("int"))
    )
    firsts = sharded.groupBy("_shard").agg(F.min("_rank").alias("_first"))
    return sharded.join(F.broadcast(firsts), "_shard").select(  # one row per shard
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        F.col("_crc").alias("text_crc32"),
        F.col("_shard").alias("shard"),
        (F.col("_rank") - F.col("_first")).alias("slot"),
        *(F.col(f"_kept.k{i}").alias(c) for i, c in enumerate(keep_cols)),
    )
