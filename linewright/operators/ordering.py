"""Total orders, rankings, top-k and global row numbers.

Every ordering here is total: callers pass tie-breakers so that a ranking is
repeatable.  Row numbers over a whole table are assigned without funnelling the
rows through one task: the rows are range-partitioned on the order keys, each
partition is sorted locally, and each row's number is its index inside its
partition plus the number of rows in all earlier partitions.  The only data
gathered in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.session import materialize

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's index within its partition in the low 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(keys: Sequence[Column | str]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Ascending (or as given) total sort that keeps duplicates."""
    return df.orderBy(*_cols(keys))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "pos",
    partitions: int | None = None,
    type_name: str = "bigint",
) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``, computed in parallel.

    The range-partitioned, locally sorted rows are checkpointed once to the
    session's shared checkpoint folder, so the per-partition counts and the
    rows they number come from the same materialized partitions, and a lost
    executor cannot change them.  Without ``partitions`` adaptive execution
    sizes the range partitions (it only merges neighbouring ranges, so the
    order holds).  Rows that tie on every key get consecutive numbers in an
    unspecified order; add a unique key to spread a key that repeats across
    a large share of the rows.
    """
    keys = _cols(order_by)
    columns = df.columns
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    located = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    located = materialize(located)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = located.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the broadcast is bounded by the partition count.
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = located.join(F.broadcast(starts), part == starts["_part"])
    pos = (F.col("_start") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast(type_name)
    return numbered.select(pos.alias(name), *columns)


def rank_descending(
    df: DataFrame,
    by: Column | str,
    tiebreak: Sequence[Column | str] = (),
    name: str = "pos",
    nulls_last: bool = True,
) -> DataFrame:
    """Every row, numbered by ``by`` descending and then by the tie-breakers ascending."""
    c = F.col(by) if isinstance(by, str) else by
    first = c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return number_rows(df, [first, *_cols(tiebreak)], name=name)


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int = 10,
    name: str = "pos",
    type_name: str = "int",
) -> DataFrame:
    """The first ``k`` rows in the given order, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, never a full sort.  The numbering window
    then runs over those ``k`` rows only.
    """
    keys = _cols(order_by)
    head = df.orderBy(*keys).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*keys)).cast(type_name).alias(name), *df.columns)
