"""A key holding a third of all rows must not land in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from linewright.functions import utf16_order_key
from linewright.operators import number_rows
from linewright.plans import pairs


def pair_rows(spark):
    # Made-up pairs: one identical pair makes up a third of the lines.
    rows = [(i, "hot\t1") for i in range(1000)] + [(1000 + i, f"k{i % 97}\t{i}") for i in range(2000)]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def partition_shares(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes), len(sizes)


def test_hot_pair_is_spread_over_ranges(spark):
    keyed = pairs.pairs(pair_rows(spark)).withColumn("_key", utf16_order_key("first"))
    spread = number_rows(keyed, ["_key", "second", "line_id"], partitions=8)
    share, used = partition_shares(spread)
    assert used >= 6 and share < 0.25
    lumped = number_rows(keyed, ["_key", "second"], partitions=8)
    assert partition_shares(lumped)[0] >= 1 / 3


def test_pair_sort_numbers_the_hot_pair_contiguously(spark):
    rows = pairs.pair_sort(pair_rows(spark)).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 3001))
    hot = [r.pos for r in rows if r.first == "hot"]
    assert hot == list(range(hot[0], hot[0] + 1000))
