"""Usage groups of phones: learned once by k-means, stored as a small table, used for later logs too.

A phone's position is the logarithm of one plus its requests, bytes sent and bytes
received.  A distance between positions counts each of the three in standard
deviations over the phones that the groups were learned from.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.plans import traffic
from linewright.session import materialize

MEASURES = ("requests", "up_bytes", "down_bytes")
GROUPS = 5
# k-means can settle in a poor division, so the best of several starts counts.
STARTS = 8
GROUP_COLUMNS = "segment int, " + ", ".join(f"{m}_center double, {m}_spread double" for m in MEASURES)


def phone_usage(flow_lines: DataFrame) -> DataFrame:
    """phone, requests, up_bytes, down_bytes over its typed records, re-sent ones included."""
    return traffic.flow_records(flow_lines).groupBy("phone").agg(
        F.count(F.lit(1)).alias("requests"),
        F.try_sum("up_count_flow").alias("up_bytes"),
        F.try_sum("down_count_flow").alias("down_bytes"),
    )


def _position(measure: str) -> Column:
    """Negative sums count as zero, and so do sums that left 64 bits."""
    return F.log1p(F.greatest(F.coalesce(F.col(measure), F.lit(0)), F.lit(0)).cast("double"))


def learn_groups(usage: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """One row per group: its number, and its center and the spread of all phones in each measure.

    Groups are numbered by the mean bytes of their phones, ascending.  Where the phones have
    no more than ``groups`` different positions, each position is a group.
    """
    spark = usage.sparkSession
    usage = materialize(usage)
    spread = usage.agg(*[F.stddev_pop(_position(m)).alias(m) for m in MEASURES]).first()
    if spread[0] is None:
        return spark.createDataFrame([], GROUP_COLUMNS)
    # A measure that is the same for all phones parts none of them, whatever it is divided by.
    scale = {m: spread[m] or 1.0 for m in MEASURES}
    positions = usage.select(*[_position(m).alias(m) for m in MEASURES])
    centers = [tuple(row) for row in positions.distinct().limit(groups + 1).collect()]
    if len(centers) > groups:
        scaled = positions.select(*[(F.col(m) / scale[m]).alias(m) for m in MEASURES])
        centers = [tuple(c * scale[m] for c, m in zip(center, MEASURES)) for center in _best_centers(scaled, groups, starts)]

    unnumbered = [(i, *[v for c, m in zip(center, MEASURES) for v in (float(c), scale[m])]) for i, center in enumerate(centers)]
    found = spark.createDataFrame(unnumbered, GROUP_COLUMNS)
    total = sum(F.coalesce(F.col(m), F.lit(0)).cast("double") for m in ("up_bytes", "down_bytes"))
    means = assign_groups(usage, found).groupBy("segment").agg(F.avg(total).alias("mean")).orderBy("mean", "segment").collect()
    number = {row.segment: i for i, row in enumerate(means, 1)}
    return spark.createDataFrame([(number[row[0]], *row[1:]) for row in unnumbered if row[0] in number], GROUP_COLUMNS)


def _best_centers(scaled: DataFrame, groups: int, starts: int) -> list:
    # Needs numpy, which the other jobs do without.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(scaled).select("features").persist()
    try:
        models = [KMeans(k=groups, seed=seed, maxIter=200, tol=1e-5, initSteps=5).fit(points) for seed in range(starts)]
        return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    finally:
        points.unpersist()


def assign_groups(usage: DataFrame, groups: DataFrame) -> DataFrame:
    """phone, segment, requests, up_bytes, down_bytes: every phone in the stored group nearest to it.

    ``groups`` is what :func:`learn_groups` returned, a handful of rows; ``usage`` may come from any log.
    """
    rows = groups.collect()
    if not rows:
        return usage.select("phone", F.lit(None).cast("int").alias("segment"), *MEASURES)
    distances = [
        F.struct(
            reduce(add, [F.pow((_position(m) - F.lit(g[f"{m}_center"])) / F.lit(g[f"{m}_spread"]), 2.0) for m in MEASURES]).alias("d"),
            F.lit(g["segment"]).alias("segment"),
        )
        for g in rows
    ]
    return usage.select("phone", F.array_min(F.array(*distances))["segment"].alias("segment"), *MEASURES)
