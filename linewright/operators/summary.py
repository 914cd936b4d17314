"""Grouped summaries, global extremes and a keyed spotlight report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregate: one row per key, one column per named aggregate expression.

    Spark plans this as a partial aggregate in every task and a final one after
    the shuffle, so a key holding a large share of the rows is collapsed before
    it moves.
    """
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def exact_mean(total: Column, rows: Column, nan_flag: Column) -> Column:
    """Mean from an exact (decimal) total and a row count, as a double; NaN when flagged.

    Summing exact decimals keeps the mean independent of row order and
    partitioning; the double is formed once, from the exact total.
    """
    mean = total.cast("double") / rows.cast("double")
    return F.when(nan_flag, F.lit(float("nan"))).otherwise(mean)


def extremes(
    df: DataFrame,
    cols: Sequence[str],
    seeds: Mapping[str, tuple[object, object]] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row with ``max_<c>`` and ``min_<c>`` for every column; NaN values are ignored.

    With ``by`` there is one row per value of those columns.

    With ``seeds`` = {column: (max_start, min_start)} each maximum starts at
    ``max_start`` and each minimum at ``min_start``, so the results are clamped
    to those values and an empty input yields the seeds themselves.
    """
    out = []
    for c in cols:
        value = F.col(c)
        kind = dict(df.dtypes)[c]
        clean = F.when(~F.isnan(value), value) if kind in ("double", "float") else value
        hi, lo = F.max(clean), F.min(clean)
        if seeds and c in seeds:
            start_hi, start_lo = seeds[c]
            hi = F.greatest(F.lit(start_hi).cast(kind), hi)
            lo = F.least(F.lit(start_lo).cast(kind), lo)
        out += [hi.alias(f"max_{c}"), lo.alias(f"min_{c}")]
    return df.groupBy(*by).agg(*out)


def spotlight(df: DataFrame, key: str, values: Sequence[str], name: str = "pos") -> DataFrame:
    """Rows whose key is one of ``values``, numbered by the position of the key in ``values``.

    An absent key yields no row.  ``values`` is a short literal list, so this is
    a filter, not a join.
    """
    wanted = F.array(*[F.lit(v) for v in values])
    picked = df.filter(F.col(key).isin(list(values)))
    return picked.select(F.array_position(wanted, F.col(key)).cast("int").alias(name), *df.columns)
