"""Row-quality operators: fill, drop, require, deduplicate, and audit what was removed.

They work on named columns, or on the ``fields`` array of a split line, so the
same rules apply to typed tables and to raw delimited text.  Audits are plain
aggregates, so they give the same counts at any parallelism and need no
driver-side counters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.functions import count_empty


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each listed column with its default (NaN is not NULL and stays)."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in defaults.items()})


def sparse_keep(fields: Column | str, max_empty: int = 3) -> Column:
    """Keep rule of :func:`drop_sparse_rows`: at most ``max_empty`` zero-length fields."""
    return count_empty(fields) <= max_empty


def drop_sparse_rows(df: DataFrame, fields: Column | str, max_empty: int = 3) -> DataFrame:
    """Keep rows with at most ``max_empty`` empty fields.

    ``fields`` is a split line whose trailing empties are already dropped, so
    trailing gaps never count.
    """
    return df.filter(sparse_keep(fields, max_empty))


def present_keep(values: Sequence[Column | str]) -> Column:
    """Keep rule of :func:`require_fields`: every value non-NULL and of non-zero length."""
    rule = F.lit(True)
    for v in values:
        rule = rule & (F.length(F.coalesce(_col(v), F.lit(""))) > 0)
    return rule


def require_fields(df: DataFrame, values: Sequence[Column | str]) -> DataFrame:
    """Keep rows where every listed value is present; white space counts as present."""
    return df.filter(present_keep(values))


def is_label(value: Column | str, label: str) -> Column:
    """True when the value is exactly ``label``; NULL (an absent field) is not."""
    return F.coalesce(_col(value) == label, F.lit(False))


def drop_header_rows(df: DataFrame, value: Column | str, label: str = "grade") -> DataFrame:
    """Drop every row whose value equals the header label, wherever the row occurs."""
    return df.filter(~is_label(value, label))


def allowed(value: Column | str, values: Sequence[str]) -> Column:
    """True when the value is one of ``values`` exactly; NULL is not allowed."""
    return F.coalesce(_col(value).isin(list(values)), F.lit(False))


def keep_allowed(df: DataFrame, value: Column | str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``values``."""
    return df.filter(allowed(value, values))


def below(value: Column | str, bound: float, inclusive: bool = False) -> Column:
    """True for a number below ``bound`` (or equal when inclusive); NaN and NULL are false."""
    c = _col(value)
    test = c <= bound if inclusive else c < bound
    return F.coalesce(test & ~F.isnan(c), F.lit(False))


def keep_below(df: DataFrame, value: Column | str, bound: float = 5, inclusive: bool = False) -> DataFrame:
    """Keep rows whose number is below ``bound``; there is no lower bound."""
    return df.filter(below(value, bound, inclusive))


def above(value: Column | str, bound: float) -> Column:
    """True for a number above ``bound``; NaN and NULL are false (Spark orders NaN last)."""
    c = _col(value)
    return F.coalesce((c > bound) & ~F.isnan(c), F.lit(False))


def dedupe_rows(df: DataFrame, keys: Sequence[str], first_id: str | None = None) -> DataFrame:
    """One row per distinct key with ``copies``, and the smallest ``first_id`` when given.

    A grouped aggregate rather than ``distinct`` so that the copy count comes
    for free; the partial aggregate collapses repeats of a hot key inside each
    task before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    if first_id is not None:
        aggs.append(F.min(first_id).alias("first_" + first_id))
    return df.groupBy(*keys).agg(*aggs)


def removal_audit(df: DataFrame, keep: Column, copies: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row: rows_in, rows_kept, rows_removed for the keep rule ``keep``.

    ``copies`` names the column that says how many rows each row of ``df`` stands for;
    with ``by`` there is one row per value of those columns.
    """
    weight = F.lit(1) if copies is None else F.col(copies)
    counted = df.groupBy(*by).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum(F.when(keep, weight)), F.lit(0)).alias("rows_kept"),
    )
    return counted.select(
        *by,
        F.col("rows_in").cast("bigint"),
        F.col("rows_kept").cast("bigint"),
        (F.col("rows_in") - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
    )


def validation_audit(
    distinct_rows: DataFrame, rules: Mapping[str, Column], copies: str = "copies", by: Sequence[str] = ()
) -> DataFrame:
    """One row over distinct rows (or one per value of ``by``): a count per flag rule, and the surplus copies.

    ``distinct_rows`` carries a ``copies`` column (see :func:`dedupe_rows`); each
    rule counts distinct rows, and ``duplicates`` is the sum of copies beyond one.
    """
    aggs = [F.count_if(F.coalesce(rule, F.lit(False))).cast("bigint").alias(name) for name, rule in rules.items()]
    aggs.append(F.coalesce(F.sum(F.col(copies) - 1), F.lit(0)).cast("bigint").alias("duplicates"))
    return distinct_rows.groupBy(*by).agg(*aggs)


def missing_values(cols: Sequence[str]) -> Column:
    """How many of the named columns are NULL, wherever they stand in the record."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def drop_sparse_records(df: DataFrame, cols: Sequence[str], max_missing: int = 3, name: str = "missing") -> DataFrame:
    """Keep typed rows that miss at most ``max_missing`` of ``cols``; ``name`` says how many."""
    return df.withColumn(name, missing_values(cols)).filter(F.col(name) <= max_missing)
