"""Line-oriented text input and output.

Readers turn text files into one row per line and, by position, into typed
tables.  Writers render rows as lines and refuse to overwrite an existing
output folder, so a finished job's output is never silently replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.functions import empty_to_null, field, join_text, parse_grade, parse_integer, split_fields


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line (column ``line``), blank lines included.

    Only a line feed ends a line; a carriage return is part of it.
    """
    return _read_text(spark, paths).withColumnRenamed("value", "line")


def _read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n")


def read_line_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw text files as a line table: line_id, file, line_no, received_at, line.

    ``file`` and ``received_at`` (the file's modification time) come from the
    file source's metadata column; ``line_id`` is unique but not consecutive.
    ``line_no`` is NULL: numbering the lines of a file would pass the whole
    file through one task.  The result feeds the same jobs as the Parquet
    line tables (columns a job does not use may be dropped).
    """
    return _read_text(spark, paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def with_fields(lines: DataFrame, sep: str, line: str = "line", name: str = "fields") -> DataFrame:
    """Add ``name``: each line split on ``sep`` once (trailing empty pieces dropped).

    The split runs inside a one-row generator rather than a projection.  A
    later filter on the fields then reads the materialized array; through a
    projection, the optimizer would push the filter down and repeat the split
    in every predicate that touches a field.  Lines that were already split
    on the same separator are returned unchanged; any other column called
    ``name`` is replaced.
    """
    mark = {"separator": sep}
    if name in lines.columns:
        if lines.schema[name].metadata == mark:
            return lines
        lines = lines.drop(name)
    split = lines.select("*", F.inline(F.array(F.struct(split_fields(line, sep).alias(name)))))
    return split.withMetadata(name, mark)


def typed_field(fields: Column, position: int, type_name: str, on_error: str = "null") -> Column:
    """Field ``position`` of a split line as ``type_name``; empty or absent gives NULL.

    Integers must be plain decimal ASCII with an optional sign.  ``on_error``
    is ``"null"`` to turn malformed numbers into NULL or ``"fail"`` to stop the
    job on them; both use the same rules.
    """
    text = empty_to_null(field(fields, position))
    if type_name == "string":
        return text
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        value = parse_integer(text, type_name)
    elif type_name == "double":
        value = parse_grade(text)
    else:
        value = text.try_cast(type_name)
    if on_error == "fail":
        problem = F.raise_error(F.concat(F.lit(f"field {position} is not a valid {type_name}: "), text))
        return F.when(text.isNotNull() & value.isNull(), problem.cast(type_name)).otherwise(value)
    return value


def read_delimited(
    lines: DataFrame,
    sep: str,
    layout: Mapping[str, tuple[int, str]],
    line: str = "line",
    on_error: str = "null",
    keep_fields: bool = True,
) -> DataFrame:
    """Project delimited lines into typed columns by position.

    ``layout`` maps a column name to ``(position, type)``.  No quoting, escaping
    or trimming is applied.  The raw ``line`` stays, and the split ``fields``
    array too when ``keep_fields``, so later rules can still see the raw text.
    """
    split = with_fields(lines, sep, line)
    typed = {name: typed_field(F.col("fields"), pos, t, on_error) for name, (pos, t) in layout.items()}
    out = split.withColumns(typed)
    return out if keep_fields else out.drop("fields")


def write_lines(
    df: DataFrame,
    path: str,
    text: Column | str = "text",
    order_by: Sequence[Column | str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write one text line per row, totally ordered across part files when ``order_by`` is given.

    The default mode fails if ``path`` already exists.
    """
    c = F.col(text) if isinstance(text, str) else text
    rows = df.orderBy(*order_by) if order_by else df
    rows.select(c.alias("value")).write.mode(mode).text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[Column | str],
    sep: str = "\t",
    order_by: Sequence[Column | str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write the given columns as ``sep``-separated lines; NULL is written as empty text.

    Integers are written in plain decimal; render doubles with
    :func:`linewright.functions.double_text` first for the JVM layout.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    write_lines(df, path, text=join_text(sep, *parts), order_by=order_by, mode=mode)


def write_routed(
    df: DataFrame,
    path: str,
    bucket: str,
    text: Column | str = "text",
    order_by: Sequence[Column | str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write each bucket as its own output folder ``<path>/<bucket>=<value>/``, sorted within.

    Rows are range-partitioned on (bucket, order keys), so a large bucket is
    written by many tasks whose part files, read in name order, are sorted.
    """
    c = F.col(text) if isinstance(text, str) else text
    keys = [F.col(bucket), *[F.col(k) if isinstance(k, str) else k for k in order_by]]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid_out.select(F.col(bucket), c.alias("value")).write.mode(mode).partitionBy(bucket).text(path)
