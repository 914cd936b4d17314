"""Tokenizing text lines and routing words by length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.functions import split_fields, utf16_length


def tokens_of(line: Column | str, sep: str = " ") -> Column:
    """The tokens of a line: split on each single ``sep``, trailing empty tokens dropped.

    Case, punctuation, tabs and carriage returns stay inside tokens; leading
    and doubled separators give empty tokens; the empty line gives one empty
    token and a line of only separators gives none.
    """
    return split_fields(line, sep)


def tokenize(
    df: DataFrame,
    line: str = "line",
    sep: str = " ",
    keep: tuple[str, ...] = (),
    with_position: bool = False,
) -> DataFrame:
    """One row per token (column ``token``), with ``keep`` columns carried along.

    ``with_position`` adds the 0-based token position ``pos``.
    """
    carried = [F.col(c) for c in keep]
    if with_position:
        return df.select(*carried, F.posexplode(tokens_of(line, sep)).alias("pos", "token"))
    return df.select(*carried, F.explode(tokens_of(line, sep)).alias("token"))


def length_bucket(word: Column | str, threshold: int = 5) -> Column:
    """0 when the word is at least ``threshold`` UTF-16 code units long, else 1."""
    return F.when(utf16_length(word) >= threshold, F.lit(0)).otherwise(F.lit(1)).cast("int")
