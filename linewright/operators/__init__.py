"""Reusable DataFrame operators, each usable with ``DataFrame.transform``."""

from linewright.operators.ordering import number_rows, rank_descending, sort_rows, top_k
from linewright.operators.quality import (
    above,
    allowed,
    below,
    dedupe_rows,
    drop_header_rows,
    drop_sparse_records,
    drop_sparse_rows,
    fill_missing,
    is_label,
    keep_allowed,
    keep_below,
    missing_values,
    present_keep,
    removal_audit,
    require_fields,
    sparse_keep,
    validation_audit,
)
from linewright.operators.summary import exact_mean, extremes, spotlight, summarize
from linewright.operators.text import length_bucket, tokenize, tokens_of

__all__ = [
    "above",
    "allowed",
    "below",
    "dedupe_rows",
    "drop_header_rows",
    "drop_sparse_records",
    "drop_sparse_rows",
    "exact_mean",
    "extremes",
    "fill_missing",
    "is_label",
    "keep_allowed",
    "keep_below",
    "length_bucket",
    "missing_values",
    "number_rows",
    "present_keep",
    "rank_descending",
    "removal_audit",
    "require_fields",
    "sort_rows",
    "sparse_keep",
    "spotlight",
    "summarize",
    "tokenize",
    "tokens_of",
    "top_k",
    "validation_audit",
]
