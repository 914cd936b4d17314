"""Column expressions: field splitting and parsing, and text rendering."""

from linewright.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    count_empty,
    empty_to_null,
    field,
    field_text,
    grade_decimal,
    is_blank,
    is_integer_text,
    parse_grade,
    parse_integer,
    split_fields,
    utf16_length,
    utf16_order_key,
)
from linewright.functions.render import double_text, java_double_string, join_text

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "count_empty",
    "double_text",
    "empty_to_null",
    "field",
    "field_text",
    "grade_decimal",
    "is_blank",
    "is_integer_text",
    "java_double_string",
    "join_text",
    "parse_grade",
    "parse_integer",
    "split_fields",
    "utf16_length",
    "utf16_order_key",
]
