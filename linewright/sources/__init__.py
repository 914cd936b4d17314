"""Sources and sinks: raw line tables, text lines, delimited records and routed outputs."""

from linewright.sources.lines import (
    read_delimited,
    read_line_files,
    read_lines,
    typed_field,
    with_fields,
    write_delimited,
    write_lines,
    write_routed,
)
from linewright.sources.tables import (
    documents,
    flow_lines,
    hotel_lines,
    pair_lines,
    read_table,
    table_path,
    text_lines,
)

__all__ = [
    "documents",
    "flow_lines",
    "hotel_lines",
    "pair_lines",
    "read_delimited",
    "read_line_files",
    "read_lines",
    "read_table",
    "table_path",
    "text_lines",
    "typed_field",
    "with_fields",
    "write_delimited",
    "write_lines",
    "write_routed",
]
