"""Readers for the raw line tables, stored as Parquet with one file or folder per table.

Each table holds whole text lines as they were received, with an ingestion
id; nothing is parsed or cleaned on the way in.  Only the columns a job
selects are read, because Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_LINES = "flow_lines"
HOTEL_LINES = "hotel_lines"
TEXT_LINES = "text_lines"
PAIR_LINES = "pair_lines"
DOCUMENTS = "documents"

# Columns of the raw line tables as they are received.
SCHEMAS = {
    FLOW_LINES: "line_id bigint, received_at timestamp, line string",
    HOTEL_LINES: "line_id bigint, file string, line_no int, received_at timestamp, line string",
    TEXT_LINES: "line_id bigint, source string, line_no int, line string",
    PAIR_LINES: "line_id bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def flow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone traffic log: line_id, received_at, line (tab-separated)."""
    return read_table(spark, data_dir, FLOW_LINES)


def hotel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel listing exports: line_id, file, line_no, received_at, line (comma-separated)."""
    return read_table(spark, data_dir, HOTEL_LINES)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text corpus: line_id, source, line_no, line."""
    return read_table(spark, data_dir, TEXT_LINES)


def pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and number pairs: line_id, line (tab-separated)."""
    return read_table(spark, data_dir, PAIR_LINES)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared document corpus: doc_id, text (multi-line), lang, source, n_chars."""
    return read_table(spark, data_dir, DOCUMENTS)
