"""Readers and writers: Parquet tables, CSV, JSON lines, XML, text and JDBC."""

from tabloom.sources.files import (
    read_csv,
    read_csv_typed,
    read_folder,
    read_jsonl,
    read_lines,
    read_parquet,
    read_xml,
)
from tabloom.sources.sinks import (
    newest_version,
    publish_table,
    replace_table,
    table_versions,
    write_csv,
    write_jsonl,
    write_parquet,
    write_text,
)
from tabloom.sources.tables import load_table

__all__ = [
    "load_table",
    "newest_version",
    "publish_table",
    "read_csv",
    "read_csv_typed",
    "read_folder",
    "read_jsonl",
    "read_lines",
    "read_parquet",
    "read_xml",
    "replace_table",
    "table_versions",
    "write_csv",
    "write_jsonl",
    "write_parquet",
    "write_text",
]
