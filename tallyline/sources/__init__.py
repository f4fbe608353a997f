"""Readers for landed line tables and text files, text sinks, shared folders."""

from tallyline.sources.landed import (
    LANDED_SCHEMA,
    LANDED_TABLES,
    base_name,
    read_landed,
    read_landed_stream,
    read_text_files,
    table_path,
    tag_by_file_name,
)
from tallyline.sources.sinks import (
    check_output_folder,
    read_lines_in_file_order,
    write_bucketed_tsv,
    write_lines,
    write_table,
    write_tsv,
)
from tallyline.sources.workspace import checkpoint_root, fresh_folder

__all__ = [
    "LANDED_SCHEMA",
    "LANDED_TABLES",
    "base_name",
    "check_output_folder",
    "checkpoint_root",
    "fresh_folder",
    "read_landed",
    "read_landed_stream",
    "read_lines_in_file_order",
    "read_text_files",
    "table_path",
    "tag_by_file_name",
    "write_bucketed_tsv",
    "write_lines",
    "write_table",
    "write_tsv",
]
