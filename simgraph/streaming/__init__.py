"""Structured Streaming jobs: ingest TSV export files as they arrive."""

from simgraph.streaming.ingest import (
    ingest_tsv_stream,
    line_table_stream,
    read_ingested,
    text_file_stream,
)

__all__ = ["ingest_tsv_stream", "line_table_stream", "read_ingested", "text_file_stream"]
