"""Streaming ingest of TSV export files into a parsed record table.

Export files land in a folder as they are produced.  A Structured Streaming
file source picks up each new file once; every micro-batch parses its files
with :func:`simgraph.sources.tsv.parse_records` (a file always arrives whole
within one batch, so its header is in the same batch) and writes the records
to ``<table>/batch_id=<n>`` with overwrite.  The checkpoint records which
files each batch read, so a restart resumes where it stopped, and a batch
replayed after a failure rewrites its own folder: no file is lost or
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from simgraph.sources import tsv

LINE_SCHEMA = "path string, line_no bigint, line string"


def line_table_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of export lines ``(path, line_no, line)`` as they land."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def text_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of TSV text files ``(path, split, line)`` as they land.

    Large files are read split by split.  The ingest numbers the lines of each batch.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return tsv.text_lines(reader.load(landing))


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if "line_no" not in batch.columns:
            batch = tsv.number_lines(batch)
        parsed = tsv.parse_records(tsv.scan_tsv_lines(batch))
        parsed.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return write


def ingest_tsv_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending parsed records of a line stream to ``table``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up files as they arrive.
    """
    writer = lines.writeStream.foreachBatch(_write_batch(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The records ingested so far: ``path, line_no`` and the eight record fields."""
    schema = "path string, line_no bigint, " + ", ".join(f"{c} string" for c in tsv.RECORD_COLUMNS)
    return spark.read.schema(schema + ", batch_id bigint").parquet(table).drop("batch_id")
