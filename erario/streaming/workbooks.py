"""Streaming ingest of workbook exports landing in a folder.

Parsing is stateless, so each output is a plain streaming query into a
Parquet file sink: the sink's commit log makes every file's rows appear
exactly once across restarts, and readers of the sink folder see only
committed batches.  Rows and quarantined lines are two queries over the
same source, each with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from erario.schema import SHEET_FILES_DDL
from erario.sources import workbooks


def sheet_files_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Workbook exports arriving as Parquet files under ``folder``."""
    reader = spark.readStream.schema(SHEET_FILES_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_workbook_ingest(
    stream: DataFrame,
    lines: DataFrame,
    rows_path: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the row and quarantine queries; returns both handles."""
    outputs = [
        (workbooks.ingest_workbooks(stream, lines), rows_path, "rows"),
        (workbooks.sheet_rejects(stream, lines), rejects_path, "rejects"),
    ]
    queries = []
    for df, path, name in outputs:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start(path))
    return queries
