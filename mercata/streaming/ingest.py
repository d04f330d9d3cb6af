"""Continuous landing of raw CSV files into a bronze table.

A file-source stream watches a folder with a fixed text schema, adds the
batch's processing time and each row's file URI, and appends to a Parquet
bronze table. The file source records which files each batch took and the
file sink commits each batch once, both in the checkpoint, so a stopped and
restarted job takes every file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.sources.csv import READ_OPTIONS, text_schema


def csv_landing_stream(
    spark: SparkSession,
    watch_dir: str,
    columns: list[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming bronze rows: text data columns, ``_ingestion_timestamp`` (batch time), ``_source_file``."""
    reader = spark.readStream.schema(text_schema(columns)).options(**READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(watch_dir)
    return raw.select(
        *[F.col(c) for c in columns],
        F.current_timestamp().alias("_ingestion_timestamp"),
        F.col("_metadata.file_path").alias("_source_file"),
    )


def start_bronze_append(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a bronze stream to a Parquet table with exactly-once file commits."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
