"""Raw CSV files: the exchange format of landed commerce data.

Files are headered; every field is read as text. Quotes are doubled inside
quoted fields (``escape='"'``) on both read and write, so a value holding a
quote and a comma stays one field. Surrounding spaces are kept both ways.
An empty field, quoted or not, reads as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read headered CSV file(s) at ``path`` with every column as text.

    With ``columns`` the schema is fixed (header names are not trusted);
    otherwise names come from the header. A missing path fails the read.
    Quoted fields may hold line breaks, so each file is read by one task.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", "true")
    return reader.csv(path)


def add_ingestion_metadata(df: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Append ``_ingestion_timestamp`` (the load time) and ``_source_file`` (the file's URI)."""
    ts = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        ts.alias("_ingestion_timestamp"),
        F.col("_metadata.file_path").alias("_source_file"),
    )


def land_csv(
    spark: SparkSession,
    path: str,
    columns: list[str],
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Raw CSV as a bronze DataFrame: text data columns plus lineage, no row filtered or typed."""
    return add_ingestion_metadata(read_raw_csv(spark, path, columns), load_time)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered, fully quoted CSV (inner quotes doubled, NULL as an empty field)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def base_name(uri) -> F.Column:
    """The last path segment of a file URI, for comparing ``file:/a`` with ``s3a://b/a``."""
    return F.substring_index(uri, "/", -1)
