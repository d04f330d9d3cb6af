"""Reading landed bronze tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType, TimestampNTZType, TimestampType

from mercata.session import pin_utc

BRONZE_ENTITIES = ("customers", "products", "orders", "order_items", "payments", "shipments")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _with_zone(t: DataType) -> DataType:
    if isinstance(t, TimestampNTZType):
        return TimestampType()
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _with_zone(f.dataType), f.nullable) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_with_zone(t.elementType), t.containsNull)
    if isinstance(t, MapType):
        return MapType(_with_zone(t.keyType), _with_zone(t.valueType), t.valueContainsNull)
    return t


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less timestamps (meant as UTC), nested ones included, become session timestamps.

    The session zone is pinned to UTC, so wall-clock values are unchanged.
    """
    cols = []
    for f in df.schema.fields:
        target = _with_zone(f.dataType)
        if target != f.dataType:
            cols.append(F.col(f"`{f.name}`").cast(target).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a lake folder, with UTC timestamps."""
    pin_utc(spark)
    return as_utc_timestamps(spark.read.parquet(table_path(folder, name)))


def read_bronze(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The bronze table of an entity: text data columns plus the two lineage columns."""
    if entity not in BRONZE_ENTITIES:
        raise ValueError(f"unknown entity {entity!r}; expected one of {BRONZE_ENTITIES}")
    return read_table(spark, folder, f"bronze_{entity}")


class BronzeFolder:
    """Lazy access to the bronze tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, entity: str) -> DataFrame:
        return read_bronze(self.spark, self.folder, entity)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
