"""Hourly health of change capture, maintained from the change feed as it arrives.

A micro-batch is combined per change and stored in a partition of its own, so a
replay after a restart replaces its own rows. Copies of a change that arrive in
different batches meet when the hours are read, and so does a delivery
that comes long after its hour was settled: it corrects the hour instead of being
dropped. The watermark on commit time tells which hours are settled, that is, no
longer expected to change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.plans.cdc import lag_per_change, lag_per_hour
from mercata.streaming.upsert import write_batch

PER_CHANGE = "hour timestamp, lsn bigint, rows bigint, max_lag bigint, sum_lag bigint, first_lag bigint"


class CaptureHealth:
    def __init__(self, spark: SparkSession, root: str, delay: dt.timedelta = dt.timedelta(hours=24)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay = delay

    def start(self, feed: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in what has arrived of the feed, in micro-batches, and stop."""
        write_batch(self.spark.createDataFrame([], PER_CHANGE), self.root, -1)
        timed = feed.select("lsn", "commit_ts", "captured_at").withWatermark("commit_ts", f"{int(self.delay.total_seconds())} seconds")

        def add(deliveries: DataFrame, batch: int) -> None:
            write_batch(lag_per_change(deliveries), self.root, batch)

        return timed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def changes(self) -> DataFrame:
        """One row per change, over all batches."""
        return (
            self.spark.read.schema(PER_CHANGE)
            .parquet(self.root)
            .groupBy("hour", "lsn")
            .agg(
                F.sum("rows").alias("rows"),
                F.max("max_lag").alias("max_lag"),
                F.sum("sum_lag").alias("sum_lag"),
                F.min("first_lag").alias("first_lag"),
            )
        )

    def hours(self) -> DataFrame:
        """Capture health per hour, with all deliveries so far."""
        return lag_per_hour(self.changes())

    def settled(self) -> DataFrame:
        """The hours that ended at least ``delay`` before the newest hour with a change."""
        newest = self.spark.read.schema(PER_CHANGE).parquet(self.root).agg(F.max("hour")).first()[0]
        hours = self.hours()
        return hours.filter(F.col("hour") < F.lit(newest - self.delay)) if newest else hours
