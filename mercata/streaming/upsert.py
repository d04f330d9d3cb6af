"""A keyed table kept current from a stream, exactly once across stops and restarts.

Each micro-batch is written to a partition of its own, named by the batch id,
and holds only that batch's newest row per key. Structured Streaming replays an
unfinished batch with the same id and rows after a restart, and the replay
replaces its own partition, so no batch is lost or applied twice and a batch
costs its own size, however large the table has grown.

Readers take the row with the greatest ordering columns per key over all
partitions; redelivered rows and late, older versions therefore change nothing.
Rows that mark a key as gone (such as deletes) stay in the table, so a late
older change cannot revive the key; readers filter them.

``fold`` merges the batches so far into one set of rows, one per key, so that readers of
a long-running stream don't meet a file set for every batch it ever had.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.operators.conform import latest_per_key
from mercata.session import path_exists


def write_batch(rows: DataFrame, root: str, batch: int) -> None:
    """Store one micro-batch as its own partition; a replay replaces it."""
    rows.write.mode("overwrite").parquet(f"{root}/batch={batch}")


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str | Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = tuple(order)

        self.folds = f"{self.root}-folds"

    def stored(self) -> DataFrame:
        """The rows of the last fold, and of all batches behind it."""
        batches = self.spark.read.parquet(self.root)
        if not path_exists(self.spark, self.folds):
            return batches.drop("batch")
        last = self.spark.read.parquet(self.folds).orderBy(F.desc("upto")).first()
        return self.spark.read.parquet(last["path"]).unionByName(batches.filter(F.col("batch") > last["upto"]).drop("batch"))

    def current(self) -> DataFrame:
        """The newest row of every key."""
        return latest_per_key(self.stored(), self.key, self.order)

    def fold(self) -> None:
        """Merge all stored batches; the stream may go on meanwhile, and readers see each row throughout.

        A batch that is replayed later brings the same rows again and changes nothing. Files of folded batches are no
        longer read.
        """
        upto = self.spark.read.parquet(self.root).agg(F.max("batch")).first()[0]
        if upto is not None:
            path = f"{self.folds}-data/{upto}-{uuid.uuid4().hex}"
            self.current().write.parquet(path)
            self.spark.createDataFrame([(upto, path)], "upto int, path string").coalesce(1).write.mode("append").parquet(self.folds)

    def merge_batch(self, rows: DataFrame, batch: int) -> None:
        """Add one micro-batch; safe to call again with the same id and rows."""
        write_batch(latest_per_key(rows, self.key, self.order), self.root, batch)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run ``stream`` into the table with ``foreachBatch`` and a checkpoint."""
        # An empty partition gives the table its columns before the first batch has arrived.
        write_batch(self.spark.createDataFrame([], stream.schema), self.root, -1)
        writer = stream.writeStream.foreachBatch(self.merge_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()
