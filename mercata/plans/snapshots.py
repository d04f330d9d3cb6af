"""The rows of all marts as each refresh left them, to compare a mart across loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.operators.conform import latest_per_key, standardise, validate
from mercata.plans import commerce as K
from mercata.plans.gold import MART_KEYS, stack_marts
from mercata.plans.silver import Silver
from mercata.session import materialize
from mercata.sources.layered import LayeredTables


class SilverOverTime:
    """Silver tables as they stood at several times, from one pass over the landed rows.

    Landed rows are parsed and compared once. Each version that wins its key at one of the
    times is stored with the span of times at which it wins, so that a time's winners are a filter.
    """

    def __init__(self, bronze: Callable[[str], DataFrame], times: Iterable[dt.datetime]):
        self.bronze = bronze
        self.times = sorted(set(times))
        self._versions: dict[str, DataFrame] = {}

    def versions(self, entity: str) -> DataFrame:
        """Valid versions that win at the times numbered from ``_from`` up to, but not including, ``_until``."""
        if entity not in self._versions:
            contract, end = K.CONTRACTS[entity], F.lit(len(self.times))
            first = end
            for k in reversed(range(len(self.times))):
                first = F.when(F.col("_ingestion_timestamp") <= F.lit(self.times[k]), k).otherwise(first)
            valid = validate(standardise(self.bronze(entity), contract), contract).withColumn("_from", first)
            newest = latest_per_key(valid.filter(F.col("_from") < end), [contract.key, "_from"])
            following = F.lead("_from").over(Window.partitionBy(contract.key).orderBy("_from"))
            self._versions[entity] = materialize(newest.withColumn("_until", F.coalesce(following, end)), f"versions-{entity}")
        return self._versions[entity]

    def at(self, time: dt.datetime) -> Silver:
        """The silver tables of all rows loaded up to one of the times."""
        return _SilverAt(self, self.times.index(time))


class _SilverAt(Silver):
    def __init__(self, history: SilverOverTime, k: int):
        loaded = F.col("_ingestion_timestamp") <= F.lit(history.times[k])
        super().__init__(lambda entity: history.bronze(entity).filter(loaded), materialize=True)
        self.history, self.k = history, k

    def winners(self, entity: str) -> DataFrame:
        return self.history.versions(entity).filter((F.col("_from") <= self.k) & (F.col("_until") > self.k)).drop("_from", "_until")


class MartSnapshots:
    """Snapshots by refresh time; taking one again replaces it in one step, and all others stay as they are."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = LayeredTables(spark, root)

    def take(self, marts: dict[str, DataFrame], refresh_time: dt.datetime) -> None:
        rows = stack_marts(marts).drop("_processed_timestamp")
        timed = rows.select(F.lit(refresh_time).cast("timestamp").alias("refresh_time"), "*")
        self.tables.create(f"marts.{refresh_time:%Y%m%dT%H%M%S%f}", timed, ("mart", *MART_KEYS))
        self.tables.commit()

    def all(self) -> DataFrame:
        """Every mart row of every refresh; columns that a mart lacks are null."""
        return self.spark.read.parquet(*[t["base"] for t in self.tables.committed.values()])
