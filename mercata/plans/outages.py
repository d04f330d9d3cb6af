"""Times in which a payment method did not work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.plans import silver as silver_sql


def payment_outages(payments: DataFrame, min_failures: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_failures`` failed attempts per payment method, across all customers.

    A failed attempt belongs to the run that the next paid attempt ends, so both
    share the number of paid attempts before them. That number is counted within
    each hour first and then carried over the hours: a method with a third of all
    payments is spread over many tasks, and a run may cross any number of them.
    Pending attempts count for nothing.
    """
    tried = payments.filter(F.col("payment_status").isin("paid", "failed")).select(
        "payment_method", "payment_id", "order_id", "payment_timestamp", "payment_amount",
        (F.col("payment_status") == "paid").alias("paid"), F.date_trunc("hour", "payment_timestamp").alias("hour"),
    )
    earlier_hours = Window.partitionBy("payment_method").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = tried.groupBy("payment_method", "hour").agg(F.count_if("paid").alias("n"))
    hours = hours.select("payment_method", "hour", F.coalesce(F.sum("n").over(earlier_hours), F.lit(0)).alias("paid_earlier"))
    same_hour = Window.partitionBy("payment_method", "hour").orderBy("payment_timestamp", "payment_id")
    in_hour = F.count_if("paid").over(same_hour.rowsBetween(Window.unboundedPreceding, 0)) - F.col("paid").cast("bigint")
    runs = tried.withColumn("in_hour", in_hour).join(hours, ["payment_method", "hour"])

    def of_failed(c: str):
        return F.when(~F.col("paid"), F.col(c))

    found = runs.groupBy("payment_method", (F.col("paid_earlier") + F.col("in_hour")).alias("run")).agg(
        F.min(F.when(~F.col("paid"), F.struct("payment_timestamp", "payment_id"))).alias("first"),
        F.max(of_failed("payment_timestamp")).alias("ended_at"),
        F.count_if(~F.col("paid")).alias("failed_attempts"),
        F.count_distinct(of_failed("order_id")).alias("affected_orders"),
        F.sum(of_failed("payment_amount")).cast("decimal(24,2)").alias("failed_amount"),
        F.max(F.when(F.col("paid"), F.col("payment_timestamp"))).alias("recovered_at"),
    )
    return found.filter(F.col("failed_attempts") >= min_failures).select(
        "payment_method", F.col("first.payment_id").alias("first_payment_id"), F.col("first.payment_timestamp").alias("started_at"),
        "ended_at", "failed_attempts", "affected_orders", "failed_amount", "recovered_at",
    )


PAYMENT_OUTAGES_SQL = f"""WITH {silver_sql.SILVER_ALL_CTES}, tried AS (
  SELECT *, row_number() OVER (PARTITION BY payment_method ORDER BY payment_timestamp, payment_id) AS place,
         row_number() OVER (PARTITION BY payment_method, payment_status ORDER BY payment_timestamp, payment_id) AS of_status
  FROM silver_payments WHERE payment_status IN ('paid', 'failed')
), runs AS (
  SELECT payment_method, arg_min(payment_id, place) AS first_payment_id, min(payment_timestamp) AS started_at,
         max(payment_timestamp) AS ended_at, count(*) AS failed_attempts, count(DISTINCT order_id) AS affected_orders,
         CAST(sum(payment_amount) AS DECIMAL(24,2)) AS failed_amount, max(place) + 1 AS next_place
  FROM tried WHERE payment_status = 'failed' GROUP BY payment_method, place - of_status HAVING count(*) >= 3
)
SELECT r.* EXCLUDE (next_place), t.payment_timestamp AS recovered_at
FROM runs r LEFT JOIN tried t ON t.payment_method = r.payment_method AND t.place = r.next_place"""
