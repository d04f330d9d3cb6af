"""Predictive models over silver commerce data, trained and scored with Spark MLlib.

Features are DataFrame expressions over silver tables (joins and aggregates
that Spark distributes); estimators are MLlib's distributed implementations.
Every model splits by time: it learns from events before a cut-off and is
evaluated on, or scores, the events after it, so no future information leaks
into training.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import columns as C
from mercata.plans.gold import completed
from mercata.session import materialize

PAYMENT_CUTOFF = dt.datetime(2025, 7, 1)


@dataclass
class TrainedModel:
    model: PipelineModel
    scored: DataFrame
    train_rows: int
    scored_rows: int
    auc: float


def _positive_probability() -> F.Column:
    return vector_to_array("probability")[1]


def _classifier(categorical: list[str], numeric: list[str], label: str, trees: bool) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    )
    if trees:
        estimator = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=4, seed=7)
    else:
        estimator = LogisticRegression(labelCol=label, featuresCol="features", maxIter=30, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, estimator])


def _fit_and_score(
    features: DataFrame, train_filter: F.Column, pipeline: Pipeline, label: str, key: str, out_col: str
) -> TrainedModel:
    """Fit on the rows of ``train_filter`` and score the others; the features are computed once and stored."""
    features = materialize(features.withColumn("_train", train_filter), "model-features")
    parts = {
        row["_train"]: row
        for row in features.groupBy("_train")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(label).alias("classes"))
        .collect()
    }
    if True not in parts or parts[True]["classes"] < 2:
        raise ValueError("the training window holds a single class; widen it or move the cut-off")
    model = pipeline.fit(features.filter("_train"))
    predictions = model.transform(features.filter("not _train"))
    auc = float("nan")
    if False in parts and parts[False]["classes"] == 2:
        auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(predictions)
    scored = predictions.select(key, _positive_probability().alias(out_col))
    return TrainedModel(model, scored, parts[True]["n"], parts[False]["n"] if False in parts else 0, float(auc))


def payment_features(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid or failed attempts with what is known at attempt time; label 1 for failed.

    ``has_earlier_attempt`` compares with the order's first attempt time (an
    aggregate per order), so no later attempt or outcome leaks in.
    """
    first = payments.groupBy("order_id").agg(
        F.min(F.struct("payment_timestamp", "payment_id")).alias("_first")
    )
    attempts = payments.filter(F.col("payment_status").isin("paid", "failed"))
    return (
        attempts.join(first, "order_id")
        .join(orders.select("order_id", "order_status", "total_amount"), "order_id")
        .select(
            "payment_id",
            "payment_timestamp",
            "payment_method",
            "order_status",
            F.col("payment_amount").cast("double").alias("amount"),
            F.col("total_amount").cast("double").alias("order_total"),
            F.when(F.col("total_amount") > 0, F.col("payment_amount") / F.col("total_amount"))
            .otherwise(F.lit(1.0))
            .cast("double")
            .alias("amount_share"),
            F.hour("payment_timestamp").cast("double").alias("hour"),
            (F.struct("payment_timestamp", "payment_id") > F.col("_first")).cast("double").alias("has_earlier_attempt"),
            (F.col("payment_status") == "failed").cast("double").alias("label"),
        )
    )


def payment_failure_model(
    payments: DataFrame, orders: DataFrame, cutoff: dt.datetime = PAYMENT_CUTOFF
) -> TrainedModel:
    """Learn failure from attempts before ``cutoff``; score attempts at or after it."""
    feats = payment_features(payments, orders)
    pipe = _classifier(
        ["payment_method", "order_status"], ["amount", "order_total", "amount_share", "hour", "has_earlier_attempt"],
        "label", trees=False,
    )
    before = F.col("payment_timestamp") < F.lit(cutoff).cast("timestamp")
    return _fit_and_score(feats, before, pipe, "label", "payment_id", "failure_probability")


def shipment_features(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipment attributes known when it leaves; label 1 when it ends up delayed."""
    return shipments.join(orders.select("order_id", "order_timestamp", "total_amount"), "order_id").select(
        "shipment_id",
        "shipment_timestamp",
        "carrier",
        "shipping_country",
        F.col("total_amount").cast("double").alias("order_total"),
        C.hours_between("order_timestamp", "shipment_timestamp").alias("hours_to_ship"),
        F.dayofweek("shipment_timestamp").cast("double").alias("weekday"),
        F.hour("shipment_timestamp").cast("double").alias("hour"),
        (F.col("shipment_status") == "delayed").cast("double").alias("label"),
    )


def delivery_delay_model(
    shipments: DataFrame, orders: DataFrame, cutoff: dt.datetime = PAYMENT_CUTOFF
) -> TrainedModel:
    """Learn which shipments end up delayed from those shipped before ``cutoff``; score the rest."""
    feats = shipment_features(shipments, orders)
    pipe = _classifier(
        ["carrier", "shipping_country"], ["order_total", "hours_to_ship", "weekday", "hour"], "label", trees=False
    )
    before = F.col("shipment_timestamp") < F.lit(cutoff).cast("timestamp")
    return _fit_and_score(feats, before, pipe, "label", "shipment_id", "delay_probability")


def customer_history(orders: DataFrame, payments: DataFrame, shipments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Behaviour of each customer strictly before each of ``dates``, for customers with a completed order by then.

    Holds recency, frequency, spend, and the shares of cancelled orders, failed
    payments and delayed shipments. All dates share one pass over each table.
    """
    key = ["customer_id", "as_of"]

    def past(events: DataFrame, time: str) -> DataFrame:
        dated = events.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
        return dated.filter(F.col(time) < F.col("as_of").cast("timestamp"))

    def share(column: str, value: str) -> F.Column:
        return F.avg((F.col(column) == value).cast("double"))

    done = F.col("order_status") == "completed"
    bought = past(orders, "order_timestamp").groupBy(*key).agg(
        F.datediff("as_of", F.max(F.when(done, C.utc_date("order_timestamp")))).cast("double").alias("recency_days"),
        F.count_if(done).cast("double").alias("frequency"),
        F.sum(F.when(done, F.col("total_amount"))).cast("double").alias("monetary"),
        share("order_status", "cancelled").alias("cancel_share"),
    )
    owners = orders.select("order_id", "customer_id")
    paid = past(payments.join(owners, "order_id"), "payment_timestamp").groupBy(*key)
    sent = past(shipments.join(owners, "order_id"), "shipment_timestamp").groupBy(*key)
    return (
        bought.filter("frequency > 0")
        .join(paid.agg(share("payment_status", "failed").alias("failed_share")), key, "left")
        .join(sent.agg(share("shipment_status", "delayed").alias("delayed_share")), key, "left")
        .fillna(0.0, ["failed_share", "delayed_share", "cancel_share"])
    )


CHURN_FEATURES = ["recency_days", "frequency", "monetary", "failed_share", "delayed_share", "cancel_share"]


def customer_churn_model(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    score_as_of: dt.date = dt.date(2025, 9, 1),
    horizon_days: int = 60,
    train_dates: int = 8,
) -> TrainedModel:
    """Churn = no completed order within ``horizon_days``; learn at earlier dates, score and evaluate at the last.

    The ``train_dates`` dates lie ``horizon_days`` apart, so what is learned from ends where scoring begins.
    """
    dates = [score_as_of - dt.timedelta(days=horizon_days * k) for k in range(train_dates + 1)]
    ends = F.date_add("as_of", horizon_days).cast("timestamp")
    times = completed(orders).select("customer_id", "order_timestamp")
    returned = (
        times.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
        .filter((F.col("order_timestamp") >= F.col("as_of").cast("timestamp")) & (F.col("order_timestamp") < ends))
        .select("customer_id", "as_of", F.lit(0.0).alias("label"))
        .distinct()
    )
    feats = customer_history(orders, payments, shipments, dates).join(returned, ["customer_id", "as_of"], "left").fillna(1.0, ["label"])
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=30, regParam=0.01)
    pipe = Pipeline(stages=[assembler, scaler, lr])
    return _fit_and_score(feats, F.col("as_of") < F.lit(score_as_of), pipe, "label", "customer_id", "churn_probability")


def _numeric_id(col: str, prefix: str) -> F.Column:
    return F.regexp_replace(F.col(col), f"^{prefix}", "").cast("int")


def product_recommendations(
    order_items: DataFrame, orders: DataFrame, k: int = 10, rank: int = 16, seed: int = 7
) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS over completed purchases.

    Ratings are units bought per (customer, product); products a customer
    already bought are still eligible, as repeat purchase is common.
    """
    ratings = materialize(
        order_items.join(completed(orders).select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").cast("float").alias("units"))
        .select(
            _numeric_id("customer_id", "CUST").alias("user"),
            _numeric_id("product_id", "PROD").alias("item"),
            "units",
        ),
        "ratings",
    )
    als = ALS(
        userCol="user", itemCol="item", ratingCol="units", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(k).select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return recs.select(
        F.format_string("CUST%06d", "user").alias("customer_id"),
        F.format_string("PROD%06d", "rec.item").alias("product_id"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.rating").cast("double").alias("score"),
    )


def weekly_category_units(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product category and week (weeks start on Monday) over completed orders."""
    return (
        order_items.join(completed(orders).select("order_id", "order_timestamp"), "order_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", F.to_date(F.date_trunc("week", "order_timestamp")).alias("week_start"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )


def demand_forecast(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Weekly units per category for the next ``horizon_weeks``, from a least-squares trend.

    The trend is fitted per category over all complete weeks since the first
    sale of any category (missing weeks count as zero) with
    ``regr_slope``/``regr_intercept`` aggregates, then extended forward;
    forecasts are floored at zero. A week counts once completed orders reach its Sunday.
    """
    weekly = materialize(weekly_category_units(order_items, orders, products), "weekly-units")
    newest = completed(orders).agg(F.max(F.to_date("order_timestamp"))).scalar()
    last_week = F.date_sub(F.to_date(F.date_trunc("week", F.date_add(newest, 1))), 7)
    first_week = weekly.agg(F.min("week_start")).scalar()
    span = weekly.select("category").distinct().select("category", last_week.alias("_last"), first_week.alias("_first"))
    grid = (
        span.filter("_first <= _last")
        .select("category", "_last", F.explode(F.sequence(F.expr("-datediff(_last, _first) div 7").cast("int"), F.lit(0))).alias("t"))
        .withColumn("week_start", F.date_add("_last", F.col("t") * 7))
    )
    history = grid.join(weekly, ["category", "week_start"], "left").fillna(0.0, ["units"])
    fit = history.groupBy("category", "_last").agg(
        F.expr("regr_slope(units, t)").alias("slope"),
        F.expr("regr_intercept(units, t)").alias("intercept"),
        F.avg("units").alias("mean_units"),
    )
    ahead = fit.select(
        "category", "_last", "slope", "intercept", "mean_units",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("h"),
    )
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * F.col("h"), F.col("mean_units"))
    return ahead.select(
        "category",
        F.date_add("_last", F.col("h") * 7).alias("week_start"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def customer_segments(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, as_of: dt.date = dt.date(2026, 3, 2), k: int = 4
) -> DataFrame:
    """Behavioural segments: k-means over standardised recency, frequency, spend and payment trouble."""
    hist = materialize(customer_history(orders, payments, shipments, [as_of]), "customer-history")
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=7)
    model = Pipeline(stages=[assembler, scaler, km]).fit(hist)
    return model.transform(hist).select(
        "customer_id", F.col("segment").cast("int"), *CHURN_FEATURES
    )
