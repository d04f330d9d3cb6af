"""Data audits as Spark jobs.

Each audit returns a small DataFrame of findings, usually
``(table_name, check, violations)``, computed with joins and aggregates over
whole tables. Audits of landed data run over *latest bronze*: every row
normalised and typed as its contract says but not validated, rows with a NULL
id dropped, and one row per id (newest load, then greatest source file, then
greatest remaining values).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions import columns as C
from mercata.operators.conform import latest_per_key, missing_parent, standardise
from mercata.plans import commerce as K
from mercata.plans import gold as gold_sql
from mercata.plans import silver as silver_sql
from mercata.plans.contracts import EntityContract

FINDING_SCHEMA = "table_name string, check string, violations bigint"


def latest_bronze(bronze: DataFrame, contract: EntityContract) -> DataFrame:
    """Typed but unvalidated rows, one per non-null id, newest version first."""
    typed = standardise(bronze, contract).filter(F.col(contract.key).isNotNull())
    return latest_per_key(typed, contract.key)


def _finding(table: str, check: str, violations_df: DataFrame) -> DataFrame:
    """One finding row counting the rows of ``violations_df``."""
    return violations_df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), "violations"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class LatestBronze:
    """Latest-bronze tables of one bronze source, built lazily."""

    def __init__(self, bronze):
        self._bronze = bronze
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, entity: str) -> DataFrame:
        if entity not in self._cache:
            self._cache[entity] = latest_bronze(self._bronze(entity), K.CONTRACTS[entity])
        return self._cache[entity]


def orphans(latest: LatestBronze) -> DataFrame:
    """Child rows whose foreign key is NULL or absent from the parent's ids, for five keys."""
    checks = [
        ("orders", "customer_id", "customers"),
        ("order_items", "order_id", "orders"),
        ("order_items", "product_id", "products"),
        ("payments", "order_id", "orders"),
        ("shipments", "order_id", "orders"),
    ]
    frames = []
    for child, key, parent in checks:
        missing = missing_parent(latest[child].select(key), latest[parent].select(key), key)
        frames.append(_finding(child, f"orphan_{key}", missing))
    return _union(frames)


def arithmetic(latest: LatestBronze) -> DataFrame:
    """Rows whose line-total or order-total identity fails; rows with a NULL operand are skipped."""
    items = latest["order_items"]
    line_ops = ["quantity", "unit_price", "discount_amount", "line_total"]
    bad_lines = items.filter(
        F.greatest(*[F.col(c).isNull().cast("int") for c in line_ops]) == 0
    ).filter(
        F.col("line_total")
        != F.round(F.col("quantity") * F.col("unit_price") - F.col("discount_amount"), 2)
    )
    orders = latest["orders"]
    total_ops = ["subtotal_amount", "tax_amount", "shipping_amount", "total_amount"]
    bad_totals = orders.filter(
        F.greatest(*[F.col(c).isNull().cast("int") for c in total_ops]) == 0
    ).filter(
        F.col("total_amount")
        != F.col("subtotal_amount") + F.col("tax_amount") + F.col("shipping_amount")
    )
    return _union(
        [_finding("order_items", "line_total", bad_lines), _finding("orders", "total_amount", bad_totals)]
    )


def subtotals(latest: LatestBronze) -> DataFrame:
    """Orders whose subtotal differs from the sum of their lines (0 when they have none)."""
    sums = latest["order_items"].groupBy("order_id").agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).alias("_line_sum")
    )
    heads = latest["orders"].filter(F.col("subtotal_amount").isNotNull()).select(
        "order_id", "subtotal_amount"
    )
    bad = heads.join(sums, "order_id", "left").filter(
        F.col("subtotal_amount") != F.coalesce(F.col("_line_sum"), F.lit(0))
    )
    return _finding("orders", "subtotal_mismatch", bad)


def chronology(latest: LatestBronze) -> DataFrame:
    """Payments and shipments before their order, and deliveries before shipment."""
    orders = latest["orders"].select("order_id", "order_timestamp")

    def before_order(child: str, time_col: str) -> DataFrame:
        return (
            latest[child]
            .select("order_id", time_col)
            .join(orders, "order_id")
            .filter(F.col(time_col) < F.col("order_timestamp"))
        )

    late_delivery = latest["shipments"].filter(
        F.col("delivery_timestamp") < F.col("shipment_timestamp")
    )
    return _union(
        [
            _finding("payments", "payment_before_order", before_order("payments", "payment_timestamp")),
            _finding("shipments", "shipment_before_order", before_order("shipments", "shipment_timestamp")),
            _finding("shipments", "delivery_before_shipment", late_delivery),
        ]
    )


def duplicate_emails(latest: LatestBronze) -> DataFrame:
    """Emails (trimmed, lower-cased, non-empty) held by two or more customer ids."""
    return (
        latest["customers"]
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter(F.col("customer_count") >= 2)
    )


def payment_volume(
    latest: LatestBronze, low: Fraction = Fraction(1), high: Fraction = Fraction(17, 15)
) -> DataFrame:
    """Whether payment attempts lie within [ceil(low × orders), floor(high × orders)].

    Bounds use exact integer arithmetic on the ratios' numerators and denominators.
    """
    spark = latest["orders"].sparkSession
    n_orders = latest["orders"].agg(F.count(F.lit(1))).scalar()
    n_pay = latest["payments"].agg(F.count(F.lit(1))).scalar()
    low_bound = F.expr(
        f"div(order_count * {low.numerator} + {low.denominator - 1}, {low.denominator})"
    )
    high_bound = F.expr(f"div(order_count * {high.numerator}, {high.denominator})")
    return (
        spark.range(1)
        .select(n_orders.alias("order_count"), n_pay.alias("payment_count"))
        .select(
            "order_count",
            "payment_count",
            low_bound.cast("bigint").alias("low_bound"),
            high_bound.cast("bigint").alias("high_bound"),
        )
        .withColumn(
            "passed",
            (F.col("low_bound") <= F.col("payment_count")) & (F.col("payment_count") <= F.col("high_bound")),
        )
    )


def contract_audit(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Audit silver tables against their contracts: types, non-null columns, primary keys.

    Types come from each table's schema; null and key counts from one
    aggregate pass per table. Lineage columns are not audited.
    """
    spark = next(iter(silver_tables.values())).sparkSession
    type_rows = []
    frames = []
    for entity, df in silver_tables.items():
        contract = K.CONTRACTS[entity]
        stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for f in contract.fields:
            ok = stored.get(f.name) == f.dtype
            type_rows.append((entity, f.name, "type", 0 if ok else 1))
        measures = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(contract.key).alias("_keys")]
        non_null = [f.name for f in contract.fields if not f.nullable]
        measures += [F.count_if(F.col(c).isNull()).alias(c) for c in non_null]
        stats = df.agg(*measures)
        stack = ", ".join(f"'{c}', `{c}`" for c in non_null)
        nulls = stats.selectExpr(
            f"stack({len(non_null)}, {stack}) as (column_name, violations)"
        ).select(
            F.lit(entity).alias("table_name"),
            "column_name",
            F.lit("not_null").alias("check"),
            F.col("violations").cast("bigint").alias("violations"),
        )
        keys = stats.select(
            F.lit(entity).alias("table_name"),
            F.lit(contract.key).alias("column_name"),
            F.lit("primary_key").alias("check"),
            (F.col("_rows") - F.col("_keys")).cast("bigint").alias("violations"),
        )
        frames += [nulls, keys]
    types = spark.createDataFrame(
        type_rows, "table_name string, column_name string, check string, violations bigint"
    )
    return _union([types, *frames])


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders dated before their customer's signup date."""
    return (
        orders.select("order_id", "customer_id", "order_timestamp")
        .join(customers.select("customer_id", "signup_date"), "customer_id")
        .withColumn("_order_date", C.utc_date("order_timestamp"))
        .filter(F.col("_order_date") < F.col("signup_date"))
        .select(
            "order_id",
            "customer_id",
            "order_timestamp",
            "signup_date",
            F.datediff("signup_date", "_order_date").cast("int").alias("days_early"),
        )
    )


def layer_row_reconciliation(bronze, silver) -> DataFrame:
    """Bronze rows and distinct ids against silver rows, per entity."""
    frames = []
    for entity in K.ENTITIES:
        key = K.CONTRACTS[entity].key
        b = bronze(entity).agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_distinct(C.upper(key)).alias("bronze_ids"),
        )
        silver_rows = silver.table(entity).agg(F.count(F.lit(1))).scalar()
        frames.append(
            b.withColumn("silver_rows", silver_rows).select(
                F.lit(entity).alias("entity"),
                "bronze_rows",
                "bronze_ids",
                "silver_rows",
                (F.col("bronze_ids") - F.col("silver_rows")).alias("lost_ids"),
                C.rate("silver_rows", "bronze_ids").alias("kept_rate"),
            )
        )
    return _union(frames)


#: Columns whose NULLs the mart validation counts, per mart.
GOLD_NULL_COLUMNS = {
    "daily_revenue": ("order_date", "currency", "daily_revenue"),
    "sales_by_country": ("order_date", "country", "gross_revenue"),
    "top_products": ("product_id", "product_revenue", "units_sold"),
    "customer_revenue": ("customer_id", "lifetime_revenue"),
    "payment_success_rate": ("payment_date", "payment_method", "success_rate"),
    "shipment_delivery_summary": ("shipment_date", "shipping_country", "shipment_count"),
}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table; 0 for an empty one."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def null_counts(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """(table_name, column_name, null_count) for the listed columns; 0 on an empty table."""
    frames = []
    for name, cols in columns.items():
        stats = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            stats.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("bigint").alias("null_count"),
            )
        )
    return _union(frames)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every column of every table.

    One aggregate pass per table; distinct counts are exact.
    """
    frames = []
    for name, df in tables.items():
        measures = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            blank = (
                F.count_if(F.trim(c) == "")
                if f.dataType.simpleString() == "string"
                else F.lit(0).cast("bigint")
            )
            measures += [
                F.count_if(c.isNull()).alias(f"n_{f.name}"),
                blank.alias(f"b_{f.name}"),
                F.count_distinct(c).alias(f"d_{f.name}"),
            ]
        stats = df.agg(*measures)
        stack = ", ".join(
            f"'{f.name}', `n_{f.name}`, `b_{f.name}`, `d_{f.name}`" for f in df.schema.fields
        )
        frames.append(
            stats.selectExpr(
                "_rows",
                f"stack({len(df.schema.fields)}, {stack}) as (column_name, null_count, blank_count, distinct_count)",
            ).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col("null_count").cast("bigint").alias("null_count"),
                F.col("blank_count").cast("bigint").alias("blank_count"),
                F.col("distinct_count").cast("bigint").alias("distinct_count"),
            )
        )
    return _union(frames)


def _profile_select(table: str, column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE trim({column}) = '')" if text else "0"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({column}) AS null_count, {blank} AS blank_count, "
        f"count(DISTINCT {column}) AS distinct_count FROM {table}"
    )


#: The bronze column profile as plain SQL over tables named bronze_<entity>, used to test ``column_profile``.
BRONZE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(f"bronze_{entity}", column, column != "_ingestion_timestamp")
    for entity in K.ENTITIES
    for column in (*K.CONTRACTS[entity].columns, "_ingestion_timestamp", "_source_file")
)


# Reference statements of the landed-data audits in plain SQL (DuckDB dialect)
# over the six bronze_<entity> tables, built on the silver reference's
# standardised rows; used to test the plans above.

def _latest_bronze_sql() -> str:
    parts = [silver_sql.SILVER_ALL_CTES]
    std = {"customers": "customers_std", "products": "products_std", "orders": "orders_std",
           "order_items": "items_std", "payments": "payments_std", "shipments": "shipments_std"}
    for entity, table in std.items():
        c = K.CONTRACTS[entity]
        inner = silver_sql.latest_sql(f"(SELECT * FROM {table} WHERE {c.key} IS NOT NULL)", c.key, c.columns[1:])
        parts.append(f"latest_{entity} AS ({inner})")
    return ",\n".join(parts)


_LATEST = _latest_bronze_sql()

AUDIT_ORPHANS_SQL = f"""WITH {_LATEST}
SELECT 'orders' AS table_name, 'orphan_customer_id' AS "check", count(*) AS violations FROM latest_orders
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM latest_customers)
UNION ALL SELECT 'order_items', 'orphan_order_id', count(*) FROM latest_order_items
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM latest_orders)
UNION ALL SELECT 'order_items', 'orphan_product_id', count(*) FROM latest_order_items
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM latest_products)
UNION ALL SELECT 'payments', 'orphan_order_id', count(*) FROM latest_payments
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM latest_orders)
UNION ALL SELECT 'shipments', 'orphan_order_id', count(*) FROM latest_shipments
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM latest_orders)"""

AUDIT_ARITHMETIC_SQL = f"""WITH {_LATEST}
SELECT 'order_items' AS table_name, 'line_total' AS "check", count(*) AS violations FROM latest_order_items
  WHERE line_total <> round(quantity * unit_price - discount_amount, 2)
UNION ALL SELECT 'orders', 'total_amount', count(*) FROM latest_orders
  WHERE total_amount <> subtotal_amount + tax_amount + shipping_amount"""

AUDIT_SUBTOTALS_SQL = f"""WITH {_LATEST}, sums AS (
  SELECT order_id, sum(line_total) AS s FROM latest_order_items GROUP BY order_id
)
SELECT 'orders' AS table_name, 'subtotal_mismatch' AS "check", count(*) AS violations
FROM latest_orders o LEFT JOIN sums USING (order_id)
WHERE o.subtotal_amount IS NOT NULL AND o.subtotal_amount <> coalesce(sums.s, 0)"""

AUDIT_CHRONOLOGY_SQL = f"""WITH {_LATEST}
SELECT 'payments' AS table_name, 'payment_before_order' AS "check", count(*) AS violations
  FROM latest_payments p JOIN latest_orders o USING (order_id) WHERE p.payment_timestamp < o.order_timestamp
UNION ALL SELECT 'shipments', 'shipment_before_order', count(*)
  FROM latest_shipments s JOIN latest_orders o USING (order_id) WHERE s.shipment_timestamp < o.order_timestamp
UNION ALL SELECT 'shipments', 'delivery_before_shipment', count(*)
  FROM latest_shipments WHERE delivery_timestamp < shipment_timestamp"""

AUDIT_DUPLICATE_EMAILS_SQL = f"""WITH {_LATEST}
SELECT email, count(DISTINCT customer_id) AS customer_count, min(customer_id) AS first_customer_id
FROM latest_customers WHERE email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(DISTINCT customer_id) >= 2"""

AUDIT_PAYMENT_VOLUME_SQL = f"""WITH {_LATEST}, n AS (
  SELECT (SELECT count(*) FROM latest_orders) AS order_count, (SELECT count(*) FROM latest_payments) AS payment_count
)
SELECT order_count, payment_count, order_count AS low_bound, (order_count * 17) // 15 AS high_bound,
       payment_count BETWEEN order_count AND (order_count * 17) // 15 AS passed
FROM n"""

GOLD_NULL_COUNTS_SQL = f"WITH {gold_sql.MART_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM mart_{mart}"
    for mart, cols in GOLD_NULL_COLUMNS.items()
    for c in cols
)

_SILVER_TABLES = {e: f"silver_{e}" for e in K.ENTITIES}

LAYER_ROW_RECONCILIATION_SQL = f"WITH {silver_sql.SILVER_ALL_CTES}, counts AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, (SELECT count(*) FROM bronze_{e}) AS bronze_rows, "
    f"(SELECT count(DISTINCT upper(trim({K.CONTRACTS[e].key}))) FROM bronze_{e}) AS bronze_ids, "
    f"(SELECT count(*) FROM {_SILVER_TABLES[e]}) AS silver_rows"
    for e in K.ENTITIES
) + """
)
SELECT entity, bronze_rows, bronze_ids, silver_rows, bronze_ids - silver_rows AS lost_ids,
       CASE WHEN bronze_ids = 0 THEN 1.0 ELSE ((20000 * silver_rows + bronze_ids) // (2 * bronze_ids)) / 10000.0 END
         AS kept_rate
FROM counts"""
