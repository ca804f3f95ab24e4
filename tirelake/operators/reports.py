"""Dashboard figures and policy audits over orders, payments and exchanges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY_SUM
from tirelake.functions.ordering import partition_position
from tirelake.operators.carts import line_value

FREE_FREIGHT_THRESHOLD = "900.00"
EXCHANGE_WINDOW_DAYS = 30


def revenue_by_day(orders: DataFrame, start: date | None = None,
                   end: date | None = None) -> DataFrame:
    """Orders and revenue per UTC day over an inclusive, optionally open, range."""
    df = orders.withColumn("day", F.to_date("created_at"))
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return df.groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                 F.sum("total").cast(MONEY_SUM).alias("revenue"))


def sales_month_over_month(orders: DataFrame) -> DataFrame:
    """Monthly sales and the percent change on the calendar month just before."""
    monthly = (orders.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
               .agg(F.sum("total").cast(MONEY_SUM).alias("sales")))
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("sales").alias("prev_sales"))
    pct = F.when(F.col("prev_sales").isNull() | (F.col("prev_sales") == 0), F.lit(None)) \
        .otherwise(F.round((F.col("sales") - F.col("prev_sales")) * 100 / F.col("prev_sales"), 2))
    return (monthly.join(prev, "month", "left")
            .select("month", "sales", "prev_sales", pct.cast("decimal(10,2)")
                    .alias("pct_change")))


def pending_exchanges(exchanges: DataFrame, status: str = "PENDENTE") -> DataFrame:
    """One row: exchange lines with ``status`` and the distinct orders among them."""
    return (exchanges.where(F.col("status") == F.lit(status))
            .agg(F.lit(status).alias("status"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


def order_subtotals(order_items: DataFrame) -> DataFrame:
    """Goods value per order: sum of quantity x unit price, NULL parts adding 0."""
    return order_items.groupBy("order_id").agg(
        F.sum(line_value(F.col("quantity"), F.col("unit_price"))).alias("subtotal"))


def free_freight_audit(orders: DataFrame, order_items: DataFrame,
                       threshold: str = FREE_FREIGHT_THRESHOLD) -> DataFrame:
    """Orders whose goods exceed the free-freight threshold yet paid freight."""
    return (orders.where(F.col("freight") > 0)
            .select(F.col("id").alias("order_id"), "customer_id", "freight")
            .join(order_subtotals(order_items), "order_id", "inner")
            .where(F.col("subtotal") > F.lit(threshold).cast("decimal(12,2)"))
            .select("order_id", "customer_id", F.col("subtotal").cast(MONEY_SUM), "freight"))


def exchange_window_audit(exchange_requests: DataFrame, orders: DataFrame,
                          window_days: int = EXCHANGE_WINDOW_DAYS) -> DataFrame:
    """Exchange requests made more than ``window_days`` x 24 hours after the order."""
    micros_per_day = 86_400_000_000
    reqs = exchange_requests.where(F.col("parsed")).select(
        "seq", F.col("exchange_order_id").alias("order_id"), F.col("ts").alias("requested_at"))
    gap = F.unix_micros("requested_at") - F.unix_micros("ordered_at")
    return (reqs.join(orders.select(F.col("id").alias("order_id"),
                                    F.col("created_at").alias("ordered_at")),
                      "order_id", "inner")
            .where(gap > F.lit(window_days * micros_per_day))
            .select("seq", "order_id", "ordered_at", "requested_at",
                    F.floor(gap / F.lit(micros_per_day)).cast("int").alias("days")))


def payment_reconciliation_audit(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders without payments, or whose payments miss the total by over one cent."""
    paid = payments.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(MONEY_SUM).alias("paid"),
        F.count(F.lit(1)).alias("payments"))
    return (orders.select(F.col("id").alias("order_id"), "total")
            .join(paid, "order_id", "left")
            .where(F.col("paid").isNull()
                   | (F.abs(F.col("paid") - F.col("total")) > F.lit("0.01").cast("decimal(3,2)")))
            .select("order_id", "total", "paid",
                    F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments")))


# Reference SQL (DuckDB) for the reports with default parameters.
REVENUE_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS revenue
FROM shop_orders GROUP BY 1
"""

SALES_MONTH_OVER_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
                  CAST(sum(total) AS DECIMAL(18,2)) AS sales
           FROM shop_orders GROUP BY 1)
SELECT m.month, m.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL
            ELSE CAST(round(CAST((m.sales - p.sales) * 100 AS DECIMAL(38,10)) / p.sales, 2)
                      AS DECIMAL(10,2)) END AS pct_change
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

PENDING_EXCHANGES_SQL = """
SELECT 'PENDENTE' AS status, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM exchanges WHERE status = 'PENDENTE'
"""

FREE_FREIGHT_AUDIT_SQL = """
WITH s AS (SELECT order_id, sum(COALESCE(quantity * unit_price, 0)) AS subtotal
           FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, o.customer_id, CAST(s.subtotal AS DECIMAL(18,2)) AS subtotal, o.freight
FROM shop_orders o JOIN s ON s.order_id = o.id
WHERE s.subtotal > 900.00 AND o.freight > 0
"""

PAYMENT_RECONCILIATION_AUDIT_SQL = """
WITH p AS (SELECT order_id, CAST(sum(COALESCE(amount, 0)) AS DECIMAL(18,2)) AS paid,
                  CAST(count(*) AS BIGINT) AS payments
           FROM payments GROUP BY order_id)
SELECT o.id AS order_id, o.total, p.paid, CAST(COALESCE(p.payments, 0) AS BIGINT) AS payments
FROM shop_orders o LEFT JOIN p ON p.order_id = o.id
WHERE p.paid IS NULL OR abs(p.paid - o.total) > 0.01
"""


def best_sellers(order_items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold (a top-k report by design).

    Units and revenue are summed per product with map-side partial aggregation
    before the small top-k is taken; ties go to the lower product id.
    """
    sold = order_items.groupBy("product_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("units"),
        F.sum(line_value(F.col("quantity"), F.col("unit_price"))).cast(MONEY_SUM)
        .alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    top = (sold.join(products.select(F.col("id").alias("product_id"), "brand", "model"),
                     "product_id", "left")
           .orderBy(F.col("units").desc(), F.col("product_id")).limit(k))
    rank = Window.orderBy(F.col("units").desc(), F.col("product_id"))
    return top.select(F.row_number().over(rank).alias("position"), "product_id", "brand",
                      "model", "units", "revenue", "orders")


BEST_SELLERS_SQL = """
WITH s AS (SELECT product_id, CAST(sum(COALESCE(quantity, 0)) AS BIGINT) AS units,
                  CAST(sum(COALESCE(quantity * unit_price, 0)) AS DECIMAL(18,2)) AS revenue,
                  CAST(count(DISTINCT order_id) AS BIGINT) AS orders
           FROM order_items GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY s.units DESC, s.product_id) AS INTEGER) AS position,
       s.product_id, p.brand, p.model, s.units, s.revenue, s.orders
FROM s LEFT JOIN products p ON p.id = s.product_id
ORDER BY s.units DESC, s.product_id
LIMIT 10
"""


BOUGHT_TOGETHER_SQL = """
WITH sold AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sales AS (
    SELECT product_id, count(*) AS n FROM sold GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS position FROM pairs
)
SELECT product_id, CAST(position AS INT) AS position, other_id, orders,
       CAST((20000 * orders + n) // (2 * n) AS DECIMAL(18, 0)) * 0.0001 AS share
FROM ranked JOIN sales USING (product_id) WHERE position <= 5
"""


def bought_together(order_items: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others found in most of its orders (a top-k report by design).

    Repeated lines count once. An order pairs its own products only, and each pair is
    formed and counted once, then read in both directions.
    """
    sold = order_items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    pairs = (sold.join(sold.withColumnRenamed("product_id", "other_id"), "order_id").where("product_id < other_id")
             .groupBy("product_id", "other_id").agg(F.count("*").alias("orders")))
    both = pairs.select(F.explode(F.array(F.struct("product_id", "other_id", "orders"), F.struct(
        F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "orders"))).alias("p")).select("p.*")
    best = both.withColumn("position", partition_position(["product_id"], [F.col("orders").desc(), F.col("other_id")])).where(
        F.col("position") <= k)
    sales = sold.groupBy("product_id").agg(F.count("*").alias("n"))
    share = F.round(F.col("orders").cast("decimal(18,0)") / F.col("n").cast("decimal(18,0)"), 4)
    return best.join(sales, "product_id").select("product_id", "position", "other_id", "orders", share.cast("decimal(5,4)").alias("share"))
