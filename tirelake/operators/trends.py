"""What customers come back for: retention, sizes per car, answers to price changes, expected demand."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY_SUM, ratio
from tirelake.functions.scan import prefix_sums
from tirelake.functions.text import strip_blanks
from tirelake.operators.price_history import stored_versions

# Days after which an order counts half as much for the forecast.
HALF_LIFE_DAYS = 120

CUSTOMER_RETENTION_SQL = """
WITH orders AS (SELECT customer_id, total, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM shop_orders),
first AS (SELECT customer_id, min(month) AS cohort FROM orders GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM first GROUP BY 1),
grid AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM orders), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INT) AS months_later, g.customers, count(DISTINCT o.customer_id) AS active,
  CAST(CAST(count(DISTINCT o.customer_id) * 20000 + g.customers AS HUGEINT) // (2 * g.customers) / 10000 AS DECIMAL(5,4)) AS retained,
  CAST(coalesce(sum(o.total), 0) AS DECIMAL(18,2)) AS revenue
FROM grid g LEFT JOIN (SELECT * FROM orders JOIN first USING (customer_id)) o ON o.cohort = g.cohort AND o.month = g.month
GROUP BY g.cohort, g.month, g.customers
"""

VEHICLE_TIRE_SIZES_SQL = """
WITH owned AS (SELECT DISTINCT lower(trim(make)) AS make, lower(trim(model)) AS model, customer_id FROM vehicles
               WHERE trim(make) <> '' AND trim(model) <> ''),
bought AS (SELECT DISTINCT o.customer_id, p.width, p.profile, p.rim FROM shop_orders o JOIN order_items i ON i.order_id = o.id
           JOIN products p ON p.id = i.product_id WHERE p.width IS NOT NULL AND p.profile IS NOT NULL AND p.rim IS NOT NULL),
buyers AS (SELECT make, model, width, profile, rim, count(*) AS buyers FROM owned JOIN bought USING (customer_id) GROUP BY ALL),
owners AS (SELECT make, model, count(*) AS owners FROM owned GROUP BY ALL)
SELECT make, model, width, profile, rim, buyers, owners, CAST((buyers * 20000 + owners) // (2 * owners) / 10000 AS DECIMAL(5,4)) AS share,
  CAST(row_number() OVER (PARTITION BY make, model ORDER BY buyers DESC, width, profile, rim) AS INT) AS position
FROM buyers JOIN owners USING (make, model)
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first month order again in every later month, and for how much."""
    monthly = (orders.groupBy("customer_id", F.trunc("created_at", "month").alias("month")).agg(F.sum("total").alias("total")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = (monthly.join(first, "customer_id").groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("active"), F.sum("total").alias("revenue")))
    # One row for each pair of months.
    latest = active.withColumn("latest", F.max("month").over(Window.partitionBy()))
    grid = (latest.where("month = cohort").select("cohort", F.col("active").alias("customers"), F.explode(
        F.sequence("cohort", "latest", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("month")))
    returned = F.coalesce("active", F.lit(0)).cast("bigint")
    return (grid.join(active, ["cohort", "month"], "left")
            .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "customers", returned.alias("active"),
                    ratio(returned, F.col("customers")).cast("decimal(5,4)").alias("retained"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def vehicle_tire_sizes(vehicles: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """The tire sizes that owners of each car model bought, most frequent first."""
    name = lambda column: F.lower(strip_blanks(F.col(column))).alias(column)
    size, car = ["width", "profile", "rim"], ["make", "model"]
    owned = vehicles.select(name("make"), name("model"), "customer_id").where("make != '' and model != ''").distinct()
    sold = (order_items.select("order_id", "product_id").join(products.select(F.col("id").alias("product_id"), *size).dropna(subset=size), "product_id")
            .select("order_id", *size).distinct())
    bought = sold.join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id").select("customer_id", *size).distinct()
    buyers = owned.join(bought, "customer_id").groupBy(*car, *size).agg(F.count(F.lit(1)).alias("buyers"))
    owners = owned.groupBy(*car).agg(F.count(F.lit(1)).alias("owners"))
    place = F.row_number().over(Window.partitionBy(*car).orderBy(F.desc("buyers"), *size))
    return (buyers.join(owners, car)
            .select(*car, *size, "buyers", "owners", ratio(F.col("buyers"), F.col("owners")).cast("decimal(5,4)").alias("share"), place.alias("position")))


def price_change_effects(products: DataFrame, changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Views and adds of every product under each of its prices.

    ``requests`` holds the distinct ``product_view`` and ``cart_add`` requests. A product's
    neighbouring versions of equal price are one period.
    """
    in_order = Window.partitionBy("product_id").orderBy(F.col("from_seq").asc_nulls_first())
    same = F.col("price").eqNullSafe(F.lag("price").over(in_order)) & F.col("from_seq").isNotNull()
    periods = (stored_versions(products, changes).withColumn("same", same).where("not same")
               .select("product_id", F.row_number().over(in_order).alias("period"), "price", "from_seq"))
    asked = requests.select("product_id", "seq", "kind", F.when(F.col("quantity").isNull(), 1).when(F.col("quantity") < 1, 0)
                            .otherwise(F.col("quantity")).alias("units"))
    begins = periods.where("from_seq is not null").select("product_id", F.col("from_seq").alias("seq"), F.lit(1).alias("begins"))
    # Counting the prices before a request splits a product that most requests are about into ranges.
    placed = prefix_sums(asked.unionByName(begins, allowMissingColumns=True), ["product_id"], "seq", {"earlier": F.col("begins")}, inclusive=False)
    counts = (placed.where("kind is not null").groupBy("product_id", (F.col("earlier") + 1).cast("int").alias("period"))
              .agg(F.count_if(F.col("kind") == "product_view").alias("views"), F.count_if(F.col("kind") == "cart_add").alias("adds"),
                   F.sum(F.when(F.col("kind") == "cart_add", F.col("units"))).alias("units")))
    number = lambda column: F.coalesce(column, F.lit(0)).cast("bigint").alias(column)
    return (periods.join(counts, ["product_id", "period"], "left")
            .select("product_id", "period", "price", "from_seq", number("views"), number("adds"), number("units"))
            .withColumn("add_rate", ratio(F.col("adds"), F.col("views"))))


def _units(during: Column, weight: Column) -> Column:
    return F.sum(F.when(during, F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)) * weight))


def demand_forecast(products: DataFrame, orders: DataFrame, order_items: DataFrame, start: datetime, days: int) -> DataFrame:
    """Units of each product expected in the ``days`` from ``start`` on, beside those ordered then.

    The forecast is the product's daily average over all orders before ``start``, in which an
    order counts half after ``HALF_LIFE_DAYS``. Most tires sell too seldom for a few past
    weeks to tell more than that.
    """
    at, end = F.lit(start), F.lit(start + timedelta(days=days))
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    since = orders.where(F.col("created_at") < at).agg(F.datediff(at, F.min("created_at"))).first()[0]
    all_days = (1 - decay ** ((since or 0) + 1)) / (1 - decay)
    sold = (order_items.select("order_id", "product_id", "quantity")
            .join(orders.where(F.col("created_at") < end).select(F.col("id").alias("order_id"), "created_at"), "order_id"))
    age = F.datediff(at, F.col("created_at"))
    units = sold.groupBy("product_id").agg(
        (_units(F.col("created_at") < at, F.pow(F.lit(decay), age)) * days / all_days).alias("forecast"),
        _units(F.col("created_at") >= at, F.lit(1)).alias("actual"))
    return (products.select(F.col("id").alias("product_id")).join(units, "product_id", "left")
            .select("product_id", F.round(F.coalesce("forecast", F.lit(0.0)), 6).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))
