"""Shop visits: how far they get, and how many carts are left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT_KINDS = ["product_view", "cart_view", "cart_add", "cart_set", "cart_remove", "cart_clear",
               "coupon_claim", "checkout"]
VISIT_GAP_MINUTES = 30

VISIT_FUNNEL_SQL = """
WITH seen AS (
    SELECT DISTINCT seq, ts, kind, CASE WHEN customer_id IS NOT NULL THEN 'customer' ELSE 'guest' END AS visitor,
           coalesce(CAST(customer_id AS VARCHAR), guest_id) AS who
    FROM api_requests
    WHERE kind IN ('product_view', 'cart_view', 'cart_add', 'cart_set', 'cart_remove', 'cart_clear',
                   'coupon_claim', 'checkout')
      AND coalesce(CAST(customer_id AS VARCHAR), guest_id) IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY visitor, who ORDER BY ts, seq) + INTERVAL 30 MINUTE, true) AS fresh
    FROM seen
), numbered AS (
    SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY visitor, who ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
), visits AS (
    SELECT visitor, min(ts) AS started, bool_or(kind = 'product_view') AS viewed, bool_or(kind = 'cart_add') AS added,
           bool_or(kind = 'checkout') AS checked_out
    FROM numbered GROUP BY visitor, who, visit
)
SELECT CAST(started AS DATE) AS day, visitor, count(*) AS visits, count(*) FILTER (viewed) AS viewed,
       count(*) FILTER (added) AS added, count(*) FILTER (checked_out) AS checked_out,
       count(*) FILTER (added AND NOT checked_out) AS abandoned
FROM visits GROUP BY 1, 2
"""


def visit_funnel(log: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits per day and visitor type, and how many saw a product, filled a cart and checked out.

    A visit ends when its visitor pauses for more than ``gap_minutes``, and counts for the
    UTC day on which it starts. Requests without a customer or guest, or without a time, are
    left out. A visitor's requests are put in order of time, whatever their order in the log.
    """
    seen = (log.where(F.col("kind").isin(VISIT_KINDS) & F.col("ts").isNotNull()
                      & F.coalesce(F.col("customer_id").cast("string"), F.col("guest_id")).isNotNull())
            .select("seq", "ts", "kind", "customer_id", F.when(F.col("customer_id").isNull(), F.col("guest_id")).alias("guest"))
            .distinct())
    in_order = Window.partitionBy("customer_id", "guest").orderBy("ts", "seq")
    fresh = F.coalesce(F.col("ts") > F.lag("ts").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    visits = (seen.withColumn("fresh", fresh.cast("int")).withColumn("visit", F.sum("fresh").over(in_order))
              .groupBy("customer_id", "guest", "visit")
              .agg(F.min("ts").alias("started"), *[F.bool_or(F.col("kind") == kind).alias(name) for name, kind in
                                                   (("viewed", "product_view"), ("added", "cart_add"), ("checked_out", "checkout"))]))
    return (visits.groupBy(F.to_date("started").alias("day"),
                           F.when(F.col("customer_id").isNull(), "guest").otherwise("customer").alias("visitor"))
            .agg(F.count("*").alias("visits"), F.count_if("viewed").alias("viewed"), F.count_if("added").alias("added"),
                 F.count_if("checked_out").alias("checked_out"),
                 F.count_if(F.col("added") & ~F.col("checked_out")).alias("abandoned")))
