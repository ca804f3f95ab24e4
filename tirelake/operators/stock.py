"""Stock movements: the running ledger and the new stock per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.functions.scan import prefix_sum


def stock_ledger(products: DataFrame, movements: DataFrame,
                 bucket_width: int | None = 1 << 20) -> DataFrame:
    """Stock after every signed movement of a known product, in arrival order.

    The running sum per product is split into ``seq`` ranges (see
    :func:`tirelake.functions.scan.prefix_sum`), so the best-selling product
    does not serialize into one task.
    """
    moves = movements.join(products.select(F.col("id").alias("product_id"),
                                           F.coalesce("stock", F.lit(0)).alias("opening")),
                           "product_id", "inner")
    ledger = prefix_sum(moves, ["product_id"], "seq",
                        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint"), "_run",
                        bucket_width)
    return ledger.select("seq", "product_id", F.col("quantity").alias("delta"),
                         (F.col("opening") + F.col("_run")).cast("bigint").alias("stock_after"))


def stock_changes(movements: DataFrame) -> DataFrame:
    """Per product: summed signed change and number of movements (map-side combined)."""
    return movements.groupBy("product_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")).alias("change"),
        F.count(F.lit(1)).alias("moves"))


def adjust_stock(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Every product's old and new stock after all movements (no floor at zero)."""
    changes = stock_changes(movements)
    return (products.select(F.col("id").alias("product_id"), F.col("stock").alias("old_stock"))
            .join(changes, "product_id", "left")
            .select("product_id", "old_stock",
                    (F.coalesce(F.col("old_stock"), F.lit(0)).cast("bigint")
                     + F.coalesce(F.col("change"), F.lit(0))).alias("stock"),
                    F.coalesce(F.col("moves"), F.lit(0)).cast("bigint").alias("moves")))


def restocked_products(products: DataFrame, movements: DataFrame) -> DataFrame:
    """The products table with the new stock (as the table's INT column)."""
    changes = stock_changes(movements).select(F.col("product_id").alias("id"), "change")
    return (products.join(changes, "id", "left")
            .withColumn("stock", F.when(F.col("change").isNull(), F.col("stock")).otherwise(
                (F.coalesce(F.col("stock"), F.lit(0)) + F.col("change")).cast("int")))
            .select(*products.columns))


# Reference SQL (DuckDB).
_MOVES = """(SELECT DISTINCT seq, product_id, quantity FROM api_requests
              WHERE kind = 'stock_move')"""

STOCK_LEDGER_SQL = f"""
SELECT m.seq, m.product_id, m.quantity AS delta,
       CAST(COALESCE(p.stock, 0) + sum(COALESCE(m.quantity, 0)) OVER (
            PARTITION BY m.product_id ORDER BY m.seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stock_after
FROM {_MOVES} m JOIN products p ON p.id = m.product_id
"""

ADJUST_STOCK_SQL = f"""
WITH c AS (SELECT product_id, sum(COALESCE(quantity, 0)) AS change, count(*) AS moves
           FROM {_MOVES} m GROUP BY product_id)
SELECT p.id AS product_id, p.stock AS old_stock,
       CAST(COALESCE(p.stock, 0) + COALESCE(c.change, 0) AS BIGINT) AS stock,
       CAST(COALESCE(c.moves, 0) AS BIGINT) AS moves
FROM products p LEFT JOIN c ON c.product_id = p.id
"""
