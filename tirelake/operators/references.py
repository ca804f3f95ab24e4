"""References between the shop's tables: rows that are missing or belong to someone else."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each referring column with the table that it names and the tables that hold it.
REFERENCES = {
    "customer_id": ("customers", ["addresses", "cards", "vehicles", "coupons", "cart_items", "shop_orders"]),
    "product_id": ("products", ["cart_items", "order_items", "exchanges"]),
    "order_id": ("shop_orders", ["order_items", "payments", "exchanges"]),
    "address_id": ("addresses", ["shop_orders"]),
    "card_id": ("cards", ["payments"]),
    "coupon_id": ("coupons", ["shop_orders", "exchanges"]),
}
OWNED = ("address_id", "card_id", "coupon_id")


def _references(tables: Mapping[str, DataFrame], table: str, column: str) -> DataFrame:
    """``row_id, value`` of one reference, with ``ordered`` and the ``buyer`` if the value has an owner."""
    rows = tables[table].withColumnsRenamed({"id": "row_id", column: "value"})
    if column not in OWNED:
        return rows.select("row_id", "value", F.lit(False).alias("ordered"), F.lit(None).cast("long").alias("buyer"))
    if table == "shop_orders":
        return rows.select("row_id", "value", F.lit(True).alias("ordered"), F.col("customer_id").alias("buyer"))
    orders = tables["shop_orders"].groupBy(F.col("id").alias("order_id")).agg(F.min("customer_id").alias("buyer"))
    return (rows.join(orders.withColumn("found", F.lit(True)), "order_id", "left")
            .select("row_id", "value", F.coalesce("found", F.lit(False)).alias("ordered"), "buyer"))


def _checked(references: DataFrame, tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Add whether the value names no row (``missing``) or one of another customer (``foreign``)."""
    owner = F.min("customer_id") if column in OWNED else F.lit(None).cast("long")
    named = (tables[REFERENCES[column][0]].groupBy(F.col("id").alias("value")).agg(owner.alias("owner"))
             .withColumn("exists", F.lit(True)))
    return references.join(named, "value", "left").withColumns({
        "missing": F.col("value").isNotNull() & F.col("exists").isNull(),
        "foreign": F.col("ordered") & F.col("owner").isNotNull() & ~F.col("owner").eqNullSafe(F.col("buyer")),
    })


def _each() -> list[tuple[str, str]]:
    return [(table, column) for column, (_, holders) in REFERENCES.items() for table in holders]


def reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per reference: its rows, NULLs, dangling rows and values, and rows of another customer.

    Equal references are counted before they are looked up, so a best-seller or the many
    NULLs of a column reach the join as one row.
    """
    def audit(table: str, column: str) -> DataFrame:
        counted = _references(tables, table, column).groupBy("value", "ordered", "buyer").agg(F.count("*").alias("n"))
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
        return _checked(counted, tables, column).agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), total(F.lit(True)).alias("total_rows"),
            total(F.col("value").isNull()).alias("nulls"), total(F.col("missing")).alias("dangling"),
            F.count_distinct(F.when(F.col("missing"), F.col("value"))).alias("missing_ids"),
            total(F.col("foreign")).alias("foreign_owner"))

    return reduce(DataFrame.unionAll, (audit(*each) for each in _each()))


def reference_problems(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows behind the audit's figures: ``table_name, row_id, column_name, value, problem``."""
    def problems(table: str, column: str) -> DataFrame:
        rows = _references(tables, table, column).where(F.col("value").isNotNull())
        return _checked(rows, tables, column).where(F.col("missing") | F.col("foreign")).select(
            F.lit(table).alias("table_name"), "row_id", F.lit(column).alias("column_name"), "value",
            F.when(F.col("missing"), "dangling").otherwise("foreign_owner").alias("problem"))

    return reduce(DataFrame.unionAll, (problems(*each) for each in _each()))
