"""Checkout decisions, their application, and the checkout batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelake.operators import checkout as ops
from tirelake.sources.requests import request_log, typed_requests
from tirelake.session import materialize
from tirelake.sources.tables import ShopTables, write_tables


def _decide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    checkouts = typed_requests(request_log(spark, data_dir), "checkout")
    return ops.checkout_decisions(checkouts, t.cart_items, t.products, t.coupons)


def checkout_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or refuse each checkout request as if served one by one in arrival order."""
    return _decide(spark, data_dir).select("seq", "accepted", "reason", "total")


def checkout_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipts of accepted checkouts; with ``out_dir``, writes every changed table
    there together (orders, lines, payments, products, coupons, carts), or none."""
    t = ShopTables(spark, data_dir)
    decisions = materialize(_decide(spark, data_dir), "checkout-decisions")
    tables = ops.checkout_apply(spark, decisions, t.cart_items, t.products, t.coupons,
                                t.shop_orders, t.order_items, t.payments)
    if out_dir is not None:
        write_tables(spark, tables, out_dir)
    return tables["receipts"]
