"""Order history, detail documents, progress, invoices and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelake.operators import orders as ops
from tirelake.sources.tables import ShopTables


def order_history(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.order_history(t.shop_orders, t.addresses, t.order_items, customer_id)


def order_headers(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.order_headers(t.shop_orders, t.addresses, customer_id)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.order_lines(t.order_items, t.products)


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.order_payments(t.payments, t.cards)


def order_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.order_exchanges(t.exchanges, t.coupons)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.order_documents(t.shop_orders, t.addresses, t.order_items, t.products,
                               t.payments, t.cards, t.exchanges, t.coupons)


def export_order_documents(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Every order as one JSON document; written to ``out_dir`` when given."""
    docs = order_documents(spark, data_dir)
    if out_dir is not None:
        ops.write_order_documents(docs, out_dir)
    return ops.order_documents_json(docs)


def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_progress(ShopTables(spark, data_dir).shop_orders)


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_timeline(ShopTables(spark, data_dir).shop_orders)


def order_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_invoices(order_documents(spark, data_dir))
