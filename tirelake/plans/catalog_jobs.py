"""Catalog search, offers, feed, featured products, lookups and stock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelake.operators import catalog as ops
from tirelake.operators import price_history as history
from tirelake.operators import stock
from tirelake.sources.requests import request_log, typed_requests
from tirelake.sources.tables import ShopTables, write_tables


def catalog_search(spark: SparkSession, data_dir: str, width: int | None = None,
                   profile: int | None = None, rim: int | None = None,
                   brand: str | None = None, active: bool | None = None) -> DataFrame:
    return ops.catalog_search(ShopTables(spark, data_dir).products, width, profile, rim, brand,
                              active)


def offer_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.offer_pricing(ShopTables(spark, data_dir).products)


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_feed(ShopTables(spark, data_dir).products)


def featured_products(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return ops.featured_products(ShopTables(spark, data_dir).products, k)


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    views = typed_requests(request_log(spark, data_dir), "product_view")
    return ops.lookup_by_key(views, ShopTables(spark, data_dir).products)


def low_stock(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    return ops.low_stock(ShopTables(spark, data_dir).products, threshold)


def _movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_requests(request_log(spark, data_dir), "stock_move")


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_ledger(ShopTables(spark, data_dir).products, _movements(spark, data_dir))


def adjust_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New stock per product; with ``out_dir``, also writes the new products table there."""
    products = ShopTables(spark, data_dir).products
    moves = _movements(spark, data_dir)
    if out_dir is not None:
        write_tables(spark, {"products": stock.restocked_products(products, moves)}, out_dir)
    return stock.adjust_stock(products, moves)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a product's cost, price and availability, to look up past prices."""
    changes = typed_requests(request_log(spark, data_dir), "product_change")
    return history.price_history(ShopTables(spark, data_dir).products, changes)
