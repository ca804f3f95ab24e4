"""Dashboard reports, audits and exchange look-ups."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tirelake.operators import exchanges as exch
from tirelake.operators import references
from tirelake.operators import reports as ops
from tirelake.operators import trends, visits
from tirelake.sources.requests import distinct_requests, request_log, typed_requests
from tirelake.sources.tables import ShopTables, write_tables


def revenue_by_day(spark: SparkSession, data_dir: str, start: date | None = None,
                   end: date | None = None) -> DataFrame:
    return ops.revenue_by_day(ShopTables(spark, data_dir).shop_orders, start, end)


def sales_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_month_over_month(ShopTables(spark, data_dir).shop_orders)


def pending_exchanges(spark: SparkSession, data_dir: str, status: str = "PENDENTE") -> DataFrame:
    return ops.pending_exchanges(ShopTables(spark, data_dir).exchanges, status)


def free_freight_audit(spark: SparkSession, data_dir: str, threshold: str = "900.00") -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.free_freight_audit(t.shop_orders, t.order_items, threshold)


def exchange_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = typed_requests(request_log(spark, data_dir), "exchange")
    return ops.exchange_window_audit(reqs, ShopTables(spark, data_dir).shop_orders)


def payment_reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.payment_reconciliation_audit(t.shop_orders, t.payments)


def exchangeable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return exch.exchangeable_lines(t.order_items, t.exchanges)


def exchange_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = typed_requests(request_log(spark, data_dir), "exchange")
    return exch.exchange_conflicts(reqs, ShopTables(spark, data_dir).exchanges)


def exchange_values(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = typed_requests(request_log(spark, data_dir), "exchange")
    return exch.exchange_values(reqs, ShopTables(spark, data_dir).order_items)


def best_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k products by units sold, with revenue and number of orders."""
    t = ShopTables(spark, data_dir)
    return ops.best_sellers(t.order_items, t.products, k)


def bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Products to suggest on each product's page."""
    return ops.bought_together(ShopTables(spark, data_dir).order_items, k)


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits reach a product, the cart and the checkout per day."""
    return visits.visit_funnel(request_log(spark, data_dir))


def reference_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State of every reference between tables; with ``out_dir``, also writes the rows at fault."""
    tables = ShopTables(spark, data_dir)
    if out_dir is not None:
        write_tables(spark, {"reference_problems": references.reference_problems(tables)}, out_dir)
    return references.reference_audit(tables)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month come back later, and what they spend."""
    return trends.customer_retention(ShopTables(spark, data_dir).shop_orders)


def vehicle_tire_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tire sizes that the owners of each car model buy, for the search by car."""
    t = ShopTables(spark, data_dir)
    return trends.vehicle_tire_sizes(t.vehicles, t.shop_orders, t.order_items, t.products)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tire was viewed and put into carts under each of its prices."""
    log = request_log(spark, data_dir)
    requests = distinct_requests(log.select("seq", "kind", "product_id", "quantity"), ["product_view", "cart_add"])
    return trends.price_change_effects(ShopTables(spark, data_dir).products, typed_requests(log, "product_change"), requests)


def demand_forecast(spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 11, 3, tzinfo=timezone.utc),
                    days: int = 28) -> DataFrame:
    """Units of each tire expected in the days from ``start`` on, beside those ordered then."""
    t = ShopTables(spark, data_dir)
    return trends.demand_forecast(t.products, t.shop_orders, t.order_items, start, days)
