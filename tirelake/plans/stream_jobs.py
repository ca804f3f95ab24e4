"""Streaming jobs run over a data folder's request log until it is fully read.

Each job streams ``<data_dir>/api_requests.parquet`` with an ``availableNow``
trigger into a sink and checkpoint under ``work_dir`` (default: a fresh
folder under the cluster's ``spark.checkpoint.dir``), then returns the
maintained result.  Calling again with the same ``work_dir`` resumes from the
checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelake.session import scratch_path
from tirelake.sources.tables import ShopTables, write_tables
from tirelake.streaming import cart_expiry, cart_state, request_tables, stock, status


def _log_source(data_dir: str) -> str:
    """A glob over the folder's request-log file(s); new files matching it stream in."""
    return f"{data_dir.rstrip('/')}/api_requests*.parquet"


def request_tables_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Split the log into one typed table per kind below ``<work_dir>/sink`` and count their requests."""
    work = work_dir or scratch_path(spark, "request-tables-stream")
    request_tables.start_request_tables_stream(spark, _log_source(data_dir), f"{work}/sink", f"{work}/checkpoint",
                                               max_files_per_trigger, data_dir)
    return request_tables.table_summary(spark, f"{work}/sink")


def stock_level_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current stock per product after streaming every stock movement."""
    work = work_dir or scratch_path(spark, "stock-level-stream")
    products = ShopTables(spark, data_dir).products
    stock.start_stock_level_stream(spark, _log_source(data_dir), products, f"{work}/sink",
                                   f"{work}/checkpoint", max_files_per_trigger, data_dir)
    return stock.current_stock(spark, products, f"{work}/sink")


def order_status_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest status per order; with ``out_dir``, writes the updated shop_orders there."""
    work = work_dir or scratch_path(spark, "order-status-stream")
    orders = ShopTables(spark, data_dir).shop_orders
    status.start_order_status_stream(spark, _log_source(data_dir), orders, f"{work}/sink",
                                     f"{work}/checkpoint", max_files_per_trigger, data_dir)
    latest = status.latest_status(spark, orders, f"{work}/sink")
    if out_dir is not None:
        write_tables(spark, {"shop_orders": status.orders_with_status(orders, latest)}, out_dir)
    return latest


def cart_expiry_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of cart activity per (customer, product) with their expiry."""
    work = work_dir or scratch_path(spark, "cart-expiry-stream")
    cart_expiry.start_cart_expiry_stream(spark, _log_source(data_dir), f"{work}/sink",
                                         f"{work}/checkpoint", max_files_per_trigger, data_dir)
    return cart_expiry.runs_from_sink(spark, f"{work}/sink")


def cart_state_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Every customer's live cart lines after streaming all cart requests.

    ``line_id`` is NULL for lines the stream created (they get ids when a
    batch job writes them as a table).
    """
    work = work_dir or scratch_path(spark, "cart-state-stream")
    t = ShopTables(spark, data_dir)
    cart_state.start_cart_state_stream(spark, _log_source(data_dir), t.cart_items, t.products,
                                       f"{work}/sink", f"{work}/checkpoint",
                                       max_files_per_trigger, data_dir)
    return cart_state.live_carts(spark, t.cart_items, f"{work}/sink")
