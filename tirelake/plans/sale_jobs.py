"""The sale day: what its shoppers saw, and what their checkouts bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelake.operators import checkout, sale_day
from tirelake.sources.requests import request_log, typed_requests
from tirelake.sources.tables import ShopTables, write_tables


def _replayed(spark: SparkSession, data_dir: str) -> tuple[ShopTables, dict[str, DataFrame], sale_day.SaleDay]:
    t, log = ShopTables(spark, data_dir), request_log(spark, data_dir, "sale_requests")
    requests = {kind: typed_requests(log, kind) for kind in sale_day.CART_KINDS}
    return t, requests, sale_day.replay_sale_day(requests, t.cart_items, t.products, t.coupons)


def viewed_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shopper saw at every cart view, and which lines could no longer be bought."""
    t, requests, day = _replayed(spark, data_dir)
    return sale_day.viewed_carts(day, requests["cart_view"].where("customer_id is not null"), t.products)


def sale_day_checkouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each of the day's checkouts succeeded, and why not: ``seq, accepted, reason, total``.

    With ``out_dir``, writes there all tables as the day leaves them, or none.
    """
    t, _, day = _replayed(spark, data_dir)
    if out_dir is not None:
        tables = checkout.checkout_apply(spark, day.decisions, sale_day.checkout_lines(day.seen), t.products, t.coupons,
                                         t.shop_orders, t.order_items, t.payments)
        write_tables(spark, {**tables, "cart_items": day.cart_items}, out_dir)
    return day.decisions.select("seq", "accepted", "reason", "total")
