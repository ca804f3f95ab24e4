"""Cart listing, valuation, guest carts, coupons and checkout pricing jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tirelake.operators import carts as ops
from tirelake.operators import coupons, pricing
from tirelake.plans.defaults import DEFAULT_AS_OF
from tirelake.sources.requests import request_log, typed_requests
from tirelake.sources.tables import ShopTables, write_tables


def _kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return typed_requests(request_log(spark, data_dir), kind)


def cart_contents(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.cart_contents(t.cart_items, t.products, as_of)


def cart_totals(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.cart_totals(t.customers, t.cart_items, t.products, as_of)


def cart_unit_counts(spark: SparkSession, data_dir: str,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.cart_unit_counts(t.cart_items, _kind(spark, data_dir, "guest_merge"), as_of)


def effective_carts(spark: SparkSession, data_dir: str,
                    as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.effective_carts(t.cart_items, t.products, _kind(spark, data_dir, "guest_merge"),
                               as_of)


def guest_cart_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.guest_cart_quotes(_kind(spark, data_dir, "cart_add"),
                                 ShopTables(spark, data_dir).products)


def build_guest_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.build_guest_carts(_kind(spark, data_dir, "cart_add"),
                                 ShopTables(spark, data_dir).products)


def purge_expired_carts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Kept lines; with ``out_dir``, also writes them as the new cart_items table."""
    kept = ops.purge_expired_carts(ShopTables(spark, data_dir).cart_items, as_of)
    if out_dir is not None:
        write_tables(spark, {"cart_items": kept.withColumnRenamed("line_id", "id")}, out_dir)
    return kept


def cart_time_left(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.cart_time_left(ShopTables(spark, data_dir).cart_items, as_of)


def coupon_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_eligibility(_kind(spark, data_dir, "coupon_claim"),
                                      ShopTables(spark, data_dir).coupons)


def coupon_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_redemptions(_kind(spark, data_dir, "checkout"),
                                      ShopTables(spark, data_dir).coupons)


def cart_discount_preview(spark: SparkSession, data_dir: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    claims = _kind(spark, data_dir, "coupon_claim")
    checks = coupons.coupon_eligibility(claims, t.coupons).join(
        claims.select("seq", "customer_id"), "seq")
    return ops.cart_discount_preview(t.cart_items, t.products,
                                     _kind(spark, data_dir, "guest_merge"), checks, as_of)


def checkout_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return pricing.checkout_stock_check(_kind(spark, data_dir, "checkout"), t.cart_items,
                                        t.products)


def checkout_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return pricing.checkout_pricing(_kind(spark, data_dir, "checkout"), t.cart_items,
                                    t.coupons).drop("coupon_1", "coupon_2")


def payment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    checkouts = _kind(spark, data_dir, "checkout")
    priced = pricing.checkout_pricing(checkouts, t.cart_items, t.coupons)
    return pricing.payment_validation(checkouts, priced)
