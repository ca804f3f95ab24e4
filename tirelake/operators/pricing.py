"""Checkout pricing, stock checks and card-split validation, each request alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY, MONEY_SUM
from tirelake.operators.carts import line_value
from tirelake.operators.coupons import checkout_claims, lowest_qualifying

DEFAULT_FREIGHT = "15.00"
MIN_CARD_AMOUNT = "10.00"
PAYMENT_TOLERANCE = "0.01"


def sellable_lines(checkouts: DataFrame, cart_items: DataFrame,
                   products: DataFrame | None = None) -> DataFrame:
    """Per checkout, the buyer's stored lines with ``expires_at`` after the request.

    With ``products`` given, lines of missing products drop out and the
    product's current stock is attached.  ``cart_items`` may instead hold the
    lines that each request saw, named by the request's ``seq``.
    """
    owner = "seq" if "seq" in cart_items.columns else "customer_id"
    lines = cart_items.select(F.col("id").alias("line_id"), owner, "product_id",
                              "quantity", "unit_price", "expires_at")
    out = (checkouts.select("seq", "ts", "customer_id")
           .join(lines, owner, "inner")
           .where(F.col("expires_at") > F.col("ts")))
    if products is not None:
        out = out.join(products.select(F.col("id").alias("product_id"), "stock"),
                       "product_id", "inner")
    return out


def checkout_stock_check(checkouts: DataFrame, cart_items: DataFrame,
                         products: DataFrame) -> DataFrame:
    """The lines each checkout would sell, flagged when stock is short."""
    reqs = checkouts.where(F.col("customer_id").isNotNull())
    lines = sellable_lines(reqs, cart_items, products)
    short = F.coalesce(F.coalesce(F.col("stock"), F.lit(0)) < F.col("quantity"), F.lit(False))
    return lines.select("seq", "line_id", "product_id", "quantity", "stock",
                        short.alias("short"))


def freight_charged(sent: Column) -> Column:
    """The freight a checkout pays: the sent value unless absent, junk or zero."""
    return F.when(sent.isNull() | (sent == 0), F.lit(DEFAULT_FREIGHT).cast(MONEY)) \
        .otherwise(sent).cast(MONEY)


def coupon_discounts(checkouts: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per checkout: discount of its eligible coupons and whether all slots are fine.

    Returns seq, discount, coupons_ok and the coupon ids of slots 1 and 2.
    """
    claims = checkout_claims(checkouts)
    best = lowest_qualifying(claims, coupons, "code", ["seq", "slot"])
    per_claim = claims.join(best, ["seq", "slot"], "left")
    return per_claim.groupBy("seq").agg(
        F.max("same_code").alias("same_code"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("raw_discount"),
        F.bool_and(F.col("coupon_id").isNotNull()).alias("all_eligible"),
        F.max(F.when(F.col("slot") == 1, F.col("coupon_id"))).alias("coupon_1"),
        F.max(F.when(F.col("slot") == 2, F.col("coupon_id"))).alias("coupon_2"),
    ).select("seq",
             F.when(F.col("same_code"), F.lit(0)).otherwise(F.col("raw_discount"))
             .cast(MONEY_SUM).alias("discount"),
             (~F.col("same_code") & F.col("all_eligible")).alias("coupons_ok"),
             "coupon_1", "coupon_2")


def checkout_pricing(checkouts: DataFrame, cart_items: DataFrame,
                     coupons: DataFrame) -> DataFrame:
    """Subtotal of live lines, freight, discount, total and line count per checkout."""
    reqs = checkouts.where(F.col("parsed") & F.col("customer_id").isNotNull())
    goods = (sellable_lines(reqs, cart_items).groupBy("seq")
             .agg(F.sum(line_value(F.col("quantity"), F.col("unit_price"))).alias("subtotal"),
                  F.count(F.lit(1)).alias("line_count")))
    disc = coupon_discounts(reqs, coupons)
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0)).cast(MONEY_SUM)
    discount = F.coalesce(F.col("discount"), F.lit(0)).cast(MONEY_SUM)
    freight = freight_charged(F.col("freight_sent"))
    return (reqs.select("seq", "freight_sent").join(goods, "seq", "left")
            .join(disc, "seq", "left")
            .select("seq", subtotal.alias("subtotal"), freight.alias("freight"),
                    discount.alias("discount"),
                    F.greatest(F.lit(0), subtotal + freight - discount).cast(MONEY_SUM)
                    .alias("total"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
                    .alias("line_count"),
                    F.coalesce(F.col("coupons_ok"), F.lit(True)).alias("coupons_ok"),
                    "coupon_1", "coupon_2"))


def payment_reason(cards: Column, total: Column) -> Column:
    """First failing card rule, or NULL when the split is acceptable."""
    n = F.coalesce(F.size(cards), F.lit(0))
    any_null = F.exists(cards, lambda c: c["amount"].isNull())
    card_sum = F.aggregate(cards, F.lit(0).cast(MONEY_SUM),
                           lambda acc, c: (acc + c["amount"]).cast(MONEY_SUM))
    return (F.when(cards.isNull() | (n == 0), F.lit("no_cards"))
            .when(n > 2, F.lit("too_many_cards"))
            .when(any_null | (F.abs(card_sum - total) > F.lit(PAYMENT_TOLERANCE).cast(MONEY)),
                  F.lit("payment_mismatch"))
            .when(F.exists(cards, lambda c: c["amount"] < F.lit(MIN_CARD_AMOUNT).cast(MONEY)),
                  F.lit("card_below_minimum")))


def payment_validation(checkouts: DataFrame, pricing: DataFrame) -> DataFrame:
    """Card count, sum within one cent of the total, and the per-card minimum."""
    reqs = checkouts.where(F.col("parsed") & F.col("customer_id").isNotNull())
    joined = reqs.select("seq", "cards").join(pricing.select("seq", "total"), "seq", "inner")
    reason = payment_reason(F.col("cards"), F.col("total"))
    card_sum = F.when(~F.coalesce(F.exists(F.col("cards"), lambda c: c["amount"].isNull()),
                                  F.lit(False)),
                      F.aggregate(F.coalesce(F.col("cards"), F.array()),
                                  F.lit(0).cast(MONEY_SUM),
                                  lambda acc, c: (acc + c["amount"]).cast(MONEY_SUM)))
    return joined.select("seq", "total",
                         F.coalesce(F.size("cards"), F.lit(0)).cast("int").alias("cards"),
                         card_sum.alias("card_sum"), reason.isNull().alias("accepted"),
                         reason.alias("reason"))
