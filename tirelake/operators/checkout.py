"""Checkout: decide competing requests, then turn accepted ones into orders.

A checkout sells the buyer's live cart lines, spends the coupons it names and
empties the buyer's whole cart.  Requests compete in arrival order for three
kinds of resource: each product's stock, each single-use coupon, and each
buyer's cart (a cart can be bought once).  Everything else a request needs is
fixed before the competition (its login, address, cards, coupon eligibility
and card split against its price), so those checks run as plain columns and
only the survivors enter :func:`settle_in_arrival_order`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY, MONEY_SUM
from tirelake.functions.status import CHECKOUT_STATUS
from tirelake.operators.arrival import consumed_before, fits, settle_in_arrival_order
from tirelake.operators.changes import max_id, with_new_ids
from tirelake.operators.pricing import checkout_pricing, payment_reason, sellable_lines
from tirelake.session import materialize

# Need given to a line of unknown quantity: it never fails a stock check.
_NEVER_SHORT = -(1 << 62)
PAYMENT_STATUS = "APROVADO"


def _line_claims(lines: DataFrame, carts_shared: bool) -> DataFrame:
    """Claims on stock, and on the cart itself where several requests see the same stored one."""
    stock = lines.select(
        "seq", F.concat(F.lit("p:"), F.col("product_id").cast("string")).alias("resource"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(_NEVER_SHORT)).alias("need"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("amount"),
        F.coalesce(F.col("stock").cast("bigint"), F.lit(0)).alias("capacity"))
    if not carts_shared:
        return stock
    cart = lines.select(
        "seq", F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("resource"),
        F.lit(1).cast("bigint").alias("need"), F.lit(1).cast("bigint").alias("amount"),
        F.lit(1).cast("bigint").alias("capacity"))
    return stock.unionByName(cart)


def _coupon_claims(priced: DataFrame) -> DataFrame:
    slots = F.array_distinct(F.filter(F.array("coupon_1", "coupon_2"), lambda c: c.isNotNull()))
    return priced.select("seq", F.explode(slots).alias("coupon_id")).select(
        "seq", F.concat(F.lit("k:"), F.col("coupon_id").cast("string")).alias("resource"),
        F.lit(1).cast("bigint").alias("need"), F.lit(1).cast("bigint").alias("amount"),
        F.lit(1).cast("bigint").alias("capacity"))


def checkout_facts(checkouts: DataFrame, cart_items: DataFrame, products: DataFrame,
                   coupons: DataFrame):
    """Static facts per request, sold lines, and claims.

    Returns ``(facts, lines, claims)``: ``facts`` has one row per request with
    the fixed checks, price and coupons; ``lines`` the lines each would sell;
    ``claims`` the resource claims of every request that gets past its
    login, address and card-list checks.
    """
    reqs = checkouts
    priced = checkout_pricing(reqs, cart_items, coupons)
    lines = sellable_lines(reqs.where(F.col("parsed") & F.col("customer_id").isNotNull()),
                           cart_items, products)
    has_lines = lines.select("seq").distinct().withColumn("has_lines", F.lit(True))
    n_cards = F.coalesce(F.size("cards"), F.lit(0))
    facts = (reqs.select("seq", "ts", "customer_id", "address_id", "cards", "parsed")
             .join(priced, "seq", "left").join(has_lines, "seq", "left")
             .withColumns({
                 "pre_reason": (F.when(~F.col("parsed"), F.lit("malformed"))
                                .when(F.col("customer_id").isNull(), F.lit("not_authenticated"))
                                .when(F.col("address_id").isNull(), F.lit("address_missing"))
                                .when(n_cards == 0, F.lit("no_cards"))),
                 "cart_empty": F.col("has_lines").isNull(),
                 "pay_reason": payment_reason(F.col("cards"), F.col("total")),
             }))
    # The claims read prices and coupons too: compute them once.
    facts = materialize(facts, "checkout-facts")
    competing = facts.where(F.col("pre_reason").isNull()).select("seq")
    claims = (_line_claims(lines.join(competing, "seq", "left_semi"), "seq" not in cart_items.columns)
              .unionByName(_coupon_claims(facts.join(competing, "seq", "left_semi"))))
    return facts, lines, claims


def checkout_decisions(checkouts: DataFrame, cart_items: DataFrame, products: DataFrame,
                       coupons: DataFrame) -> DataFrame:
    """Accept or refuse every checkout with its first failing reason.

    ``cart_items`` are the stored carts, which an accepted checkout empties, or
    else the lines that each request saw (with its ``seq``).
    Returns seq, accepted, reason, total (NULL unless accepted) and, for
    :func:`checkout_apply`, the facts each accepted request was decided on.
    """
    facts, _, claims = checkout_facts(checkouts, cart_items, products, coupons)
    # Read several times below: materialize them once in the checkpoint folder.
    claims = materialize(claims, "checkout-claims")
    return explain_checkouts(facts, claims, settle_checkouts(facts, claims))


def settle_checkouts(facts: DataFrame, claims: DataFrame) -> DataFrame:
    """``seq, accepted`` of the checkouts that pass all fixed checks and so compete for their claims."""
    fixed_ok = (F.col("pre_reason").isNull() & ~F.col("cart_empty")
                & F.coalesce(F.col("coupons_ok"), F.lit(False))
                & (F.coalesce(F.size("cards"), F.lit(0)) <= 2) & F.col("pay_reason").isNull())
    candidates = facts.where(fixed_ok).select("seq")
    return settle_in_arrival_order(claims.join(candidates, "seq", "left_semi"), candidates)


def explain_checkouts(facts: DataFrame, claims: DataFrame, decided: DataFrame) -> DataFrame:
    """The settled checkouts and all others, in the form of :func:`checkout_decisions`."""
    explained = fits(consumed_before(claims, decided)).groupBy("seq").agg(
        F.bool_or(F.col("resource").startswith("c:") & ~F.col("fits")).alias("cart_taken"),
        F.bool_or(F.col("resource").startswith("p:") & ~F.col("fits")).alias("short"),
        F.bool_or(F.col("resource").startswith("k:") & ~F.col("fits")).alias("coupon_spent"))
    out = facts.join(decided, "seq", "left").join(explained, "seq", "left")
    reason = (F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
              .when(F.col("cart_empty") | flag("cart_taken"), F.lit("cart_empty"))
              .when(flag("short"), F.lit("insufficient_stock"))
              .when(~F.coalesce(F.col("coupons_ok"), F.lit(False)) | flag("coupon_spent"),
                    F.lit("coupon_invalid"))
              .when(F.coalesce(F.size("cards"), F.lit(0)) > 2, F.lit("too_many_cards"))
              .when(F.col("pay_reason").isNotNull(), F.col("pay_reason")))
    accepted = flag("accepted") & reason.isNull()
    return out.select(
        "seq", accepted.alias("accepted"), F.when(~accepted, reason).alias("reason"),
        F.when(accepted, F.col("total")).alias("total"),
        "ts", "customer_id", "address_id", "cards", "freight", "coupon_1", "coupon_2")


def flag(name: str) -> Column:
    """A boolean column read as false when NULL."""
    return F.coalesce(F.col(name), F.lit(False))


def checkout_apply(spark: SparkSession, decisions: DataFrame, cart_items: DataFrame,
                   products: DataFrame, coupons: DataFrame, orders: DataFrame,
                   order_items: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Turn accepted checkouts into new tables and receipts.

    Returns a dict with the new ``shop_orders``, ``order_items``, ``payments``,
    ``products`` (stock lowered), ``coupons`` (applied ones used),
    ``cart_items`` (buyers' whole carts deleted) and the ``receipts``.
    Refused requests change nothing.
    """
    won = decisions.where(F.col("accepted"))
    new_orders = with_new_ids(
        won.select("seq", "customer_id", "address_id", "ts", "freight", "total",
                   F.coalesce("coupon_1", "coupon_2").alias("coupon_id")),
        [F.col("seq")], max_id(orders))
    order_rows = new_orders.select(
        "id", "customer_id", "address_id", F.lit(CHECKOUT_STATUS).alias("status"),
        F.col("freight").cast(MONEY), F.col("total").cast(MONEY), "coupon_id",
        F.col("ts").alias("created_at"))
    order_of = new_orders.select("seq", F.col("id").alias("order_id"))

    sold = (sellable_lines(won.select("seq", "ts", "customer_id"), cart_items, products)
            .join(order_of, "seq"))
    line_rows = with_new_ids(sold, [F.col("seq"), F.col("line_id")], max_id(order_items)).select(
        "id", "order_id", "product_id", "quantity", "unit_price")
    paid = (won.select("seq", F.posexplode("cards").alias("pos", "card"))
            .join(order_of, "seq"))
    payment_rows = with_new_ids(paid, [F.col("seq"), F.col("pos")], max_id(payments)).select(
        "id", "order_id", F.col("card.card_id").alias("card_id"),
        F.col("card.amount").cast(MONEY).alias("amount"),
        F.lit(PAYMENT_STATUS).alias("status"))

    sold_qty = sold.groupBy("product_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_sold"))
    new_products = (products.join(sold_qty.withColumnRenamed("product_id", "id"), "id", "left")
                    .withColumn("stock", F.when(F.col("_sold").isNull(), F.col("stock"))
                                .otherwise((F.coalesce(F.col("stock"), F.lit(0))
                                            - F.col("_sold")).cast("int")))
                    .select(*products.columns))
    spent = (won.select(F.explode(F.array("coupon_1", "coupon_2")).alias("id"))
             .where(F.col("id").isNotNull()).distinct().withColumn("_spent", F.lit(True)))
    new_coupons = (coupons.join(spent, "id", "left")
                   .withColumn("used", F.when(F.col("_spent"), F.lit(True))
                               .otherwise(F.col("used")))
                   .select(*coupons.columns))
    buyers = won.select("customer_id").distinct()
    new_cart = cart_items.join(buyers, "customer_id", "left_anti").select(*cart_items.columns)

    counts_l = line_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    counts_p = payment_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_count"))
    receipts = (new_orders.select("seq", "customer_id", "address_id",
                                  F.lit(CHECKOUT_STATUS).alias("status"),
                                  F.col("freight").cast(MONEY), F.col("total").cast(MONEY_SUM),
                                  "coupon_id", F.col("ts").alias("created_at"),
                                  F.col("id").alias("order_id"))
                .join(counts_l, "order_id", "left").join(counts_p, "order_id", "left")
                .select("seq", "customer_id", "address_id", "status", "freight", "total",
                        "coupon_id", "created_at",
                        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                        F.coalesce("payment_count", F.lit(0)).cast("bigint")
                        .alias("payment_count")))
    return {
        "shop_orders": orders.unionByName(order_rows),
        "order_items": order_items.unionByName(line_rows),
        "payments": payments.unionByName(payment_rows),
        "products": new_products,
        "coupons": new_coupons,
        "cart_items": new_cart,
        "receipts": receipts,
    }
