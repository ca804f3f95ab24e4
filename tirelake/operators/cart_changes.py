"""Stored-cart changes: adds, quantity sets, removals, clears and guest merges.

Each operator applies one kind of cart request as if one by one in ``seq``
order and returns per-request outcomes plus the new ``cart_items`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.operators.arrival import consumed_before, settle_in_arrival_order
from tirelake.operators.carts import renewed_expiry
from tirelake.operators.changes import max_id, with_new_ids
from tirelake.session import materialize

CART_COLUMNS = ["id", "customer_id", "product_id", "quantity", "unit_price", "expires_at"]


def first_lines(cart_items: DataFrame) -> DataFrame:
    """The stored line of each (customer, product): the lowest id, expired or not."""
    return cart_items.groupBy("customer_id", "product_id").agg(
        F.min_by(F.struct("id", "quantity", "unit_price", "expires_at"), "id").alias("line"))


def add_to_carts(cart_items: DataFrame, products: DataFrame, cart_adds: DataFrame):
    """Logged-in adds in arrival order: active product, and stock for the new total.

    Per (customer, product) the added quantities compete for
    ``stock - quantity already in the line``; a refused add consumes nothing.
    Returns ``(outcomes, new_cart_items)``.
    """
    adds = (cart_adds.where(F.col("customer_id").isNotNull())
            .select("seq", "ts", "customer_id", "product_id",
                    F.coalesce(F.col("quantity"), F.lit(1)).cast("bigint").alias("qty")))
    prod = products.select(F.col("id").alias("product_id"), "active", "stock",
                           F.col("price").alias("current_price"))
    existing = first_lines(cart_items)
    base = (adds.join(prod, "product_id", "left").join(existing, ["customer_id", "product_id"],
                                                         "left")
            .withColumn("held", F.coalesce(F.col("line.quantity").cast("bigint"), F.lit(0))))
    fixed = (F.when(F.col("qty") < 1, F.lit("bad_quantity"))
             .when(~F.coalesce(F.col("active"), F.lit(False)), F.lit("unavailable"))
             .when(F.coalesce(F.col("stock"), F.lit(0)) < F.col("qty"),
                   F.lit("insufficient_stock")))
    base = materialize(base.withColumn("fixed_reason", fixed), "cart-adds")
    claims = base.select(
        "seq", F.concat_ws(":", F.col("customer_id").cast("string"),
                           F.col("product_id").cast("string")).alias("resource"),
        F.col("qty").alias("need"), F.col("qty").alias("amount"),
        (F.coalesce(F.col("stock"), F.lit(0)).cast("bigint") - F.col("held")).alias("capacity"))
    candidates = base.where(F.col("fixed_reason").isNull()).select("seq")
    decided = settle_in_arrival_order(claims.join(candidates, "seq", "left_semi"), candidates)
    before = consumed_before(claims, decided).select("seq", "taken")
    out = base.join(decided, "seq", "left").join(before, "seq", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False)) & F.col("fixed_reason").isNull()
    reason = F.when(F.col("fixed_reason").isNotNull(), F.col("fixed_reason")).when(
        ~accepted, F.lit("insufficient_stock"))
    after = F.col("held") + F.coalesce(F.col("taken"), F.lit(0)) + F.when(
        accepted, F.col("qty")).otherwise(F.lit(0))
    has_line = F.col("line").isNotNull() | (F.coalesce(F.col("taken"), F.lit(0)) > 0) | accepted
    outcomes = out.select("seq", accepted.alias("accepted"), reason.alias("reason"),
                          F.when(has_line, after).cast("bigint").alias("line_quantity"),
                          "customer_id", "product_id", "ts", "qty", "current_price", "line")

    won = outcomes.where(F.col("accepted")).groupBy("customer_id", "product_id").agg(
        F.sum("qty").alias("added"), F.max_by("ts", "seq").alias("last_ts"),
        F.first("current_price").alias("current_price"),
        F.first("line").alias("line"))
    touched_old = won.where(F.col("line").isNotNull()).select(
        F.col("line.id").alias("id"), "added", "last_ts")
    kept = (cart_items.join(touched_old, "id", "left")
            .withColumns({
                "quantity": F.when(F.col("added").isNull(), F.col("quantity")).otherwise(
                    (F.coalesce(F.col("quantity"), F.lit(0)) + F.col("added")).cast("int")),
                "expires_at": F.when(F.col("added").isNull(), F.col("expires_at"))
                .otherwise(renewed_expiry(F.col("last_ts")))})
            .select(*CART_COLUMNS))
    fresh = with_new_ids(won.where(F.col("line").isNull()),
                         [F.col("customer_id"), F.col("product_id")], max_id(cart_items))
    fresh_rows = fresh.select("id", "customer_id", "product_id",
                              F.col("added").cast("int").alias("quantity"),
                              F.col("current_price").alias("unit_price"),
                              renewed_expiry(F.col("last_ts")).alias("expires_at"))
    return (outcomes.select("seq", "accepted", "reason", "line_quantity"),
            kept.unionByName(fresh_rows))


def set_cart_quantities(cart_items: DataFrame, products: DataFrame, cart_sets: DataFrame):
    """Quantity changes checked for quantity, ownership and stock; the last accepted wins.

    Returns ``(outcomes, new_cart_items)``.
    """
    lines = cart_items.select(F.col("id").alias("cart_item_id"),
                              F.col("customer_id").alias("owner"), "product_id")
    prod = products.select(F.col("id").alias("product_id"), "stock",
                           F.lit(True).alias("_exists"))
    reqs = (cart_sets.select("seq", "ts", "customer_id", "cart_item_id", "quantity")
            .join(lines, "cart_item_id", "left").join(prod, "product_id", "left"))
    reason = (F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity"))
              .when(F.col("owner").isNull() | (F.col("owner") != F.col("customer_id"))
                    | F.col("customer_id").isNull(), F.lit("not_found"))
              .when(F.col("_exists").isNull()
                    | (F.coalesce(F.col("stock"), F.lit(0)) < F.col("quantity")),
                    F.lit("insufficient_stock")))
    judged = reqs.withColumn("reason", reason)
    last = (judged.where(F.col("reason").isNull()).groupBy("cart_item_id")
            .agg(F.max_by(F.struct("seq", "quantity", "ts"), "seq").alias("w")))
    outcomes = (judged.join(last, "cart_item_id", "left")
                .select("seq", F.col("cart_item_id").alias("line_id"),
                        F.col("reason").isNull().alias("accepted"), "reason",
                        F.coalesce(F.col("w.seq") == F.col("seq"), F.lit(False)).alias("final")))
    new_cart = (cart_items.join(last.withColumnRenamed("cart_item_id", "id"), "id", "left")
                .withColumns({
                    "quantity": F.coalesce(F.col("w.quantity"), F.col("quantity")),
                    "expires_at": F.when(F.col("w").isNull(), F.col("expires_at"))
                    .otherwise(renewed_expiry(F.col("w.ts")))})
                .select(*CART_COLUMNS))
    return outcomes, new_cart


def remove_cart_items(cart_items: DataFrame, removals: DataFrame):
    """Line removals and whole-cart clears in arrival order.

    Each line disappears at the first request that can delete it: a removal
    of that line by its owner or any clear by its owner.  A removal is
    accepted only when it is that first request.  Returns
    ``(outcomes, new_cart_items)``.
    """
    reqs = removals.where(F.col("customer_id").isNotNull()
                          & F.col("kind").isin("cart_remove", "cart_clear"))
    first_remove = (reqs.where(F.col("kind") == "cart_remove")
                    .groupBy(F.col("cart_item_id").alias("id"), "customer_id")
                    .agg(F.min("seq").alias("by_remove")))
    first_clear = (reqs.where(F.col("kind") == "cart_clear").groupBy("customer_id")
                   .agg(F.min("seq").alias("by_clear")))
    fate = (cart_items.select("id", "customer_id")
            .join(first_remove, ["id", "customer_id"], "left")
            .join(first_clear, "customer_id", "left")
            .withColumn("gone_at", F.least("by_remove", "by_clear")))
    gone = fate.where(F.col("gone_at").isNotNull()).select("id", "gone_at")
    removed = gone.groupBy(F.col("gone_at").alias("seq")).agg(
        F.count(F.lit(1)).alias("removed"))
    out = reqs.select("seq", "kind").join(removed, "seq", "left")
    n = F.coalesce(F.col("removed"), F.lit(0)).cast("bigint")
    accepted = (F.col("kind") == "cart_clear") | (n > 0)
    outcomes = out.select("seq", "kind", accepted.alias("accepted"),
                          F.when(~accepted, F.lit("not_found")).alias("reason"),
                          n.alias("removed"))
    return outcomes, cart_items.join(gone, "id", "left_anti").select(*CART_COLUMNS)


def merge_guest_carts(cart_items: DataFrame, guest_merges: DataFrame, products: DataFrame):
    """Carts sent at login merged into stored carts: quantities add, stored price wins.

    Items naming no product, or without quantity or price, are skipped and
    reported.  Returns ``(merged, skipped, new_cart_items)``.
    """
    items = (guest_merges.where(F.col("parsed") & F.col("customer_id").isNotNull())
             .select("seq", "ts", "customer_id", F.posexplode(F.coalesce("items", F.array()))
                     .alias("pos", "item"))
             .select("seq", "ts", "customer_id", "pos",
                     F.col("item.product_id").alias("product_id"),
                     F.col("item.quantity").alias("qty"),
                     F.col("item.unit_price").alias("price")))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    judged = items.join(known, "product_id", "left").withColumn(
        "skip", F.when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when(F.col("qty").isNull(), F.lit("missing_quantity"))
        .when(F.col("price").isNull(), F.lit("missing_price")))
    skipped = judged.where(F.col("skip").isNotNull()).select(
        "seq", "pos", "customer_id", "product_id", F.col("skip").alias("reason"))
    kept = judged.where(F.col("skip").isNull())
    per_pair = kept.groupBy("customer_id", "product_id").agg(
        F.sum("qty").alias("added"), F.min_by("price", F.struct("seq", "pos")).alias("first_price"),
        F.max_by("ts", "seq").alias("last_ts"))
    existing = first_lines(cart_items)
    merged = (per_pair.join(existing, ["customer_id", "product_id"], "left")
              .select("customer_id", "product_id",
                      (F.coalesce(F.col("line.quantity").cast("bigint"), F.lit(0))
                       + F.col("added")).alias("quantity"),
                      F.when(F.col("line").isNotNull(), F.col("line.unit_price"))
                      .otherwise(F.col("first_price")).alias("unit_price"),
                      renewed_expiry(F.col("last_ts")).alias("expires_at"),
                      F.col("line").isNull().alias("new_line"),
                      F.col("line.id").alias("line_id")))
    updates = merged.where(~F.col("new_line")).select(
        F.col("line_id").alias("id"), F.col("quantity").alias("_q"),
        F.col("expires_at").alias("_e"))
    kept_rows = (cart_items.join(updates, "id", "left")
                 .withColumns({"quantity": F.coalesce(F.col("_q").cast("int"), F.col("quantity")),
                               "expires_at": F.coalesce(F.col("_e"), F.col("expires_at"))})
                 .select(*CART_COLUMNS))
    fresh = with_new_ids(merged.where(F.col("new_line")),
                         [F.col("customer_id"), F.col("product_id")], max_id(cart_items))
    new_cart = kept_rows.unionByName(fresh.select(
        "id", "customer_id", "product_id", F.col("quantity").cast("int"), "unit_price",
        "expires_at"))
    return merged.drop("line_id"), skipped, new_cart
