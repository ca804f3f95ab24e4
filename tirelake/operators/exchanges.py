"""Returned order lines: what may still be returned, conflicts and values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY_SUM
from tirelake.operators.arrival import settle_in_arrival_order
from tirelake.operators.changes import max_id, with_new_ids
from tirelake.session import checkpoint_root, materialize


def exchangeable_lines(order_items: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Order lines with no exchange on their (order, product) and at least one unit."""
    done = exchanges.select("order_id", "product_id")
    return (order_items.where(F.col("quantity") >= 1)
            .join(done, ["order_id", "product_id"], "left_anti")
            .select(F.col("id").alias("line_id"), "order_id", "product_id", "unit_price",
                    F.col("quantity").alias("max_quantity")))


def requested_items(exchange_requests: DataFrame) -> DataFrame:
    """Parsed exchange requests, one row per listed item, with its list position."""
    return (exchange_requests.where(F.col("parsed"))
            .select("seq", "ts", "customer_id", F.col("exchange_order_id").alias("order_id"),
                    "action", F.posexplode(F.coalesce(F.col("items"), F.array()))
                    .alias("pos", "item"))
            .select("seq", "ts", "customer_id", "order_id", "action", "pos",
                    F.col("item.product_id").alias("product_id"),
                    F.col("item.quantity").alias("quantity")))


def exchange_conflicts(exchange_requests: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Requested items whose (order, product) already has a stored exchange."""
    done = exchanges.select("order_id", "product_id").distinct()
    return (requested_items(exchange_requests).select("seq", "order_id", "product_id")
            .join(done, ["order_id", "product_id"], "left_semi")
            .dropDuplicates(["seq", "product_id"])
            .select("seq", "order_id", "product_id"))


def paid_prices(order_items: DataFrame) -> DataFrame:
    """Per (order, product): the price paid on its lowest-id line, and that line."""
    return order_items.groupBy("order_id", "product_id").agg(
        F.min_by("unit_price", "id").alias("unit_price"),
        F.min_by("quantity", "id").alias("bought"), F.min("id").alias("line_id"))


def exchange_values(exchange_requests: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each return request valued at the prices paid, flagged when the claim differs."""
    reqs = exchange_requests.where(F.col("parsed"))
    priced = (requested_items(reqs).join(paid_prices(order_items),
                                         ["order_id", "product_id"], "left")
              .withColumn("is_priced", F.col("line_id").isNotNull()
                          & F.col("quantity").isNotNull()))
    per_req = priced.groupBy("seq").agg(
        F.sum(F.when(F.col("is_priced"), F.col("quantity") * F.col("unit_price")))
        .alias("value"),
        F.count_if(~F.col("is_priced")).alias("unpriced"))
    value = F.coalesce(F.col("value"), F.lit(0)).cast(MONEY_SUM)
    return (reqs.select("seq", F.col("exchange_order_id").alias("order_id"), "claimed_amount")
            .join(per_req, "seq", "left")
            .select("seq", "order_id", value.alias("value"),
                    F.coalesce(F.col("unpriced"), F.lit(0)).cast("int").alias("unpriced"),
                    F.col("claimed_amount").alias("claimed"),
                    (F.col("claimed_amount").isNull() | (F.col("claimed_amount") != value))
                    .alias("differs")))


VOUCHER_ACTION = "Vale-Troca"
VOUCHER_KIND = "troca"
VOUCHER_PREFIX = "TROCA-"
EXCHANGE_STATUS = "PENDENTE"
_CODE_SPACE = 36 ** 6


def _voucher_code(secret: str, coupon_id: Column, attempt: Column) -> Column:
    """Six base-36 characters from a keyed hash of the coupon id (and a retry number)."""
    h = F.pmod(F.xxhash64(F.lit(secret), coupon_id, attempt), F.lit(_CODE_SPACE))
    return F.concat(F.lit(VOUCHER_PREFIX), F.lpad(F.upper(F.conv(h.cast("string"), 10, 36)),
                                                  6, "0"))


def assign_voucher_codes(vouchers: DataFrame, coupons: DataFrame, secret: str) -> DataFrame:
    """Give each new voucher (``id``) a code no other coupon has.

    Codes come from a hash of a caller-supplied secret and the coupon id, so
    the same batch yields the same codes.  A code that collides with a
    stored code, or with another new voucher's (the lowest id keeps it), is
    rehashed with the next retry number until none collide.
    """
    checkpoint_root(vouchers.sparkSession)
    taken = coupons.select(F.col("code").alias("_code")).distinct()
    state = vouchers.withColumn("attempt", F.lit(0)).withColumn(
        "code", _voucher_code(secret, F.col("id"), F.col("attempt")))
    while True:
        state = materialize(state, "voucher-codes")
        clash_stored = state.join(taken, F.col("code") == F.col("_code"), "left_semi") \
            .select("id", F.lit(True).alias("_clash"))
        clash_new = (state.withColumn("_rank", F.row_number().over(
            Window.partitionBy("code").orderBy("id"))).where(F.col("_rank") > 1)
            .select("id", F.lit(True).alias("_clash")))
        clashes = clash_stored.unionByName(clash_new).distinct()
        if clashes.isEmpty():
            return state
        state = (state.join(clashes, "id", "left")
                 .withColumn("attempt", F.when(F.col("_clash"), F.col("attempt") + 1)
                             .otherwise(F.col("attempt")))
                 .withColumn("code", _voucher_code(secret, F.col("id"), F.col("attempt")))
                 .drop("_clash"))


def process_exchanges(exchange_requests: DataFrame, orders: DataFrame, order_items: DataFrame,
                      exchanges: DataFrame):
    """Decide return requests in arrival order.

    Fixed checks come first (malformed, not_owner, no_items, repeated_item,
    bad_quantity); then each (order, product) can be exchanged once, counting
    stored exchanges and earlier accepted requests (already_exchanged).
    Returns ``(decisions, accepted_items)`` where decisions are seq, accepted,
    reason, value, voucher.
    """
    reqs = exchange_requests.select("seq", "ts", "customer_id", "parsed", "exchange_order_id",
                                    "items", "action")
    owner = orders.select(F.col("id").alias("exchange_order_id"),
                          F.col("customer_id").alias("order_owner"))
    items = (reqs.where(F.col("parsed"))
             .select("seq", F.col("exchange_order_id").alias("order_id"),
                     F.posexplode(F.coalesce("items", F.array())).alias("pos", "item"))
             .select("seq", "order_id", "pos", F.col("item.product_id").alias("product_id"),
                     F.col("item.quantity").alias("quantity"))
             .join(paid_prices(order_items), ["order_id", "product_id"], "left"))
    items = materialize(items, "exchange-items")
    # A bought quantity that is unknown cannot be checked, so the item is refused.
    item_ok = F.coalesce(F.col("line_id").isNotNull() & F.col("quantity").isNotNull()
                         & (F.col("quantity") >= 1) & (F.col("quantity") <= F.col("bought")),
                         F.lit(False))
    per_req = items.groupBy("seq").agg(
        (F.count("product_id") > F.count_distinct("product_id")).alias("repeated"),
        F.bool_and(item_ok).alias("quantities_ok"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0))
        .cast(MONEY_SUM).alias("value"))
    stored = exchanges.select("order_id", "product_id").distinct().withColumn(
        "_stored", F.lit(True))
    claims = (items.join(stored, ["order_id", "product_id"], "left")
              .select("seq", F.concat_ws(":", F.col("order_id").cast("string"),
                                         F.col("product_id").cast("string")).alias("resource"),
                      F.lit(1).cast("bigint").alias("need"),
                      F.lit(1).cast("bigint").alias("amount"),
                      F.when(F.col("_stored"), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                      .alias("capacity")))
    base = reqs.join(owner, "exchange_order_id", "left").join(per_req, "seq", "left")
    n_items = F.coalesce(F.size("items"), F.lit(0))
    fixed = (F.when(~F.col("parsed"), F.lit("malformed"))
             .when(F.col("order_owner").isNull() | F.col("customer_id").isNull()
                   | (F.col("order_owner") != F.col("customer_id")), F.lit("not_owner"))
             .when(n_items == 0, F.lit("no_items"))
             .when(F.col("repeated"), F.lit("repeated_item"))
             .when(~F.coalesce(F.col("quantities_ok"), F.lit(False)), F.lit("bad_quantity")))
    base = materialize(base.withColumn("fixed_reason", fixed), "exchange-requests")
    candidates = base.where(F.col("fixed_reason").isNull()).select("seq")
    decided = settle_in_arrival_order(claims.join(candidates, "seq", "left_semi"), candidates)
    accepted = F.coalesce(F.col("accepted"), F.lit(False)) & F.col("fixed_reason").isNull()
    reason = F.when(F.col("fixed_reason").isNotNull(), F.col("fixed_reason")).when(
        ~accepted, F.lit("already_exchanged"))
    decisions = base.join(decided, "seq", "left").select(
        "seq", accepted.alias("accepted"), reason.alias("reason"),
        F.when(accepted, F.col("value")).alias("value"),
        (accepted & F.col("action").eqNullSafe(F.lit(VOUCHER_ACTION))).alias("voucher"),
        "customer_id", "ts")
    won_items = items.join(decisions.where(F.col("accepted")).select("seq", "voucher"), "seq")
    return decisions, won_items


def record_exchanges(decisions: DataFrame, won_items: DataFrame, exchanges: DataFrame,
                     coupons: DataFrame, secret: str):
    """New exchange rows and voucher coupons for accepted requests.

    Returns ``(new_exchanges, new_coupons)`` as whole tables.  Ids continue
    after the stored maximum in (seq, item) order and codes are repeatable.
    """
    vouchers = with_new_ids(
        decisions.where(F.col("voucher")).select("seq", "customer_id", "value"),
        [F.col("seq")], max_id(coupons))
    coded = assign_voucher_codes(vouchers, coupons, secret)
    coupon_rows = coded.select("id", "code", "customer_id",
                               F.col("value").cast("decimal(12,2)").alias("amount"),
                               F.lit(VOUCHER_KIND).alias("kind"), F.lit(False).alias("used"),
                               F.lit(None).cast("timestamp").alias("valid_until"))
    voucher_of = coded.select("seq", F.col("id").alias("coupon_id"))
    rows = with_new_ids(won_items.join(voucher_of, "seq", "left"),
                        [F.col("seq"), F.col("pos")], max_id(exchanges))
    exchange_rows = rows.select("id", "order_id", "product_id", "quantity", "coupon_id",
                                F.lit(EXCHANGE_STATUS).alias("status"))
    return exchanges.unionByName(exchange_rows), coupons.unionByName(coupon_rows)


# Reference SQL (DuckDB).
EXCHANGEABLE_LINES_SQL = """
SELECT i.id AS line_id, i.order_id, i.product_id, i.unit_price, i.quantity AS max_quantity
FROM order_items i
WHERE i.quantity >= 1
  AND NOT EXISTS (SELECT 1 FROM exchanges x
                  WHERE x.order_id = i.order_id AND x.product_id = i.product_id)
"""
