"""Stored and guest carts: contents, totals, badges and what each customer sees.

A stored line is *live* for listing when ``expires_at >= as_of`` (a line
expiring at that very instant is still shown) and for selling when
``expires_at > ts`` (it is not sold).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY_SUM
from tirelake.functions.ordering import partition_position

CART_TTL_MINUTES = 30


def renewed_expiry(ts: Column) -> Column:
    """A touched cart line expires 30 minutes after the touch."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(CART_TTL_MINUTES))


def _lit_ts(as_of: datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def _products_brief(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "brand", "model", "width",
                           "profile", "rim", "image_url", "stock", "active",
                           F.col("price").alias("current_price"))


def live_lines(cart_items: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """Stored lines shown at ``as_of`` whose product exists, with product details."""
    return (cart_items.where(F.col("expires_at") >= _lit_ts(as_of))
            .join(_products_brief(products), "product_id", "inner"))


def line_value(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, a NULL part adding 0 to sums."""
    return F.coalesce((quantity * unit_price).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def cart_contents(cart_items: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """Every stored cart's live lines with product details and line totals."""
    return live_lines(cart_items, products, as_of).select(
        F.col("id").alias("line_id"), "customer_id",
        partition_position(["customer_id"], [F.col("id")]).alias("position"),
        "product_id", "brand", "model", "width", "profile", "rim", "image_url", "stock",
        "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("line_total"))


def cart_totals(customers: DataFrame, cart_items: DataFrame, products: DataFrame,
                as_of: datetime) -> DataFrame:
    """Per customer: number of live lines and their value (0 without lines)."""
    sums = (live_lines(cart_items, products, as_of).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(line_value(F.col("quantity"), F.col("unit_price"))).alias("total")))
    return (customers.select(F.col("id").alias("customer_id"))
            .join(sums, "customer_id", "left")
            .select("customer_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("total", F.lit(0)).cast(MONEY_SUM).alias("total")))


def latest_guest_carts(guest_merges: DataFrame) -> DataFrame:
    """Each customer's guest cart: the items of their highest-seq parsed merge."""
    return (guest_merges.where(F.col("parsed") & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max_by("items", "seq").alias("items")))


def cart_unit_counts(cart_items: DataFrame, guest_merges: DataFrame,
                     as_of: datetime) -> DataFrame:
    """Units on the cart badge: stored units, or the guest cart's when those are 0."""
    stored = (cart_items.where(F.col("expires_at") >= _lit_ts(as_of))
              .groupBy("customer_id").agg(F.sum("quantity").alias("stored_units")))
    guest = latest_guest_carts(guest_merges).select(
        "customer_id",
        F.aggregate(F.coalesce(F.col("items"), F.array()), F.lit(0).cast("bigint"),
                    lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0)))
        .alias("guest_units"))
    both = stored.join(guest, "customer_id", "full")
    use_stored = F.coalesce(F.col("stored_units"), F.lit(0)) > 0
    return both.select(
        "customer_id",
        F.when(use_stored, F.col("stored_units"))
        .otherwise(F.coalesce(F.col("guest_units"), F.lit(0))).cast("bigint").alias("units"),
        F.when(use_stored, F.lit("stored")).otherwise(F.lit("guest")).alias("source"))


def _display_name(brand: Column, model: Column, product_id: Column) -> Column:
    return F.when(F.coalesce(brand, F.lit("")) == "",
                  F.concat(F.lit("Pneu #"), product_id.cast("string"))).otherwise(
        F.concat(brand, F.lit(" "), F.coalesce(model, F.lit(""))))


def effective_carts(cart_items: DataFrame, products: DataFrame, guest_merges: DataFrame,
                    as_of: datetime) -> DataFrame:
    """The cart each customer sees: all stored lines if any is live, else the guest cart.

    A union with precedence: guest lines survive only for customers without
    a live stored line (a left anti join), so carts are never mixed.
    """
    stored = live_lines(cart_items, products, as_of).select(
        "customer_id", F.lit("stored").alias("source"),
        partition_position(["customer_id"], [F.col("id")]).alias("position"),
        "product_id", "quantity", "unit_price",
        _display_name(F.col("brand"), F.col("model"), F.col("product_id")).alias("name"))
    guest = (latest_guest_carts(guest_merges)
             .join(stored.select("customer_id").distinct(), "customer_id", "left_anti")
             .select("customer_id", F.posexplode("items").alias("pos", "i"))
             .select("customer_id", F.lit("guest").alias("source"),
                     (F.col("pos") + 1).cast("int").alias("position"),
                     F.col("i.product_id").alias("product_id"),
                     F.col("i.quantity").try_cast("int").alias("quantity"),
                     F.col("i.unit_price").alias("unit_price"),
                     _display_name(F.col("i.brand"), F.col("i.model"), F.col("i.product_id"))
                     .alias("name")))
    return stored.unionByName(guest)


def guest_cart_quotes(cart_adds: DataFrame, products: DataFrame) -> DataFrame:
    """Price anonymous adds: active product with enough stock; nothing is stored."""
    adds = cart_adds.where(F.col("customer_id").isNull()).withColumn(
        "qty", F.coalesce(F.col("quantity"), F.lit(1)))
    joined = adds.join(_products_brief(products).select("product_id", "active", "stock",
                                                        "current_price"),
                       "product_id", "left")
    reason = (F.when(F.col("qty") < 1, F.lit("bad_quantity"))
              .when(F.col("active").isNull(), F.lit("not_found"))
              .when(~F.col("active"), F.lit("inactive"))
              .when(F.col("stock").isNull() | (F.col("stock") < F.col("qty")),
                    F.lit("insufficient_stock")))
    return joined.select("seq", "guest_id", "product_id", F.col("qty").alias("quantity"),
                         reason.isNull().alias("accepted"), reason.alias("reason"),
                         F.when(reason.isNull(), F.col("current_price")).alias("unit_price"))


def build_guest_carts(cart_adds: DataFrame, products: DataFrame) -> DataFrame:
    """Each anonymous visitor's cart accumulated from their adds."""
    adds = (cart_adds.where(F.col("customer_id").isNull() & F.col("guest_id").isNotNull())
            .withColumn("qty", F.coalesce(F.col("quantity"), F.lit(1)))
            .where(F.col("qty") >= 1)
            .join(products.select(F.col("id").alias("product_id"),
                                  F.col("price").alias("unit_price")), "product_id", "inner"))
    per_pair = adds.groupBy("guest_id", "product_id").agg(
        F.sum("qty").cast("bigint").alias("quantity"), F.min("seq").alias("first_seq"),
        F.max("unit_price").alias("unit_price"))
    return per_pair.select(
        "guest_id", "product_id",
        partition_position(["guest_id"], [F.col("first_seq")]).alias("position"),
        "quantity", "unit_price")


def purge_expired_carts(cart_items: DataFrame, as_of: datetime) -> DataFrame:
    """Stored lines kept after deleting those with ``expires_at < as_of``."""
    return (cart_items.where(~F.coalesce(F.col("expires_at") < _lit_ts(as_of), F.lit(False)))
            .select(F.col("id").alias("line_id"), "customer_id", "product_id", "quantity",
                    "unit_price", "expires_at"))


def cart_time_left(cart_items: DataFrame, as_of: datetime) -> DataFrame:
    """Seconds (and mm:ss) left on each customer's cart, read from its first line."""
    first = (cart_items.where(F.col("expires_at") >= _lit_ts(as_of))
             .groupBy("customer_id").agg(F.min_by("expires_at", "id").alias("expires_at")))
    micros = F.unix_micros(F.col("expires_at")) - F.unix_micros(_lit_ts(as_of))
    seconds = F.greatest(F.floor(micros / F.lit(1_000_000)), F.lit(0)).cast("bigint")
    return first.select(
        "customer_id", seconds.alias("seconds_left"),
        F.format_string("%02d:%02d", F.floor(seconds / 60), seconds % 60).alias("clock"))


def cart_discount_preview(cart_items: DataFrame, products: DataFrame,
                          guest_merges: DataFrame, coupon_checks: DataFrame,
                          as_of: datetime) -> DataFrame:
    """Each cart's value after the customer's latest valid coupon, before freight.

    ``coupon_checks`` is the output of coupon eligibility joined with the
    claimant (seq, customer_id, valid, amount).
    """
    carts = effective_carts(cart_items, products, guest_merges, as_of)
    subtotal = carts.groupBy("customer_id").agg(
        F.sum(line_value(F.col("quantity"), F.col("unit_price"))).alias("subtotal"))
    latest = (coupon_checks.where(F.col("valid")).groupBy("customer_id")
              .agg(F.max_by("amount", "seq").alias("discount")))
    discount = F.coalesce(F.col("discount"), F.lit(0)).cast(MONEY_SUM)
    return (subtotal.join(latest, "customer_id", "left")
            .select("customer_id", F.col("subtotal").cast(MONEY_SUM).alias("subtotal"),
                    discount.alias("discount"),
                    F.greatest(F.lit(0), F.col("subtotal") - discount).cast(MONEY_SUM)
                    .alias("total")))


# Reference SQL (DuckDB) for the cart queries at the default instant 2025-12-01 00:00 UTC.
_AS_OF = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"

CART_CONTENTS_SQL = f"""
SELECT c.id AS line_id, c.customer_id,
       CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY c.id) AS INTEGER)
         AS position,
       c.product_id, p.brand, p.model, p.width, p.profile, p.rim, p.image_url, p.stock,
       c.quantity, c.unit_price, CAST(c.quantity * c.unit_price AS DECIMAL(18,2)) AS line_total
FROM cart_items c JOIN products p ON p.id = c.product_id
WHERE c.expires_at >= {_AS_OF}
"""

CART_TOTALS_SQL = f"""
WITH live AS (SELECT c.customer_id, c.quantity, c.unit_price
              FROM cart_items c JOIN products p ON p.id = c.product_id
              WHERE c.expires_at >= {_AS_OF})
SELECT k.id AS customer_id, CAST(count(l.customer_id) AS BIGINT) AS lines,
       CAST(COALESCE(sum(COALESCE(l.quantity * l.unit_price, 0)), 0) AS DECIMAL(18,2)) AS total
FROM customers k LEFT JOIN live l ON l.customer_id = k.id
GROUP BY k.id
"""

PURGE_EXPIRED_CARTS_SQL = f"""
SELECT id AS line_id, customer_id, product_id, quantity, unit_price, expires_at
FROM cart_items WHERE NOT COALESCE(expires_at < {_AS_OF}, false)
"""

CART_TIME_LEFT_SQL = f"""
WITH first AS (SELECT customer_id, arg_min(expires_at, id) AS expires_at
               FROM cart_items WHERE expires_at >= {_AS_OF} GROUP BY customer_id),
s AS (SELECT customer_id,
             CAST(greatest(floor((epoch_us(expires_at) - epoch_us({_AS_OF})) / 1000000), 0)
                  AS BIGINT) AS seconds_left
      FROM first)
SELECT customer_id, seconds_left,
       printf('%02d:%02d', seconds_left // 60, seconds_left % 60) AS clock
FROM s
"""

GUEST_CART_QUOTES_SQL = """
WITH r AS (SELECT DISTINCT seq, guest_id, product_id, COALESCE(quantity, 1) AS quantity
           FROM api_requests WHERE kind = 'cart_add' AND customer_id IS NULL),
j AS (SELECT r.*, p.active, p.stock, p.price, p.id AS pid
      FROM r LEFT JOIN products p ON p.id = r.product_id),
k AS (SELECT *, CASE WHEN quantity < 1 THEN 'bad_quantity'
                     WHEN pid IS NULL THEN 'not_found'
                     WHEN NOT active THEN 'inactive'
                     WHEN stock IS NULL OR stock < quantity THEN 'insufficient_stock' END
                  AS reason FROM j)
SELECT seq, guest_id, product_id, CAST(quantity AS INTEGER) AS quantity,
       reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN price END AS unit_price
FROM k
"""

BUILD_GUEST_CARTS_SQL = """
WITH r AS (SELECT DISTINCT seq, guest_id, product_id, COALESCE(quantity, 1) AS q
           FROM api_requests
           WHERE kind = 'cart_add' AND customer_id IS NULL AND guest_id IS NOT NULL),
k AS (SELECT r.*, p.price FROM r JOIN products p ON p.id = r.product_id WHERE q >= 1),
g AS (SELECT guest_id, product_id, CAST(sum(q) AS BIGINT) AS quantity, min(seq) AS first_seq,
             max(price) AS unit_price
      FROM k GROUP BY guest_id, product_id)
SELECT guest_id, product_id,
       CAST(row_number() OVER (PARTITION BY guest_id ORDER BY first_seq) AS INTEGER)
         AS position,
       quantity, unit_price
FROM g
"""
