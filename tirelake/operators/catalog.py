"""Catalog search, offer pricing, the product feed and stock reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.ordering import global_position

# Where the shop's pages send a product without a photo; the brand is the label.
PLACEHOLDER_IMAGE = "https://placehold.co/400x400?text="


def catalog_order() -> list[Column]:
    """Brand then model, ascending, NULLs last, binary comparison, ties by id."""
    return [F.col("brand").asc_nulls_last(), F.col("model").asc_nulls_last(),
            F.col("id").asc()]


def _given(value) -> bool:
    return value is not None and value != ""


def matching_products(products: DataFrame, width: int | None = None, profile: int | None = None,
                      rim: int | None = None, brand: str | None = None,
                      active: bool | None = None) -> DataFrame:
    """Products matching every given filter.

    Sizes and the active flag are equalities; ``brand`` is a case-insensitive
    SQL ``LIKE '%text%'`` (so ``%`` and ``_`` are wildcards).  Missing or
    empty filters are not applied, but ``active=False`` is.
    """
    df = products
    for column, value in (("width", width), ("profile", profile), ("rim", rim)):
        if _given(value):
            df = df.where(F.col(column) == F.lit(int(value)))
    if _given(brand):
        df = df.where(F.coalesce(F.lower(F.col("brand")).like(f"%{brand.lower()}%"),
                                 F.lit(False)))
    if active is not None:
        df = df.where(F.col("active") == F.lit(bool(active)))
    return df


def catalog_search(products: DataFrame, width: int | None = None, profile: int | None = None,
                   rim: int | None = None, brand: str | None = None,
                   active: bool | None = None) -> DataFrame:
    """The matching products, positioned by brand and model."""
    df = matching_products(products, width, profile, rim, brand, active).select(
        "id", "brand", "model", "width", "profile", "rim", "price", "stock", "active")
    df = global_position(df, catalog_order()).withColumn("position", F.col("position").cast("int"))
    return df.select("position", F.col("id").alias("product_id"), "brand", "model", "width",
                     "profile", "rim", "price", "stock", "active")


def offer_pricing(products: DataFrame) -> DataFrame:
    """Offer flag (price below 1.3 x cost), former price and ten-installment amount."""
    on_offer = F.coalesce(F.col("price") < F.col("cost") * F.lit(1.3).cast("decimal(2,1)"),
                          F.lit(False))
    return products.select(
        F.col("id").alias("product_id"), "price", on_offer.alias("on_offer"),
        F.when(on_offer, (F.col("cost") * F.lit(1.5).cast("decimal(2,1)"))
               .cast("decimal(12,2)")).alias("was_price"),
        F.round(F.col("price") / F.lit(10), 2).cast("decimal(12,2)").alias("installment"))


def _dash(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("-"))


def placeholder_image(brand: Column) -> Column:
    """Placeholder picture address labelled with the brand (URL-encoded)."""
    label = F.replace(F.url_encode(F.coalesce(F.nullif(F.trim(brand), F.lit("")),
                                              F.lit("Pneu"))), F.lit("+"), F.lit("%20"))
    return F.concat(F.lit(PLACEHOLDER_IMAGE), label)


def product_feed(products: DataFrame) -> DataFrame:
    """The catalog as the shop displays it: title, size label, grades, noise, image."""
    return products.select(
        F.col("id").alias("product_id"),
        F.concat(F.col("brand"), F.lit(" "), F.col("model"), F.lit(" - Aro "),
                 F.col("rim").cast("string")).alias("title"),
        F.concat(F.col("width").cast("string"), F.lit("/"), F.col("profile").cast("string"),
                 F.lit(" R"), F.col("rim").cast("string"), F.lit(" "), F.col("load_index"),
                 F.col("speed_index")).alias("size_label"),
        F.coalesce(F.col("stock") > 0, F.lit(False)).alias("in_stock"),
        _dash(F.col("fuel_grade")).alias("fuel_grade"),
        _dash(F.col("grip_grade")).alias("grip_grade"),
        F.when(F.col("noise_db").isNull() | (F.col("noise_db") == 0), F.lit("-"))
        .otherwise(F.concat(F.col("noise_db").cast("string"), F.lit("dB"))).alias("noise"),
        _dash(F.col("tread")).alias("tread"),
        _dash(F.col("dot")).alias("dot"),
        _dash(F.col("ean")).alias("ean"),
        F.when(F.coalesce(F.col("image_url"), F.lit("")) != "", F.col("image_url"))
        .otherwise(placeholder_image(F.col("brand"))).alias("image_url"))


def featured_products(products: DataFrame, k: int = 4) -> DataFrame:
    """The first ``k`` active products by brand and model (a top-k, by design)."""
    top = products.where(F.col("active")).orderBy(*catalog_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*catalog_order())).alias("position"),
                      F.col("id").alias("product_id"), "brand", "model", "price")


def lookup_by_key(product_views: DataFrame, products: DataFrame) -> DataFrame:
    """Products named by view requests (inactive ones included), with view counts.

    ``product_views`` holds one row per distinct request.  Views are counted
    per product before the join, so a hot product is pre-aggregated.
    """
    views = (product_views.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))
    return (products.select(F.col("id").alias("product_id"), "brand", "model", "price",
                            "stock", "active")
            .join(views, "product_id", "inner"))


def low_stock(products: DataFrame, threshold: int = 5) -> DataFrame:
    """Active products whose known stock is at or below ``threshold``."""
    return (products.where(F.col("active") & F.col("stock").isNotNull()
                           & (F.col("stock") <= F.lit(threshold)))
            .select(F.col("id").alias("product_id"), "sku", "brand", "model", "stock"))


# Reference SQL (DuckDB) for the catalog queries with default parameters.
CATALOG_SEARCH_ALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY brand ASC NULLS LAST, model ASC NULLS LAST, id)
            AS INTEGER) AS position,
       id AS product_id, brand, model, width, profile, rim, price, stock, active
FROM products
"""

OFFER_PRICING_SQL = """
SELECT id AS product_id, price,
       COALESCE(price < cost * 1.3, false) AS on_offer,
       CASE WHEN COALESCE(price < cost * 1.3, false) THEN CAST(cost * 1.5 AS DECIMAL(12,2))
       END AS was_price,
       CAST(round(price * 0.1, 2) AS DECIMAL(12,2)) AS installment
FROM products
"""

FEATURED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY brand ASC NULLS LAST, model ASC NULLS LAST, id)
            AS INTEGER) AS position, id AS product_id, brand, model, price
FROM products WHERE active
ORDER BY brand ASC NULLS LAST, model ASC NULLS LAST, id
LIMIT 4
"""

LOW_STOCK_SQL = """
SELECT id AS product_id, sku, brand, model, stock
FROM products WHERE active AND stock IS NOT NULL AND stock <= 5
"""

LOOKUP_BY_KEY_SQL = """
WITH views AS (SELECT DISTINCT seq, product_id FROM api_requests
               WHERE kind = 'product_view' AND product_id IS NOT NULL)
SELECT p.id AS product_id, p.brand, p.model, p.price, p.stock, p.active,
       CAST(count(*) AS BIGINT) AS views
FROM views v JOIN products p ON p.id = v.product_id
GROUP BY ALL
"""
