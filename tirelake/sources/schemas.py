"""Declared schemas of the shop tables and the request log.

Tables are always read with these schemas; nothing is inferred.  Money is
DECIMAL(12,2) in BRL and instants are TIMESTAMP in a UTC session.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "products": (
        "id BIGINT, brand STRING, model STRING, width INT, profile INT, rim INT, "
        "load_index STRING, speed_index STRING, tread STRING, dot STRING, "
        "cost DECIMAL(12,2), price DECIMAL(12,2), stock INT, sku STRING, ean STRING, "
        "fuel_grade STRING, grip_grade STRING, noise_db INT, image_url STRING, active BOOLEAN"),
    "customers": (
        "id BIGINT, first_name STRING, last_name STRING, cpf STRING, email STRING, "
        "active BOOLEAN, created_at TIMESTAMP"),
    "addresses": (
        "id BIGINT, customer_id BIGINT, recipient STRING, kind STRING, street STRING, "
        "number STRING, complement STRING, district STRING, city STRING, state STRING, "
        "postal_code STRING"),
    "cards": (
        "id BIGINT, customer_id BIGINT, network STRING, holder STRING, last4 STRING, "
        "token STRING, is_primary BOOLEAN, created_at TIMESTAMP"),
    "vehicles": (
        "id BIGINT, customer_id BIGINT, make STRING, model STRING, year INT, "
        "version STRING, is_primary BOOLEAN, created_at TIMESTAMP"),
    "coupons": (
        "id BIGINT, code STRING, customer_id BIGINT, amount DECIMAL(12,2), kind STRING, "
        "used BOOLEAN, valid_until TIMESTAMP"),
    "cart_items": (
        "id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(12,2), expires_at TIMESTAMP"),
    "shop_orders": (
        "id BIGINT, customer_id BIGINT, address_id BIGINT, status STRING, "
        "freight DECIMAL(12,2), total DECIMAL(12,2), coupon_id BIGINT, created_at TIMESTAMP"),
    "order_items": (
        "id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(12,2)"),
    "payments": (
        "id BIGINT, order_id BIGINT, card_id BIGINT, amount DECIMAL(12,2), status STRING"),
    "exchanges": (
        "id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, coupon_id BIGINT, "
        "status STRING"),
    "api_requests": (
        "seq BIGINT, ts TIMESTAMP, kind STRING, customer_id BIGINT, guest_id STRING, "
        "product_id BIGINT, order_id BIGINT, cart_item_id BIGINT, quantity INT, "
        "status STRING, body STRING"),
    # One sale day's cart and checkout requests; a line that an add makes has the add's ``seq`` as its id.
    "sale_requests": (
        "seq BIGINT, ts TIMESTAMP, kind STRING, customer_id BIGINT, product_id BIGINT, "
        "cart_item_id BIGINT, quantity INT, body STRING"),
}

# The eleven business tables, in load order.
BUSINESS_TABLES = (
    "products", "customers", "addresses", "cards", "vehicles", "coupons",
    "cart_items", "shop_orders", "order_items", "payments", "exchanges",
)

# References a row cannot do without; a NULL here sends the row to quarantine.
REQUIRED_REFERENCES = {
    "addresses": ("customer_id",),
    "cards": ("customer_id",),
    "vehicles": ("customer_id",),
    "cart_items": ("customer_id", "product_id"),
    "order_items": ("order_id", "product_id"),
    "payments": ("order_id",),
    "exchanges": ("order_id",),
    "coupons": ("code",),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(TABLE_DDL[name])
