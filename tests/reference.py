"""Run reference SQL in DuckDB over a data folder and compare row multisets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

SHOP_TABLES = ("products", "customers", "addresses", "cards", "vehicles", "coupons",
               "cart_items", "shop_orders", "order_items", "payments", "exchanges",
               "api_requests")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01"))) if value == value else "nan"
    if isinstance(value, float):
        return round(value, 6)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
