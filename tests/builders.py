"""Small typed tables and request logs built inside tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tirelake.sources.requests import typed_requests
from tirelake.sources.schemas import schema_of

T0 = dt.datetime(2025, 12, 1, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def money(text: str) -> Decimal:
    return Decimal(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def product(pid: int, **kw) -> dict:
    row = {"id": pid, "brand": f"Marca{pid}", "model": f"Modelo {pid}", "width": 205,
           "profile": 55, "rim": 16, "price": money("100.00"), "cost": money("80.00"),
           "stock": 10, "sku": f"SKU{pid}", "ean": f"EAN{pid}", "active": True}
    row.update(kw)
    return row


def request(seq: int, kind: str, ts: dt.datetime | None = None, body=None, **cols) -> dict:
    row = {"seq": seq, "ts": ts or at(seq), "kind": kind}
    if body is not None:
        row["body"] = body if isinstance(body, str) else json.dumps(body)
    row.update(cols)
    return row


def requests_of(spark: SparkSession, rows: list[dict], kind: str) -> DataFrame:
    return typed_requests(table(spark, "api_requests", rows), kind)
