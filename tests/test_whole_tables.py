"""Jobs over the whole sf0.01 tables against plain Python that serves one request or row at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests import serial_model as model
from tirelake.plans import cart_jobs, catalog_jobs, customer_jobs, report_jobs

# Body keys of profile requests in the order of the tables' columns.
PROFILE_KEYS = {
    "address": ("nome_destinatario", "tipo", "logradouro", "numero", "complemento", "bairro", "cidade", "estado", "cep"),
    "card": ("bandeira", "nome_impresso", "numero_final", "token"),
    "vehicle": ("marca", "modelo", "ano", "versao"),
}
TABLES = {"address": "addresses", "card": "cards", "vehicle": "vehicles"}


def plain(rows):
    """Rows as tuples without time zones."""
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in rows]


def bodies(data_dir, kind):
    """Requests of one kind that can be read, with their bodies."""
    return [(r, model.body(r)) for r in model.requests(data_dir, kind) if model.body(r) is not None]


def profile_table(data_dir, kind):
    """A profile table after all requests, by id."""
    keys, rows = PROFILE_KEYS[kind], {}
    for r in model.load(data_dir, TABLES[kind]):
        rows[r["id"]] = list(r.values())
    flag = None if kind == "address" else 2 + len(keys)
    next_id = max(rows) + 1
    for request, body in bodies(data_dir, f"{kind}_change"):
        owner, primary = request["customer_id"], body.get("principal") is True
        if flag and primary and owner is not None:
            for row in rows.values():
                row[flag] = row[flag] and row[1] != owner
        values = [model.as_int(body.get(k)) if k == "ano" else body.get(k) for k in keys]
        target = rows.get(model.as_int(body.get("id")))
        mine = target is not None and owner is not None and target[1] == owner
        if body.get("op") == "insert":
            if kind == "address":
                values[1] = values[1] or "entrega"
            rows[next_id] = [next_id, owner, *values, *([primary, request["ts"]] if flag else [])]
            next_id += 1
        elif body.get("op") == "update" and mine:
            if kind == "card":
                values[3] = target[5]
            target[2:2 + len(keys)] = values
            if flag:
                target[flag] = primary
        elif body.get("op") == "delete" and mine:
            del rows[target[0]]
    return sorted(plain(rows.values()))


def test_coupon_eligibility(spark, medium_dir):
    coupons = sorted(model.load(medium_dir, "coupons"), key=lambda c: c["id"])
    want = {}
    for r in model.requests(medium_dir, "coupon_claim"):
        code = (model.body(r) or {}).get("codigo")
        code = code.strip() if code is not None else None
        fits = [c for c in coupons if c["code"] == code and c["used"] is not True and c["customer_id"] in (None, r["customer_id"])
                and (c["valid_until"] is None or c["valid_until"] > r["ts"])]
        want[r["seq"]] = (code, bool(fits), *((fits[0]["id"], fits[0]["amount"]) if fits else (None, None)))
    got = cart_jobs.coupon_eligibility(spark, medium_dir).collect()
    assert {r.seq: (r.code, r.valid, r.coupon_id, r.amount) for r in got} == want and any(w[1] for w in want.values())


def test_exchange_reports(spark, medium_dir):
    sent = [(r, model.as_int(b.get("pedidoId")), b) for r, b in bodies(medium_dir, "exchange")]
    items = {r["seq"]: [(model.as_int(i.get("pneu_id")), model.as_int(i.get("qtd"))) for i in b.get("itensParaTroca") or []] for r, _, b in sent}

    done = {(e["order_id"], e["product_id"]) for e in model.load(medium_dir, "exchanges")}
    conflicts = sorted({(r["seq"], order, p) for r, order, _ in sent for p, _ in items[r["seq"]] if (order, p) in done})
    assert sorted(map(tuple, report_jobs.exchange_conflicts(spark, medium_dir).collect())) == conflicts and conflicts

    prices = {}
    for line in sorted(model.load(medium_dir, "order_items"), key=lambda i: i["id"]):
        prices.setdefault((line["order_id"], line["product_id"]), line["unit_price"])
    values = []
    for r, order, b in sent:
        priced = [(q, prices[order, p]) for p, q in items[r["seq"]] if (order, p) in prices and q is not None]
        value, claimed = sum((q * price for q, price in priced), Decimal("0.00")), model.as_money(b.get("valorTotal"))
        values.append((r["seq"], order, value, len(items[r["seq"]]) - len(priced), claimed, claimed != value))
    assert sorted(map(tuple, report_jobs.exchange_values(spark, medium_dir).collect())) == sorted(values)

    placed = {o["id"]: o["created_at"] for o in model.load(medium_dir, "shop_orders")}
    late = [(r["seq"], order, placed[order], r["ts"], (r["ts"] - placed[order]).days) for r, order, _ in sent
            if order in placed and r["ts"] - placed[order] > dt.timedelta(days=30)]
    assert sorted(plain(report_jobs.exchange_window_audit(spark, medium_dir).collect())) == sorted(plain(late)) and late


def test_product_feed(spark, medium_dir):
    dash = lambda v: v or "-"
    want = {}
    for p in model.load(medium_dir, "products"):
        named = None not in (p["brand"], p["model"], p["rim"])
        want[p["id"]] = (f"{p['brand']} {p['model']} - Aro {p['rim']}" if named else None, (p["stock"] or 0) > 0, dash(p["fuel_grade"]),
                         dash(p["grip_grade"]), f"{p['noise_db']}dB" if p["noise_db"] else "-", dash(p["tread"]), dash(p["dot"]), dash(p["ean"]))
    rows = catalog_jobs.product_feed(spark, medium_dir).collect()
    assert {r.product_id: (r.title, r.in_stock, r.fuel_grade, r.grip_grade, r.noise, r.tread, r.dot, r.ean) for r in rows} == want
    stored = {p["id"]: p["image_url"] for p in model.load(medium_dir, "products") if p["image_url"]}
    assert all(r.image_url == stored.get(r.product_id, r.image_url) and r.image_url for r in rows)


def test_cart_discount_preview(spark, medium_dir):
    now = dt.datetime(2025, 12, 1)
    products = {p["id"] for p in model.load(medium_dir, "products")}
    carts = {}
    for line in model.load(medium_dir, "cart_items"):
        if line["expires_at"].replace(tzinfo=None) >= now and line["product_id"] in products:
            carts.setdefault(line["customer_id"], []).append((line["quantity"], line["unit_price"]))
    guests = {r["customer_id"]: body.get("itens") or [] for r, body in bodies(medium_dir, "guest_merge") if r["customer_id"] is not None}
    for customer, items in guests.items():
        if items and customer not in carts:
            carts[customer] = [(model.as_int(i.get("quantidade")), model.as_money(i.get("preco_unitario"))) for i in items]
    who = {r["seq"]: r["customer_id"] for r in model.requests(medium_dir, "coupon_claim")}
    claims = sorted((r for r in cart_jobs.coupon_eligibility(spark, medium_dir).collect() if r.valid), key=lambda r: r.seq)
    amounts = {who[r.seq]: r.amount or 0 for r in claims}
    want = []
    for customer, items in carts.items():
        subtotal = sum((quantity or 0) * (price or 0) for quantity, price in items)
        discount = amounts.get(customer, 0)
        want.append((customer, subtotal, discount, max(0, subtotal - discount)))
    assert sorted(map(tuple, cart_jobs.cart_discount_preview(spark, medium_dir).collect())) == sorted(want)


def test_signup_screening(spark, medium_dir):
    def check(digits, count):
        return sum(int(d) * (count + 1 - at) for at, d in enumerate(digits[:count])) * 10 % 11 % 10

    want = {}
    for r in model.requests(medium_dir, "customer_change"):
        body = model.body(r)
        if body is None or body.get("op") != "insert":
            if body is None and '"insert"' in (r["body"] or ""):
                want[r["seq"]] = "malformed"
            continue
        cpf = "".join(c for c in body.get("cpf") or "" if c in "0123456789")
        if not all((body.get(k) or "").strip() for k in ("nome", "sobrenome", "cpf", "email")):
            want[r["seq"]] = "missing_field"
        elif len(cpf) != 11 or len(set(cpf)) == 1 or [check(cpf, 9), check(cpf, 10)] != [int(cpf[9]), int(cpf[10])]:
            want[r["seq"]] = "invalid_cpf"
        else:
            want[r["seq"]] = None
    rows = customer_jobs.signup_screening(spark, medium_dir).collect()
    assert {r.seq: r.reason for r in rows} == want and all(r.accepted == (r.reason is None) for r in rows)
