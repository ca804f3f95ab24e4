"""Brute-force serial models: apply requests one at a time in seq order, in plain Python.

They read the same Parquet tables (through DuckDB) and exist only to check the
Spark jobs, which must give the same answers without a loop over requests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

TTL = dt.timedelta(minutes=30)


def load(data_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def requests(data_dir: str, *kinds: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load(data_dir, "api_requests"), key=lambda r: r["seq"]):
        if r["kind"] in kinds and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def body(r: dict):
    try:
        value = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    if isinstance(v, float) and v.is_integer():
        return None
    return None


def as_money(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return Decimal(str(v).strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None


def add_to_carts(data_dir: str) -> dict:
    products = {p["id"]: p for p in load(data_dir, "products")}
    lines = {}
    for c in sorted(load(data_dir, "cart_items"), key=lambda c: c["id"]):
        lines.setdefault((c["customer_id"], c["product_id"]), c["quantity"] or 0)
    out = {}
    for r in requests(data_dir, "cart_add"):
        if r["customer_id"] is None:
            continue
        key = (r["customer_id"], r["product_id"])
        q = 1 if r["quantity"] is None else r["quantity"]
        p = products.get(r["product_id"])
        stock = (p or {}).get("stock") or 0
        held = lines.get(key)
        if q < 1:
            out[r["seq"]] = (False, "bad_quantity", held)
        elif p is None or not p["active"]:
            out[r["seq"]] = (False, "unavailable", held)
        elif stock < q or stock < (held or 0) + q:
            out[r["seq"]] = (False, "insufficient_stock", held)
        else:
            lines[key] = (held or 0) + q
            out[r["seq"]] = (True, None, lines[key])
    return out


def customer_changes(data_dir: str, ops=("insert", "update")) -> dict:
    """Outcome per request for sign-ups and updates competing for emails and CPFs."""
    people = {c["id"]: dict(c) for c in load(data_dir, "customers")}
    new_key = 0
    out = {}
    for r in requests(data_dir, "customer_change"):
        b = body(r)
        op = b.get("op") if b is not None else None
        if b is None:
            raw = r["body"] or ""
            import re
            m = re.search(r'"op"\s*[:=]\s*"([A-Za-z_]+)"', raw)
            op = m.group(1) if m else None
        if op not in ops:
            continue
        if b is None:
            out[r["seq"]] = "malformed"
            continue
        if op == "insert":
            cpf, email = b.get("cpf"), b.get("email")
            taken = any((cpf is not None and c["cpf"] == cpf) or
                        (email is not None and c["email"] == email) for c in people.values())
            if taken:
                out[r["seq"]] = "duplicate"
            else:
                new_key += 1
                people[("new", new_key)] = {"cpf": cpf, "email": email}
                out[r["seq"]] = "accepted"
        else:
            target = as_int(b.get("id"))
            if target not in people:
                out[r["seq"]] = "not_found"
                continue
            email = b.get("email")
            if email is not None and any(k != target and c["email"] == email
                                         for k, c in people.items()):
                out[r["seq"]] = "email_taken"
            else:
                people[target]["email"] = email
                out[r["seq"]] = "updated"
    return out


def process_exchanges(data_dir: str) -> dict:
    orders = {o["id"]: o for o in load(data_dir, "shop_orders")}
    lines = {}
    for i in sorted(load(data_dir, "order_items"), key=lambda i: i["id"]):
        lines.setdefault((i["order_id"], i["product_id"]), i)
    done = {(x["order_id"], x["product_id"]) for x in load(data_dir, "exchanges")}
    out = {}
    for r in requests(data_dir, "exchange"):
        b = body(r)
        if b is None:
            out[r["seq"]] = ("malformed", None)
            continue
        order = orders.get(as_int(b.get("pedidoId")))
        items = b.get("itensParaTroca") or []
        if order is None or r["customer_id"] is None or order["customer_id"] != r["customer_id"]:
            out[r["seq"]] = ("not_owner", None)
            continue
        if not items:
            out[r["seq"]] = ("no_items", None)
            continue
        pids = [as_int(i.get("pneu_id")) for i in items]
        known = [p for p in pids if p is not None]
        if len(known) != len(set(known)):
            out[r["seq"]] = ("repeated_item", None)
            continue
        value, bad = Decimal("0"), False
        for i, pid in zip(items, pids):
            line = lines.get((order["id"], pid))
            q = as_int(i.get("qtd"))
            if line is None or q is None or q < 1 or line["quantity"] is None \
                    or q > line["quantity"]:
                bad = True
                break
            if line["unit_price"] is not None:
                value += q * line["unit_price"]
        if bad:
            out[r["seq"]] = ("bad_quantity", None)
            continue
        if any((order["id"], pid) in done for pid in pids):
            out[r["seq"]] = ("already_exchanged", None)
            continue
        done.update((order["id"], pid) for pid in pids)
        out[r["seq"]] = (None, value.quantize(Decimal("0.01")))
    return out


def remove_cart_items(data_dir: str) -> dict:
    lines = {c["id"]: c for c in load(data_dir, "cart_items")}
    out = {}
    for r in requests(data_dir, "cart_remove", "cart_clear"):
        if r["customer_id"] is None:
            continue
        if r["kind"] == "cart_remove":
            line = lines.get(r["cart_item_id"])
            if line is not None and line["customer_id"] == r["customer_id"]:
                del lines[r["cart_item_id"]]
                out[r["seq"]] = (True, 1)
            else:
                out[r["seq"]] = (False, 0)
        else:
            mine = [k for k, v in lines.items() if v["customer_id"] == r["customer_id"]]
            for k in mine:
                del lines[k]
            out[r["seq"]] = (True, len(mine))
    return out


def replay_carts(data_dir: str):
    """Every cart request in seq order against one in-memory cart table."""
    products = {p["id"]: p for p in load(data_dir, "products")}
    lines = {c["id"]: dict(c) for c in load(data_dir, "cart_items")}
    fresh = 0
    outcomes = {}

    def line_of(customer, product):
        ids = sorted(k for k, v in lines.items()
                     if v["customer_id"] == customer and v["product_id"] == product)
        return lines[ids[0]] if ids else None

    for r in requests(data_dir, "cart_add", "cart_set", "cart_remove", "cart_clear",
                      "cart_view", "guest_merge"):
        c, k = r["customer_id"], r["kind"]
        if c is None:
            continue
        if k == "cart_add":
            q = 1 if r["quantity"] is None else r["quantity"]
            p = products.get(r["product_id"])
            line = line_of(c, r["product_id"])
            held = 0 if line is None or line["quantity"] is None else line["quantity"]
            stock = (p or {}).get("stock") or 0
            if q < 1:
                outcomes[r["seq"]] = "bad_quantity"
            elif p is None or not p["active"]:
                outcomes[r["seq"]] = "unavailable"
            elif stock < q or stock < held + q:
                outcomes[r["seq"]] = "insufficient_stock"
            else:
                if line is None:
                    fresh += 1
                    lines[("new", fresh)] = {"customer_id": c, "product_id": r["product_id"],
                                             "quantity": q, "unit_price": p["price"],
                                             "expires_at": r["ts"] + TTL}
                else:
                    line["quantity"] = held + q
                    line["expires_at"] = r["ts"] + TTL
                outcomes[r["seq"]] = None
        elif k == "cart_set":
            line = lines.get(r["cart_item_id"])
            q = r["quantity"]
            if q is None or q < 1:
                outcomes[r["seq"]] = "bad_quantity"
            elif line is None or line["customer_id"] != c:
                outcomes[r["seq"]] = "not_found"
            elif line["product_id"] not in products or \
                    (products[line["product_id"]]["stock"] or 0) < q:
                outcomes[r["seq"]] = "insufficient_stock"
            else:
                line["quantity"] = q
                line["expires_at"] = r["ts"] + TTL
                outcomes[r["seq"]] = None
        elif k == "cart_remove":
            line = lines.get(r["cart_item_id"])
            if line is not None and line["customer_id"] == c:
                del lines[r["cart_item_id"]]
                outcomes[r["seq"]] = None
            else:
                outcomes[r["seq"]] = "not_found"
        elif k == "cart_clear":
            for key in [key for key, v in lines.items() if v["customer_id"] == c]:
                del lines[key]
            outcomes[r["seq"]] = None
        elif k == "cart_view":
            for key in [key for key, v in lines.items() if v["customer_id"] == c
                        and v["expires_at"] is not None and v["expires_at"] < r["ts"]]:
                del lines[key]
            outcomes[r["seq"]] = None
        else:
            b = body(r)
            outcomes[r["seq"]] = None if b is not None else "malformed"
            for item in (b or {}).get("itens") or []:
                pid, q, price = as_int(item.get("pneu_id")), as_int(item.get("quantidade")), \
                    as_money(item.get("preco_unitario"))
                if pid not in products or q is None or price is None:
                    continue
                line = line_of(c, pid)
                if line is None:
                    fresh += 1
                    lines[("new", fresh)] = {"customer_id": c, "product_id": pid, "quantity": q,
                                             "unit_price": price,
                                             "expires_at": r["ts"] + TTL}
                else:
                    line["quantity"] = (line["quantity"] or 0) + q
                    line["expires_at"] = r["ts"] + TTL
    final = sorted((v["customer_id"], v["product_id"], v["quantity"], v["unit_price"],
                    v["expires_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
                   for v in lines.values())
    return outcomes, final
