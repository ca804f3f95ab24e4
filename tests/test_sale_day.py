"""A sale day replayed by Spark equals serving its requests one by one."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tests.builders import at, request, table
from tests.test_checkout_competition import serve_checkout
from tirelake.operators import sale_day
from tirelake.sources.requests import typed_requests

D = Decimal
HOLD = dt.timedelta(minutes=30)


class Shop:
    """The shop as one process: carts, stock and coupons changed request by request."""

    def __init__(self, products, lines, coupons):
        self.products = {p["id"]: p for p in products}
        self.stock = {p["id"]: p["stock"] or 0 for p in products}
        self.used, self.coupons = {c["id"]: c["used"] for c in coupons}, coupons
        self.cart = {ln["id"]: dict(ln) for ln in lines}

    def own(self, customer):
        return {i: ln for i, ln in sorted(self.cart.items()) if ln["customer_id"] == customer}

    def serve(self, r):
        """What the request returns: a view's rows, or a checkout's reason."""
        own, kind, ts, n = self.own(r["customer_id"]), r["kind"], r["ts"], r.get("quantity")
        if kind == "checkout":
            return serve_checkout(r, self.stock, self.used, self.cart, self.coupons)
        if r["customer_id"] is None:
            return []
        if kind == "cart_add":
            n, product = 1 if n is None else n, r["product_id"]
            held = next((ln for ln in own.values() if ln["product_id"] == product), None)
            if n < 1 or product not in self.products or not self.products[product]["active"]:
                return None
            if self.stock[product] < n + (held["quantity"] or 0 if held else 0):
                return None
            if held:
                held.update(quantity=(held["quantity"] or 0) + n, expires_at=ts + HOLD)
            else:
                self.cart[r["seq"]] = {"id": r["seq"], "customer_id": r["customer_id"], "product_id": product, "quantity": n,
                                       "unit_price": self.products[product]["price"], "expires_at": ts + HOLD}
        elif kind == "cart_set" and n and n > 0 and r["cart_item_id"] in own:
            line = own[r["cart_item_id"]]
            if self.stock.get(line["product_id"], -1) >= n:
                line.update(quantity=n, expires_at=ts + HOLD)
        elif kind == "cart_remove" and r["cart_item_id"] in own:
            del self.cart[r["cart_item_id"]]
        elif kind in ("cart_clear", "cart_view"):
            for i, line in own.items():
                if kind == "cart_clear" or line["expires_at"] < ts:
                    del self.cart[i]
        if kind == "cart_view":
            shown = [ln for ln in self.own(r["customer_id"]).values() if ln["product_id"] in self.stock]
            return [(k + 1, ln["id"], ln["product_id"], ln["quantity"], ln["unit_price"], self.stock[ln["product_id"]],
                     ln["quantity"] is not None and self.stock[ln["product_id"]] < ln["quantity"]) for k, ln in enumerate(shown)]
        return None


def _day(seed):
    """Random requests (made up), most checkouts paying what the buyer saw, with what each returns."""
    rng = random.Random(seed)
    products = [{"id": p, "price": D("50.00"), "stock": rng.choice([None, 3, 8, 20]), "active": p != 5} for p in range(1, 6)]
    lines = [{"id": c * 10 + p, "customer_id": c, "product_id": p, "quantity": rng.choice([1, 2, None]), "unit_price": D("40.00"),
              "expires_at": at(rng.choice([-5, 20, 90]))} for c in range(1, 9) for p in rng.sample(range(1, 7), 2)]
    coupons = [{"id": 1, "code": "UMA", "amount": D("5.00"), "used": False}]
    shop, log, returned = Shop(products, lines, coupons), [], {}
    for seq in range(1000, 1220):
        c, ts = rng.choice([None, *range(1, 9), *range(1, 9)]), at((seq - 1000) / 2 + rng.choice([0, 0, -3]))
        kind = rng.choice(["cart_add"] * 4 + ["cart_view"] * 2 + ["checkout"] * 2 + ["cart_set", "cart_remove", "cart_clear"])
        named = rng.choice([*shop.own(c), *shop.cart, 1] if c else [1])
        r = request(seq, kind, ts=ts, customer_id=c, product_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None]) if kind == "cart_add" else None,
                    cart_item_id=named if kind in ("cart_set", "cart_remove") else None, quantity=rng.choice([None, 1, 1, 2, 3, 0]))
        if kind == "checkout":
            live = [ln for ln in shop.own(c).values() if ln["expires_at"] > ts]
            code = rng.choice([None, None, "UMA"])
            total = sum((ln["quantity"] or 0) * ln["unit_price"] for ln in live) + 15 - (5 if code else 0)
            r = request(seq, kind, ts=ts, customer_id=c, body={"endereco_id": 1, "cupom_codigo": code,
                                                               "cartoes": [{"cartao_id": 1, "valor": str(total if rng.random() < 0.9 else 1)}]})
        log += [r] * rng.choice([1, 1, 1, 2])
        returned[seq] = shop.serve(r)
    return products, lines, coupons, log, returned, shop


def test_replayed_day_equals_serving_one_by_one(spark):
    products, lines, coupons, log, returned, shop = _day(5)
    kinds = {r["seq"]: r["kind"] for r in log}
    reasons = [returned[s] for s in kinds if kinds[s] == "checkout"]
    assert reasons.count(None) > 4 and "insufficient_stock" in reasons and "cart_empty" in reasons
    rows, stored = table(spark, "sale_requests", log), table(spark, "products", products)
    requests = {kind: typed_requests(rows, kind) for kind in sale_day.CART_KINDS}
    day = sale_day.replay_sale_day(requests, table(spark, "cart_items", lines), stored, table(spark, "coupons", coupons))

    assert {r.seq: r.reason for r in day.decisions.collect()} == {s: returned[s] for s in kinds if kinds[s] == "checkout"}
    views = {s: [] for s in kinds if kinds[s] == "cart_view"}
    for r in sale_day.viewed_carts(day, requests["cart_view"], stored).orderBy("seq", "position").collect():
        views[r.seq].append((r.position, r.line_id, r.product_id, r.quantity, r.unit_price, r.stock, r.short))
    assert views == {s: returned[s] for s in views}
    assert {(r.id, r.quantity, r.unit_price) for r in day.cart_items.collect()} == {
        (ln["id"], ln["quantity"], ln["unit_price"]) for ln in shop.cart.values()}


def test_customers_are_not_replayed_for_sales_that_leave_enough(spark, monkeypatch):
    written, write = [], sale_day.materialize
    monkeypatch.setattr(sale_day, "materialize", lambda df, label: written.append(label) or write(df, label))
    # Made-up requests: the second customer asks for a tyre after the first one bought one of twenty.
    paid = {"endereco_id": 1, "cartoes": [{"cartao_id": 1, "valor": "65.00"}]}
    log = table(spark, "sale_requests", [
        request(1000, "cart_add", ts=at(0), customer_id=1, product_id=1, quantity=1), request(1001, "checkout", ts=at(1), customer_id=1, body=paid),
        request(1002, "cart_add", ts=at(2), customer_id=2, product_id=1, quantity=3)])
    stored = table(spark, "products", [{"id": 1, "price": D("50.00"), "stock": 20, "active": True}])
    day = sale_day.replay_sale_day({kind: typed_requests(log, kind) for kind in sale_day.CART_KINDS},
                                   table(spark, "cart_items", []), stored, table(spark, "coupons", []))
    assert [(r.seq, r.accepted) for r in day.decisions.collect()] == [(1001, True)]
    assert [(r.customer_id, r.quantity) for r in day.cart_items.collect()] == [(2, 3)]
    assert written.count("sale-carts") == 1
