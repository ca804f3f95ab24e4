"""Random competing checkouts decided by Spark equal a one-by-one serial model."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from tests.builders import at, request, requests_of, table
from tirelake.operators import checkout

D = Decimal
CENT = D("0.01")


def _world(seed: int):
    rng = random.Random(seed)
    products = [{"id": p, "price": D("100.00"), "stock": rng.choice([None, 2, 6, 10, 15]),
                 "active": True} for p in range(1, 6)]
    lines, line_id = [], 0
    for c in range(1, 16):
        for p in rng.sample(range(1, 7), rng.randint(0, 3)):   # product 6 does not exist
            line_id += 1
            lines.append({"id": line_id, "customer_id": c, "product_id": p,
                          "quantity": rng.choice([1, 1, 2, 3, None]),
                          "unit_price": rng.choice([D("10.00"), D("25.50"), None]),
                          "expires_at": at(rng.choice([-30, 200, 400]))})
    coupons = [{"id": 1, "code": "A", "amount": D("5.00"), "used": False},
               {"id": 2, "code": "B", "amount": D("50.00"), "used": False, "customer_id": 3},
               {"id": 3, "code": "C", "amount": D("7.00"), "used": True},
               {"id": 4, "code": "D", "amount": D("9.00"), "used": False,
                "valid_until": at(100)}]
    reqs = []
    for seq in range(1, 61):
        c = rng.choice([None, *range(1, 16), *range(1, 16)])
        if rng.random() < 0.05:
            reqs.append(request(seq, "checkout", ts=at(seq * 5), customer_id=c,
                                body='{"endereco_id": 1, "cartoes": ['))
            continue
        body = {"endereco_id": rng.choice([1, 1, 1, 1, 1, None]),
                "cupom_codigo": rng.choice([None, None, "A", "A", "B", "C", "D", "Z"]),
                "cupom_troca_codigo": rng.choice([None, None, None, None, "A", "B"])}
        if rng.random() < 0.7:
            body["frete"] = rng.choice([15.0, 0, "25.00", "x"])
        if rng.random() < 0.7:
            # Pay the standalone price, split in one or two cards (made-up amounts).
            total = _standalone_total(lines, coupons, c, at(seq * 5), body)
            if rng.random() < 0.5 or total < D("20.00"):
                body["cartoes"] = [{"cartao_id": 1, "valor": str(total)}]
            else:
                half = (total / 2).quantize(CENT)
                body["cartoes"] = [{"cartao_id": 1, "valor": float(half)},
                                   {"cartao_id": 2, "valor": str(total - half)}]
        else:
            body["cartoes"] = [{"cartao_id": 1, "valor": rng.choice([20, 35.5, "abc", 100])}
                               for _ in range(rng.choice([0, 1, 1, 2, 3]))]
        reqs.append(request(seq, "checkout", ts=at(seq * 5), customer_id=c, body=body))
    return products, lines, coupons, reqs


def _freight(body) -> Decimal:
    try:
        sent = D(str(body.get("frete")).strip()).quantize(CENT)
    except Exception:
        sent = None
    return D("15.00") if sent is None or sent == 0 else sent


def _standalone_total(lines, coupons, c, ts, body) -> Decimal:
    """The price a request would have alone, with every named coupon counted."""
    subtotal = sum((ln["quantity"] * ln["unit_price"] for ln in lines
                    if ln["customer_id"] == c and ln["expires_at"] > ts
                    and ln["quantity"] is not None and ln["unit_price"] is not None),
                   D("0"))
    discount = sum((k["amount"] for k in coupons
                    if k["code"] in (body.get("cupom_codigo"), body.get("cupom_troca_codigo"))),
                   D("0"))
    return max(D("0"), subtotal + _freight(body) - discount).quantize(CENT)


def _money(v):
    try:
        return D(str(v).strip()).quantize(CENT)
    except Exception:
        return None


def serve_checkout(r, stock, used, cart, coupons):
    """Serve one request: the reason why it is refused, or None after its changes to stock, coupons and cart."""
    try:
        b = json.loads(r["body"])
    except ValueError:
        return "malformed"
    c, ts = r["customer_id"], r["ts"]
    cards = b.get("cartoes") or []
    if c is None:
        return "not_authenticated"
    if b.get("endereco_id") is None:
        return "address_missing"
    if not cards:
        return "no_cards"
    live = [ln for ln in cart.values() if ln["customer_id"] == c and ln["expires_at"] > ts]
    sold = [ln for ln in live if ln["product_id"] in stock]
    if not sold:
        return "cart_empty"
    if any(ln["quantity"] is not None and ln["quantity"] > stock[ln["product_id"]]
           for ln in sold):
        return "insufficient_stock"
    codes = [b.get("cupom_codigo"), b.get("cupom_troca_codigo")]
    codes = [x for x in codes if x]
    ok, discount, spent = True, D("0"), []
    if len(codes) == 2 and codes[0] == codes[1]:
        ok = False
    for code in codes:
        hits = [k for k in coupons if k["code"] == code and not used[k["id"]]
                and (k.get("valid_until") is None or k["valid_until"] > ts)
                and (k.get("customer_id") is None or k["customer_id"] == c)]
        if not hits:
            ok = False
        else:
            best = min(hits, key=lambda k: k["id"])
            discount += best["amount"]
            spent.append(best["id"])
    if not ok:
        return "coupon_invalid"
    if len(cards) > 2:
        return "too_many_cards"
    subtotal = sum(((ln["quantity"] or 0) * (ln["unit_price"] or 0)
                    if ln["quantity"] is not None and ln["unit_price"] is not None
                    else D("0")) for ln in live)
    freight = _freight(b)
    total = max(D("0"), subtotal + freight - discount).quantize(CENT)
    amounts = [_money(x.get("valor")) for x in cards]
    if any(a is None for a in amounts) or abs(sum(amounts) - total) > CENT:
        return "payment_mismatch"
    if any(a < D("10.00") for a in amounts):
        return "card_below_minimum"
    for ln in sold:
        stock[ln["product_id"]] -= ln["quantity"] or 0
    for k in spent:
        used[k] = True
    for key in [k for k, v in cart.items() if v["customer_id"] == c]:
        del cart[key]
    return None


def _serial(products, lines, coupons, reqs):
    stock = {p["id"]: (p["stock"] or 0) for p in products}
    used = {c["id"]: c["used"] for c in coupons}
    cart = {ln["id"]: dict(ln) for ln in lines}
    return {r["seq"]: serve_checkout(r, stock, used, cart, coupons) for r in reqs}


def test_random_worlds_accept_and_compete():
    reasons = [r for seed in (1, 2, 3) for r in _serial(*_world(seed)).values()]
    assert reasons.count(None) >= 5
    assert reasons.count("insufficient_stock") >= 3 and reasons.count("cart_empty") >= 3


def test_random_checkouts_match_serial_model(spark):
    for seed in (1, 2, 3):
        products, lines, coupons, reqs = _world(seed)
        got = {r.seq: r.reason for r in checkout.checkout_decisions(
            requests_of(spark, reqs, "checkout"), table(spark, "cart_items", lines),
            table(spark, "products", products), table(spark, "coupons", coupons)).collect()}
        assert got == _serial(products, lines, coupons, reqs), seed
