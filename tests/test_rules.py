"""Hand-worked cases of the shop's rules, on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.builders import at, money, product, request, requests_of, table
from tirelake.operators import (cart_changes, carts, catalog, changes, checkout, customers,
                                exchanges, orders, pricing)

D = Decimal


def test_brand_filter_is_a_like_pattern(spark):
    products = table(spark, "products", [product(1, brand="Acme"), product(2, brand="Atlas"),
                                         product(3, brand=None)])
    got = catalog.catalog_search(products, brand="a_m").collect()
    assert [r.brand for r in got] == ["Acme"]


def test_empty_filters_ignored_but_active_false_applies(spark):
    products = table(spark, "products", [product(1, active=False), product(2)])
    assert catalog.catalog_search(products, width="", brand="").count() == 2
    assert [r.product_id for r in catalog.catalog_search(products, active=False).collect()] == [1]


def test_catalog_positions_sort_binary_nulls_last(spark):
    products = table(spark, "products", [product(1, brand="ana"), product(2, brand=None),
                                         product(3, brand="Zeca"), product(4, brand="Zeca",
                                                                           model="A")])
    got = sorted(catalog.catalog_search(products).collect(), key=lambda r: r.position)
    assert [r.product_id for r in got] == [4, 3, 1, 2]


def test_offer_pricing_boundary(spark):
    products = table(spark, "products", [product(1, cost=money("100.00"), price=money("129.99")),
                                         product(2, cost=money("100.00"), price=money("130.00"))])
    got = {r.product_id: r for r in catalog.offer_pricing(products).collect()}
    assert got[1].on_offer and got[1].was_price == D("150.00") and got[1].installment == D("13.00")
    assert not got[2].on_offer and got[2].was_price is None


def test_order_history_counts_lines_not_units(spark):
    orders_t = table(spark, "shop_orders", [
        {"id": 1, "customer_id": 7, "address_id": 1, "status": "ENVIADO",
         "freight": money("15.00"), "total": money("100.00"), "created_at": at(0)},
        {"id": 2, "customer_id": 7, "address_id": 99, "status": None,
         "freight": money("0.00"), "total": money("0.00"), "created_at": at(10)}])
    addresses = table(spark, "addresses", [{"id": 1, "customer_id": 7, "street": "Rua A"}])
    items = table(spark, "order_items", [
        {"id": 1, "order_id": 1, "product_id": 1, "quantity": 4, "unit_price": money("10.00")},
        {"id": 2, "order_id": 1, "product_id": 2, "quantity": 2, "unit_price": money("10.00")}])
    got = {r.order_id: r for r in orders.order_history(orders_t, addresses, items).collect()}
    assert got[1].line_count == 2 and got[1].street == "Rua A" and got[1].position == 2
    assert got[2].line_count == 0 and got[2].street is None and got[2].position == 1


def test_order_documents_have_empty_arrays_and_survive_json(spark):
    orders_t = table(spark, "shop_orders", [
        {"id": 1, "customer_id": 7, "address_id": 5, "status": "ENVIADO",
         "freight": money("15.00"), "total": money("100.00"), "created_at": at(0)}])
    empty = {n: table(spark, n, []) for n in ("addresses", "order_items", "products", "payments",
                                              "cards", "exchanges", "coupons")}
    docs = orders.order_documents(orders_t, empty["addresses"], empty["order_items"],
                                  empty["products"], empty["payments"], empty["cards"],
                                  empty["exchanges"], empty["coupons"])
    row = docs.collect()[0]
    assert row.lines == [] and row.payments == [] and row.exchanges == []
    text = orders.order_documents_json(docs).collect()[0].document
    assert '"recipient":null' in text and '"lines":[]' in text


def test_progress_and_timeline(spark):
    orders_t = table(spark, "shop_orders", [
        {"id": 1, "status": "ENVIADO", "created_at": at(0)},
        {"id": 2, "status": "enviado ", "created_at": at(0)}])
    prog = {r.order_id: (r.step, r.percent) for r in orders.order_progress(orders_t).collect()}
    assert prog == {1: (3, 60), 2: (0, 0)}
    steps = orders.order_timeline(orders_t).collect()
    assert sorted(r.step for r in steps if r.order_id == 1) == [0, 1, 2, 3]
    assert [r.label for r in steps if r.order_id == 2] == ["AGUARDANDO_PAGAMENTO"]


def test_directory_orders_first_names_binary(spark):
    cust = table(spark, "customers", [
        {"id": 1, "first_name": "ana", "active": True, "created_at": at(0)},
        {"id": 2, "first_name": None, "last_name": "X", "active": False, "created_at": at(0)},
        {"id": 3, "first_name": "Zeca", "active": True, "created_at": at(0)}])
    got = sorted(customers.customer_directory(cust).collect(), key=lambda r: r.position)
    assert [r.customer_id for r in got] == [3, 1, 2]
    assert got[2].full_name == " X" and got[2].status_label == "Inativo"


def test_cpf_audit_and_mask(spark):
    # Made-up CPF numbers for the test.
    cpfs = ["123.456.789-09", "123.456.789-00", "111.111.111-11", "123", None,
            "1234", "1234567", "1234567890999"]
    cust = table(spark, "customers", [{"id": i, "cpf": c, "active": True, "created_at": at(0)}
                                      for i, c in enumerate(cpfs)])
    status = {r.customer_id: r.status for r in customers.cpf_audit(cust).collect()}
    assert [status[i] for i in range(5)] == ["valid", "bad_check_digit", "repeated_digit",
                                             "wrong_length", "wrong_length"]
    masked = {r.customer_id: r.masked for r in customers.cpf_standardize(cust).collect()}
    assert masked[0] == "123.456.789-09" and masked[4] is None
    assert (masked[5], masked[6], masked[7]) == ("123.4", "123.456.7", "123.456.789-09")


def test_listing_shows_but_checkout_does_not_sell_line_expiring_now(spark):
    products = table(spark, "products", [product(1)])
    cart = table(spark, "cart_items", [{"id": 1, "customer_id": 7, "product_id": 1,
                                        "quantity": 1, "unit_price": money("100.00"),
                                        "expires_at": at(0)}])
    assert carts.cart_contents(cart, products, at(0)).count() == 1
    reqs = requests_of(spark, [request(1, "checkout", ts=at(0), customer_id=7,
                                       body={"endereco_id": 1, "cartoes": []})], "checkout")
    assert pricing.checkout_stock_check(reqs, cart, products).count() == 0


def test_adds_compete_for_stock_and_revive_expired_lines(spark):
    products = table(spark, "products", [product(1, stock=5), product(2, stock=9,
                                                                      price=money("350.00"))])
    cart = table(spark, "cart_items", [{"id": 10, "customer_id": 8, "product_id": 2,
                                        "quantity": 2, "unit_price": money("300.00"),
                                        "expires_at": at(-120)}])
    adds = requests_of(spark, [
        request(1, "cart_add", customer_id=7, product_id=1, quantity=4),
        request(2, "cart_add", customer_id=7, product_id=1, quantity=3),
        request(3, "cart_add", customer_id=7, product_id=1, quantity=1),
        request(4, "cart_add", customer_id=8, product_id=2, quantity=None),
        request(5, "cart_add", customer_id=8, product_id=2, quantity=0)], "cart_add")
    outcomes, new_cart = cart_changes.add_to_carts(cart, products, adds)
    got = {r.seq: (r.accepted, r.reason, r.line_quantity) for r in outcomes.collect()}
    assert got == {1: (True, None, 4), 2: (False, "insufficient_stock", 4), 3: (True, None, 5),
                   4: (True, None, 3), 5: (False, "bad_quantity", 3)}
    lines = {(r.customer_id, r.product_id): r for r in new_cart.collect()}
    assert lines[(7, 1)].quantity == 5 and lines[(7, 1)].unit_price == D("100.00")
    assert lines[(8, 2)].quantity == 3 and lines[(8, 2)].unit_price == D("300.00")
    assert lines[(8, 2)].expires_at.replace(tzinfo=None) == (at(4) + dt.timedelta(minutes=30)) \
        .replace(tzinfo=None)


def _checkout(seq, customer, cards, ts=None, **body):
    payload = {"endereco_id": 1, "cartoes": [{"cartao_id": 1, "valor": v} for v in cards]}
    payload.update(body)
    return request(seq, "checkout", ts=ts, customer_id=customer, body=payload)


def test_checkout_pricing_example_and_default_freight(spark):
    cart = table(spark, "cart_items", [
        {"id": 1, "customer_id": 7, "product_id": 1, "quantity": 2,
         "unit_price": money("350.00"), "expires_at": at(500)},
        {"id": 2, "customer_id": 7, "product_id": 2, "quantity": 1,
         "unit_price": money("420.50"), "expires_at": at(500)},
        {"id": 3, "customer_id": 8, "product_id": 1, "quantity": 1,
         "unit_price": money("1000.00"), "expires_at": at(500)}])
    coupons = table(spark, "coupons", [
        {"id": 1, "code": "C50", "amount": money("50.00"), "used": False},
        {"id": 2, "code": "C100", "amount": money("100.00"), "used": False, "customer_id": 7}])
    reqs = requests_of(spark, [
        _checkout(1, 7, [995.5], frete=25.0, cupom_codigo="C50", cupom_troca_codigo="C100"),
        _checkout(2, 8, [1015], frete="0"),
        _checkout(3, 8, [1015], frete="abc", cupom_codigo="C100")], "checkout")
    got = {r.seq: r for r in pricing.checkout_pricing(reqs, cart, coupons).collect()}
    assert (got[1].subtotal, got[1].discount, got[1].total, got[1].line_count) == (
        D("1120.50"), D("150.00"), D("995.50"), 2)
    assert got[2].freight == D("15.00") and got[2].total == D("1015.00")
    assert got[3].coupons_ok is False and got[3].freight == D("15.00")


def test_payment_rules(spark):
    cart = table(spark, "cart_items", [{"id": i, "customer_id": i, "product_id": 1,
                                        "quantity": 1, "unit_price": money("85.00"),
                                        "expires_at": at(500)} for i in range(1, 7)])
    coupons = table(spark, "coupons", [])
    reqs = requests_of(spark, [
        _checkout(1, 1, [90, 10]), _checkout(2, 2, [95, 5]), _checkout(3, 3, [40, 30, 30]),
        _checkout(4, 4, [99.98]), _checkout(5, 5, [100.01]), _checkout(6, 6, ["dez"])],
        "checkout")
    priced = pricing.checkout_pricing(reqs, cart, coupons)
    got = {r.seq: r.reason for r in pricing.payment_validation(reqs, priced).collect()}
    assert got == {1: None, 2: "card_below_minimum", 3: "too_many_cards",
                   4: "payment_mismatch", 5: None, 6: "payment_mismatch"}


def test_checkouts_compete_for_stock_coupons_and_carts(spark):
    products = table(spark, "products", [product(1, stock=5, price=money("100.00"))])
    cart = table(spark, "cart_items", [
        {"id": 1, "customer_id": 1, "product_id": 1, "quantity": 4,
         "unit_price": money("100.00"), "expires_at": at(500)},
        {"id": 2, "customer_id": 2, "product_id": 1, "quantity": 3,
         "unit_price": money("100.00"), "expires_at": at(500)},
        {"id": 3, "customer_id": 3, "product_id": 1, "quantity": 1,
         "unit_price": money("100.00"), "expires_at": at(500)},
        {"id": 4, "customer_id": 4, "product_id": 1, "quantity": 1,
         "unit_price": money("100.00"), "expires_at": at(-10)}])
    coupons = table(spark, "coupons", [{"id": 9, "code": "X", "amount": money("200.00"),
                                        "used": False}])
    reqs = requests_of(spark, [
        _checkout(1, 1, [415]), _checkout(2, 2, [315]), _checkout(3, 3, [115]),
        _checkout(4, 3, [115]), _checkout(5, 4, [115]),
        _checkout(6, 1, [0], cupom_codigo="X", cupom_troca_codigo="X"),
        request(7, "checkout", customer_id=None, body={"endereco_id": 1}),
        request(8, "checkout", customer_id=5, body='{"endereco_id": 1, "cart')], "checkout")
    decisions = checkout.checkout_decisions(reqs, cart, products, coupons)
    got = {r.seq: r.reason for r in decisions.collect()}
    assert got == {1: None, 2: "insufficient_stock", 3: None, 4: "cart_empty",
                   5: "cart_empty", 6: "cart_empty", 7: "not_authenticated", 8: "malformed"}
    tables = checkout.checkout_apply(spark, decisions, cart, products, coupons,
                                     table(spark, "shop_orders", []),
                                     table(spark, "order_items", []),
                                     table(spark, "payments", []))
    assert tables["products"].collect()[0].stock == 0
    assert sorted(r.customer_id for r in tables["cart_items"].collect()) == [2, 4]
    assert tables["shop_orders"].count() == 2 and tables["order_items"].count() == 2


def test_coupon_used_in_both_slots_is_invalid_and_stays_unused(spark):
    products = table(spark, "products", [product(1, price=money("100.00"))])
    cart = table(spark, "cart_items", [{"id": 1, "customer_id": 1, "product_id": 1,
                                        "quantity": 1, "unit_price": money("100.00"),
                                        "expires_at": at(500)}])
    coupons = table(spark, "coupons", [{"id": 9, "code": "X", "amount": money("200.00"),
                                        "used": False}])
    reqs = requests_of(spark, [_checkout(1, 1, [0], cupom_codigo="X", cupom_troca_codigo="X"),
                               _checkout(2, 1, [10.00], frete=0, cupom_codigo="X")], "checkout")
    got = {r.seq: r.reason for r in
           checkout.checkout_decisions(reqs, cart, products, coupons).collect()}
    # Total after a 200.00 coupon is 0: a 10.00 card mismatches.
    assert got == {1: "coupon_invalid", 2: "payment_mismatch"}


def test_guest_merge_keeps_stored_price(spark):
    products = table(spark, "products", [product(1), product(2)])
    cart = table(spark, "cart_items", [{"id": 1, "customer_id": 7, "product_id": 1,
                                        "quantity": 2, "unit_price": money("300.00"),
                                        "expires_at": at(-100)}])
    merges = requests_of(spark, [request(5, "guest_merge", customer_id=7, body={"itens": [
        {"pneu_id": 1, "quantidade": 3, "preco_unitario": 250.0},
        {"pneu_id": 2, "quantidade": 1, "preco_unitario": None},
        {"pneu_id": 99, "quantidade": 1, "preco_unitario": 10.0}]})], "guest_merge")
    merged, skipped, _ = cart_changes.merge_guest_carts(cart, merges, products)
    row = merged.collect()[0]
    assert (row.quantity, row.unit_price, row.new_line) == (5, D("300.00"), False)
    assert sorted(r.reason for r in skipped.collect()) == ["missing_price", "unknown_product"]


def test_update_overwrites_with_null_and_keeps_sku(spark):
    products = table(spark, "products", [product(1, tread="Simétrico")])
    reqs = requests_of(spark, [request(1, "product_change", body={
        "op": "update", "id": 1, "marca": "Nova", "preco_venda": "99.90"})], "product_change")
    row = changes.update_products(products, reqs).collect()[0]
    assert row.tread is None and row.sku == "SKU1" and row.brand == "Nova"
    assert row.price == D("99.90") and row.active is True


def test_exchange_rules_and_repeatable_vouchers(spark):
    orders_t = table(spark, "shop_orders", [{"id": 1, "customer_id": 7, "created_at": at(0)}])
    items = table(spark, "order_items", [{"id": 1, "order_id": 1, "product_id": 5,
                                          "quantity": 4, "unit_price": money("350.00")}])
    stored = table(spark, "exchanges", [])
    coupons = table(spark, "coupons", [{"id": 3, "code": "OLD", "amount": money("1.00")}])

    def ask(seq, qty, action="Vale-Troca", customer=7):
        return request(seq, "exchange", customer_id=customer, order_id=1, body={
            "pedidoId": 1, "itensParaTroca": [{"pneu_id": 5, "qtd": qty}], "acao": action})
    reqs = requests_of(spark, [ask(1, 5), ask(2, 1, customer=8), ask(3, 1), ask(4, 1)],
                       "exchange")
    decisions, won = exchanges.process_exchanges(reqs, orders_t, items, stored)
    got = {r.seq: (r.reason, r.value, r.voucher) for r in decisions.collect()}
    assert got == {1: ("bad_quantity", None, False), 2: ("not_owner", None, False),
                   3: (None, D("350.00"), True), 4: ("already_exchanged", None, False)}
    first = exchanges.record_exchanges(decisions, won, stored, coupons, "secret")[1]
    second = exchanges.record_exchanges(decisions, won, stored, coupons, "secret")[1]
    codes = sorted(r.code for r in first.collect())
    assert codes == sorted(r.code for r in second.collect())
    voucher = [r for r in first.collect() if r.id != 3][0]
    assert voucher.code.startswith("TROCA-") and len(voucher.code) == 12
    assert voucher.amount == D("350.00") and voucher.kind == "troca" and not voucher.used


def test_time_left_reads_first_line(spark):
    cart = table(spark, "cart_items", [
        {"id": 1, "customer_id": 7, "product_id": 1, "expires_at": at(20)},
        {"id": 2, "customer_id": 7, "product_id": 2, "expires_at": at(5)}])
    row = carts.cart_time_left(cart, at(0)).collect()[0]
    assert (row.seconds_left, row.clock) == (1200, "20:00")


def test_stored_cart_wins_over_guest_cart(spark):
    products = table(spark, "products", [product(1), product(2, brand="")])
    cart = table(spark, "cart_items", [{"id": 1, "customer_id": 7, "product_id": 1,
                                        "quantity": 1, "unit_price": money("10.00"),
                                        "expires_at": at(60)}])
    merges = requests_of(spark, [
        request(1, "guest_merge", customer_id=7, body={"itens": [
            {"pneu_id": 2, "quantidade": 5, "preco_unitario": 1.0}]}),
        request(2, "guest_merge", customer_id=8, body={"itens": [
            {"pneu_id": 2, "quantidade": "x", "preco_unitario": 1.0, "marca": ""},
            {"pneu_id": 1, "quantidade": 2, "preco_unitario": 1.0, "marca": "M",
             "modelo": "X"}]})], "guest_merge")
    seen = carts.effective_carts(cart, products, merges, at(0)).collect()
    assert {(r.customer_id, r.source) for r in seen} == {(7, "stored"), (8, "guest")}
    assert sorted(r.name for r in seen if r.customer_id == 8) == ["M X", "Pneu #2"]
    counts = {r.customer_id: (r.units, r.source)
              for r in carts.cart_unit_counts(cart, merges, at(0)).collect()}
    assert counts == {7: (1, "stored"), 8: (2, "guest")}
