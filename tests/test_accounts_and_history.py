"""Merged accounts, customer documents, price versions and the audit of references, worked by hand."""

from __future__ import annotations

from tests.builders import at, money, product, request, requests_of, table
from tirelake.operators.accounts import customer_documents, duplicate_accounts, merged_tables
from tirelake.operators.price_history import price_history
from tirelake.operators.references import REFERENCES, reference_audit, reference_problems
from tirelake.sources.schemas import BUSINESS_TABLES

# Made-up number with right check digits.
CPF, MASKED = "52998224725", "529.982.247-25"


def _tables(spark, **rows):
    return {name: table(spark, name, rows.get(name, [])) for name in BUSINESS_TABLES}


def test_accounts_merge_over_a_chain_into_the_oldest(spark):
    people = [{"id": 1, "cpf": CPF, "email": "a@x", "created_at": at(9)}, {"id": 2, "cpf": MASKED, "email": " B@x ", "created_at": at(5)},
              {"id": 3, "cpf": "123", "email": "b@X", "created_at": at(5)}, {"id": 4, "cpf": "123", "email": " ", "created_at": at(1)},
              {"id": 5, "email": "", "created_at": at(1)}]
    tables = _tables(spark, customers=people, cards=[{"id": 7, "customer_id": 3}, {"id": 8, "customer_id": 99}], coupons=[{"id": 1}])
    accounts = duplicate_accounts(tables["customers"])
    assert {tuple(r) for r in accounts.collect()} == {(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)}
    merged = merged_tables(tables, accounts)
    assert {r.id for r in merged["customers"].collect()} == {2, 4, 5}
    assert {(r.id, r.customer_id) for r in merged["cards"].collect()} == {(7, 2), (8, 99)}
    assert [r.customer_id for r in merged["coupons"].collect()] == [None]


def test_documents_hold_every_owned_row_once(spark):
    tables = _tables(spark, customers=[{"id": 1}, {"id": 2}], addresses=[{"id": 5, "customer_id": 1}, {"id": 4, "customer_id": 1}],
                     cards=[{"id": 1, "customer_id": 1, "is_primary": False, "token": "made-up"}, {"id": 2, "customer_id": 1, "is_primary": True}],
                     shop_orders=[{"id": 1, "customer_id": 1, "created_at": at(1)}, {"id": 2, "customer_id": 1, "created_at": at(2)},
                                  {"id": 3, "customer_id": 77}], order_items=[{"id": 1, "order_id": 1}, {"id": 2, "order_id": 1}])
    full, empty = customer_documents(tables).orderBy("customer_id").collect()
    assert [a.address_id for a in full.addresses] == [4, 5]
    assert [c.card_id for c in full.cards] == [2, 1] and "token" not in full.cards[0]
    assert [(o.order_id, o.line_count) for o in full.orders] == [(2, 0), (1, 2)]
    assert full.vehicles == empty.addresses == empty.cards == empty.vehicles == empty.orders == []
    assert [r.customer_id for r in customer_documents(tables, 2).collect()] == [2]


def test_versions_start_only_when_price_cost_or_flag_change(spark):
    change = lambda seq, op, **body: request(seq, "product_change", body={"op": op, **body})
    log = [change(1, "update", id=1, preco_custo=80, preco_venda=100), change(2, "deactivate", id=1), change(3, "deactivate", id=1),
           change(4, "update", id=1, preco_custo=80), change(5, "update", id=9, preco_venda=1), change(6, "insert", sku="SKU1", preco_venda=5),
           change(7, "insert", sku="N", preco_custo=3, preco_venda=5), request(8, "product_change", body='{"op": "deactivate", "id": 1'),
           change(9, "activate", id=1)]
    rows = price_history(table(spark, "products", [product(1)]), requests_of(spark, log, "product_change")).collect()
    assert sorted(((r.sku, r.version, r.from_seq, r.to_seq, r.cost, r.price, r.active) for r in rows), key=lambda r: r[:2]) == [
        ("N", 1, 7, None, money("3.00"), money("5.00"), True),
        ("SKU1", 1, None, 2, money("80.00"), money("100.00"), True), ("SKU1", 2, 2, 4, money("80.00"), money("100.00"), False),
        ("SKU1", 3, 4, 9, money("80.00"), None, False), ("SKU1", 4, 9, None, money("80.00"), None, True)]


def test_audit_counts_missing_and_foreign_rows(spark):
    tables = _tables(spark, customers=[{"id": 1}], addresses=[{"id": 1, "customer_id": 1}, {"id": 2, "customer_id": 8}, {"id": 3, "customer_id": 8}],
                     coupons=[{"id": 1}, {"id": 2, "customer_id": 1}], cards=[{"id": 1, "customer_id": 1}],
                     shop_orders=[{"id": 1, "customer_id": 1, "address_id": 2, "coupon_id": 1}, {"id": 2, "address_id": 1, "coupon_id": 9}],
                     payments=[{"id": 1, "order_id": 1, "card_id": 1}, {"id": 2, "order_id": 2, "card_id": 1}, {"id": 3, "order_id": 5, "card_id": 1}])
    audit = {(r.table_name, r.column_name): tuple(r)[2:] for r in reference_audit(tables).collect()}
    assert len(audit) == sum(len(holders) for _, holders in REFERENCES.values()) == 16
    assert audit["addresses", "customer_id"] == (3, 0, 2, 1, 0)
    assert audit["shop_orders", "address_id"] == (2, 0, 0, 0, 2)
    assert audit["shop_orders", "coupon_id"] == (2, 0, 1, 1, 0)
    assert audit["payments", "card_id"] == (3, 0, 0, 0, 1)
    assert audit["exchanges", "order_id"] == (0, 0, 0, 0, 0)
    problems = reference_problems(tables).where("table_name = 'payments'").collect()
    assert {tuple(r) for r in problems} == {("payments", 3, "order_id", 5, "dangling"), ("payments", 2, "card_id", 1, "foreign_owner")}
