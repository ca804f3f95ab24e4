"""Invoice texts of a full order and of one whose address and details are missing."""

from __future__ import annotations

from tests.builders import at, money, product, table
from tirelake.operators.orders import order_documents, order_invoices


def test_invoice_text(spark):
    orders = table(spark, "shop_orders", [
        {"id": 1, "customer_id": 7, "address_id": 3, "freight": money("20.00"), "total": money("2489.80"), "created_at": at(65)},
        {"id": 2, "customer_id": 7, "address_id": 99, "total": money("0.50"), "created_at": at(0)}])
    addresses = table(spark, "addresses", [
        {"id": 3, "customer_id": 7, "recipient": "Ana Lima", "street": "Rua Um", "number": "12", "district": "Centro",
         "city": "Mogi", "state": "SP", "postal_code": "08700-000"}])
    items = table(spark, "order_items", [
        {"id": 1, "order_id": 1, "product_id": 5, "quantity": 2, "unit_price": money("1234.90")},
        {"id": 2, "order_id": 2, "product_id": 6, "quantity": 1}])
    payments = table(spark, "payments", [
        {"id": 1, "order_id": 1, "card_id": 4, "amount": money("2489.80"), "status": "aprovado"}])
    cards = table(spark, "cards", [
        {"id": 4, "customer_id": 7, "network": "Visa", "last4": "1234", "is_primary": True, "created_at": at(0)}])
    products = table(spark, "products", [product(5, brand="Pirelli", model="P1"), product(6, brand="Goodyear", model=None)])
    documents = order_documents(orders, addresses, items, products, payments, cards,
                                table(spark, "exchanges", []), table(spark, "coupons", []))
    first, second = order_invoices(documents).orderBy("order_id").collect()
    assert (first.goods_total, second.goods_total) == (money("2469.80"), money("0.00"))
    assert first.invoice_text.replace("\xa0", " ").splitlines() == [
        "NOTA FISCAL - Pedido #1",
        "Data: 01/12/2025 01:05",
        "Entrega: Ana Lima - Rua Um 12, Centro, Mogi - SP, 08700-000",
        "Itens:",
        "2x Pirelli P1 - R$ 2.469,80",
        "Frete: R$ 20,00",
        "Total: R$ 2.489,80",
        "Pagamentos:",
        "Visa **** 1234 - R$ 2.489,80"]
    assert second.invoice_text.replace("\xa0", " ").splitlines() == [
        "NOTA FISCAL - Pedido #2",
        "Data: 01/12/2025 00:00",
        "Entrega: - - -",
        "Itens:",
        "1x Goodyear - -",
        "Frete: -",
        "Total: R$ 0,50",
        "Pagamentos:"]
