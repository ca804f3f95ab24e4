"""Price effects and demand forecasts on small tables and against plain counting."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import money, product, request, requests_of, table
from tirelake.operators.trends import demand_forecast, price_change_effects
from tirelake.plans import report_jobs

UTC = dt.timezone.utc


def test_requests_count_under_the_price_of_their_time(spark):
    log = [request(1, "product_view", product_id=1), request(2, "cart_add", product_id=1),
           request(3, "product_change", body={"op": "update", "id": 1, "preco_venda": 90, "preco_custo": 80}),
           request(4, "product_change", body={"op": "update", "id": 1, "preco_venda": 90, "preco_custo": 70}),
           request(5, "cart_add", product_id=1, quantity=4), request(6, "cart_add", product_id=1, quantity=-4),
           request(7, "product_view", product_id=1), request(8, "product_view", product_id=1), request(9, "product_view", product_id=1),
           request(10, "product_change", body={"op": "update", "id": 1, "preco_venda": "100.00"}),
           request(11, "product_view", product_id=3)]
    asked = table(spark, "api_requests", log).where("kind != 'product_change'")
    got = price_change_effects(table(spark, "products", [product(1), product(2)]), requests_of(spark, log, "product_change"), asked)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, money("100.00"), None, 1, 1, 1, money("1.0000")), (1, 2, money("90.00"), 3, 3, 2, 4, money("0.6667")),
        (1, 3, money("100.00"), 10, 0, 0, 0, None), (2, 1, money("100.00"), None, 0, 0, 0, None)]


def test_views_add_up_over_the_periods(spark, medium_dir):
    got = report_jobs.price_change_effects(spark, medium_dir).agg({"views": "sum"}).first()[0]
    log = spark.read.parquet(f"{medium_dir}/api_requests.parquet").where("kind = 'product_view'").dropDuplicates(["seq"])
    products = spark.read.parquet(f"{medium_dir}/products.parquet").selectExpr("id as product_id")
    assert got == log.join(products, "product_id").count()


@pytest.mark.parametrize("size", ["small_dir", "medium_dir"])
def test_forecast_beats_last_months_sales(spark, size, request):
    folder, start = request.getfixturevalue(size), dt.datetime(2025, 11, 3, tzinfo=UTC)
    now = {r.product_id: r for r in report_jobs.demand_forecast(spark, folder).collect()}
    before = {r.product_id: r.actual for r in report_jobs.demand_forecast(spark, folder, start - dt.timedelta(days=28)).collect()}
    error = sum(abs(r.forecast - r.actual) for r in now.values())
    assert error <= 0.95 * sum(abs(before[p] - r.actual) for p, r in now.items())


def test_forecast_ignores_later_orders(spark):
    start = dt.datetime(2025, 11, 3, tzinfo=UTC)
    orders = [{"id": k, "customer_id": 1, "address_id": 1, "freight": money("0"), "total": money("9"), "created_at": start + dt.timedelta(days=d)}
              for k, d in enumerate([-30, -1, 0, 27, 28])]
    lines = [{"id": k, "order_id": k, "product_id": 1, "quantity": n} for k, n in enumerate([5, None, 2, -3, 9])]
    run = lambda kept: demand_forecast(table(spark, "products", [product(1), product(2)]), table(spark, "shop_orders", orders[:kept]),
                                       table(spark, "order_items", lines), start, 28).orderBy("product_id").collect()
    assert [(r.product_id, r.actual) for r in run(5)] == [(1, 2), (2, 0)]
    assert [r.forecast for r in run(5)] == [r.forecast for r in run(2)] and run(2)[0].forecast > 0 == run(2)[1].forecast
    assert [r.forecast for r in run(0)] == [0, 0]
