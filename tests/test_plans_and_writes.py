"""Physical plans stay distributed, and table-changing jobs write whole committed folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tirelake.operators.catalog import matching_products
from tirelake.plans import (cart_jobs, catalog_jobs, checkout_jobs, customer_jobs, order_jobs,
                            report_jobs)
from tirelake.sources.tables import ShopTables, read_committed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_products_or_row_udfs(spark, small_dir):
    jobs = [order_jobs.order_history, order_jobs.order_documents, cart_jobs.effective_carts,
            cart_jobs.coupon_redemptions, cart_jobs.checkout_pricing,
            customer_jobs.account_status_check, catalog_jobs.stock_ledger,
            report_jobs.exchange_values, catalog_jobs.catalog_search]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(matching_products(ShopTables(spark, small_dir).products, width=205, rim=16))
    assert "PushedFilters: [IsNotNull(width), IsNotNull(rim), EqualTo(width,205)" in plan \
        or ("EqualTo(width,205)" in plan and "EqualTo(rim,16)" in plan)
    plan = _plan(report_jobs.revenue_by_day(spark, small_dir))
    assert "ReadSchema: struct<total:decimal(12,2),created_at:timestamp>" in plan


def test_checkout_apply_writes_every_changed_table(spark, small_dir, scratch):
    out = os.path.join(scratch, "after-checkout")
    receipts = checkout_jobs.checkout_apply(spark, small_dir, out)
    n = receipts.count()
    for name in ("shop_orders", "order_items", "payments", "products", "coupons",
                 "cart_items", "receipts"):
        read_committed(spark, out, name)
    orders = read_committed(spark, out, "shop_orders")
    stored = spark.read.parquet(os.path.join(small_dir, "shop_orders.parquet")).count()
    assert orders.count() == stored + n
    assert orders.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_documents_export_round_trip(spark, small_dir, scratch):
    out = os.path.join(scratch, "documents")
    docs = order_jobs.export_order_documents(spark, small_dir, out)
    back = spark.read.json(out)
    assert back.count() == docs.count()
    original = order_jobs.order_documents(spark, small_dir)
    total = original.agg(F.sum("total")).first()[0]
    assert abs(float(back.agg(F.sum("total")).first()[0]) - float(total)) < 0.005
