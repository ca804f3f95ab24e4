"""Every query with reference SQL returns exactly the SQL's rows (as a multiset)."""

from __future__ import annotations

import pytest

from tests.reference import duck_rows, normalized, spark_rows
from tirelake.operators import carts, catalog, customers, exchanges, orders, reports, stock, text_search, trends, visits
from tirelake.plans import (cart_jobs, catalog_jobs, customer_jobs, order_jobs, report_jobs)

CASES = {
    "order_history": (order_jobs.order_history, orders.ORDER_HISTORY_SQL),
    "order_headers": (order_jobs.order_headers, orders.ORDER_HEADERS_SQL),
    "order_lines": (order_jobs.order_lines, orders.ORDER_LINES_SQL),
    "order_payments": (order_jobs.order_payments, orders.ORDER_PAYMENTS_SQL),
    "order_exchanges": (order_jobs.order_exchanges, orders.ORDER_EXCHANGES_SQL),
    "order_progress": (order_jobs.order_progress, orders.ORDER_PROGRESS_SQL),
    "order_timeline": (order_jobs.order_timeline, orders.ORDER_TIMELINE_SQL),
    "catalog_search": (catalog_jobs.catalog_search, catalog.CATALOG_SEARCH_ALL_SQL),
    "offer_pricing": (catalog_jobs.offer_pricing, catalog.OFFER_PRICING_SQL),
    "featured_products": (catalog_jobs.featured_products, catalog.FEATURED_PRODUCTS_SQL),
    "low_stock": (catalog_jobs.low_stock, catalog.LOW_STOCK_SQL),
    "lookup_by_key": (catalog_jobs.lookup_by_key, catalog.LOOKUP_BY_KEY_SQL),
    "customer_directory": (customer_jobs.customer_directory, customers.CUSTOMER_DIRECTORY_SQL),
    "customer_search": (customer_jobs.customer_search, customers.CUSTOMER_SEARCH_SILVA_SQL),
    "customer_addresses": (customer_jobs.customer_addresses, customers.CUSTOMER_ADDRESSES_SQL),
    "customer_cards": (customer_jobs.customer_cards, customers.CUSTOMER_CARDS_SQL),
    "customer_vehicles": (customer_jobs.customer_vehicles, customers.CUSTOMER_VEHICLES_SQL),
    "cpf_audit": (customer_jobs.cpf_audit, customers.CPF_AUDIT_SQL),
    "cpf_standardize": (customer_jobs.cpf_standardize, customers.CPF_STANDARDIZE_SQL),
    "account_status_check": (customer_jobs.account_status_check,
                             customers.ACCOUNT_STATUS_CHECK_SQL),
    "known_signups": (customer_jobs.known_signups, text_search.KNOWN_SIGNUPS_SQL),
    "cart_contents": (cart_jobs.cart_contents, carts.CART_CONTENTS_SQL),
    "cart_totals": (cart_jobs.cart_totals, carts.CART_TOTALS_SQL),
    "purge_expired_carts": (cart_jobs.purge_expired_carts, carts.PURGE_EXPIRED_CARTS_SQL),
    "cart_time_left": (cart_jobs.cart_time_left, carts.CART_TIME_LEFT_SQL),
    "guest_cart_quotes": (cart_jobs.guest_cart_quotes, carts.GUEST_CART_QUOTES_SQL),
    "build_guest_carts": (cart_jobs.build_guest_carts, carts.BUILD_GUEST_CARTS_SQL),
    "revenue_by_day": (report_jobs.revenue_by_day, reports.REVENUE_BY_DAY_SQL),
    "sales_month_over_month": (report_jobs.sales_month_over_month,
                               reports.SALES_MONTH_OVER_MONTH_SQL),
    "pending_exchanges": (report_jobs.pending_exchanges, reports.PENDING_EXCHANGES_SQL),
    "free_freight_audit": (report_jobs.free_freight_audit, reports.FREE_FREIGHT_AUDIT_SQL),
    "payment_reconciliation_audit": (report_jobs.payment_reconciliation_audit,
                                     reports.PAYMENT_RECONCILIATION_AUDIT_SQL),
    "exchangeable_lines": (report_jobs.exchangeable_lines, exchanges.EXCHANGEABLE_LINES_SQL),
    "bought_together": (report_jobs.bought_together, reports.BOUGHT_TOGETHER_SQL),
    "visit_funnel": (report_jobs.visit_funnel, visits.VISIT_FUNNEL_SQL),
    "best_sellers": (report_jobs.best_sellers, reports.BEST_SELLERS_SQL),
    "customer_retention": (report_jobs.customer_retention, trends.CUSTOMER_RETENTION_SQL),
    "vehicle_tire_sizes": (report_jobs.vehicle_tire_sizes, trends.VEHICLE_TIRE_SIZES_SQL),
    "stock_ledger": (catalog_jobs.stock_ledger, stock.STOCK_LEDGER_SQL),
    "adjust_stock": (catalog_jobs.adjust_stock, stock.ADJUST_STOCK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    df = job(spark, medium_dir)
    cols, expected = duck_rows(sql, medium_dir)
    assert df.columns == cols
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w][:3]
    assert not mismatches, mismatches
