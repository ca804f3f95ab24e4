"""Arrival-order jobs equal a one-request-at-a-time model over the whole sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from tests import serial_model as model
from tirelake.operators import changes
from tirelake.operators.cart_replay import replay_cart_requests
from tirelake.plans import batch_jobs
from tirelake.sources.requests import request_log, typed_requests
from tirelake.sources.tables import ShopTables


def test_cart_replay_matches_serial_model(spark, medium_dir):
    t = ShopTables(spark, medium_dir)
    log = request_log(spark, medium_dir)
    outcomes, new_cart = replay_cart_requests(
        t.cart_items, t.products, {k: typed_requests(log, k) for k in batch_jobs.CART_KINDS})
    want_outcomes, want_lines = model.replay_carts(medium_dir)
    got = {r.seq: r.reason for r in outcomes.collect() if r.seq in want_outcomes}
    assert got == want_outcomes
    lines = sorted((r.customer_id, r.product_id, r.quantity, r.unit_price,
                    r.expires_at.replace(tzinfo=None) if r.expires_at else None)
                   for r in new_cart.collect())
    assert lines == want_lines
