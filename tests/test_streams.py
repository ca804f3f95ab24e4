"""Streams equal their batch forms, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tirelake.sources.requests import distinct_requests, request_log
from tirelake.sources.tables import ShopTables
from tirelake.streaming import cart_expiry, stock, status
from tirelake.streaming.keyed_table import KeyedTable
from tirelake.operators import stock as stock_ops


def _split_log(spark, data_dir, folder):
    """Write the log as four files in arrival order, re-deliveries included."""
    log = request_log(spark, data_dir)
    bounds = log.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    paths = []
    for i in range(4):
        part = log.where((F.col("seq") > edges[i]) & (F.col("seq") <= edges[i + 1]))
        path = os.path.join(folder, f"log-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, live, upto):
    for i in range(upto):
        target = os.path.join(live, f"part-{i}")
        if not os.path.exists(target):
            os.symlink(paths[i], target)


def test_stock_stream_equals_batch_across_restart(spark, small_dir, scratch):
    paths = _split_log(spark, small_dir, scratch)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    products = ShopTables(spark, small_dir).products
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    source = os.path.join(live, "*", "*.parquet")
    _stage(paths, live, 2)
    stock.start_stock_level_stream(spark, source, products, sink, ckpt, 1, live)
    _stage(paths, live, 4)
    stock.start_stock_level_stream(spark, source, products, sink, ckpt, 1, live)
    got = {r.product_id: r.stock for r in stock.current_stock(spark, products, sink).collect()}
    moves = distinct_requests(request_log(spark, small_dir), ["stock_move"])
    want = {r.product_id: r.stock for r in stock_ops.adjust_stock(products, moves).collect()}
    assert got == want


def test_status_stream_keeps_highest_seq(spark, small_dir, scratch):
    paths = _split_log(spark, small_dir, scratch)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    orders = ShopTables(spark, small_dir).shop_orders
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    source = os.path.join(live, "*", "*.parquet")
    _stage(paths, live, 3)
    status.start_order_status_stream(spark, source, orders, sink, ckpt, 2, live)
    _stage(paths, live, 4)
    status.start_order_status_stream(spark, source, orders, sink, ckpt, 2, live)
    got = {r.order_id: (r.status, r.changes)
           for r in status.latest_status(spark, orders, sink).collect()}
    changes = distinct_requests(request_log(spark, small_dir), ["order_status"])
    last = {r.order_id: (r.status, r.n) for r in changes.groupBy("order_id").agg(
        F.max_by("status", "seq").alias("status"), F.count("*").alias("n")).collect()}
    for r in orders.collect():
        assert got[r.id] == last.get(r.id, (r.status, 0))


def test_cart_runs_stream_equals_batch_sessions(spark, small_dir, scratch):
    paths = _split_log(spark, small_dir, scratch)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    source = os.path.join(live, "*", "*.parquet")
    _stage(paths, live, 2)
    cart_expiry.start_cart_expiry_stream(spark, source, sink, ckpt, 1, live)
    _stage(paths, live, 4)
    cart_expiry.start_cart_expiry_stream(spark, source, sink, ckpt, 1, live)
    got = sorted(tuple(r) for r in cart_expiry.runs_from_sink(spark, sink).collect())
    touches = (distinct_requests(request_log(spark, small_dir), ["cart_add"])
               .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()))
    want = sorted(tuple(r) for r in cart_expiry.cart_runs(touches).collect())
    assert got == want


@pytest.mark.parametrize("newest_first", [False, True])
def test_cart_state_stream_equals_batch_replay(spark, small_dir, scratch, newest_first):
    from tirelake.operators.cart_replay import replay_cart_requests
    from tirelake.plans.batch_jobs import CART_KINDS
    from tirelake.sources.requests import typed_requests
    from tirelake.streaming import cart_state
    paths = _split_log(spark, small_dir, scratch)[::-1 if newest_first else 1]
    delay = dt.timedelta(days=60 if newest_first else 2)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    t = ShopTables(spark, small_dir)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    source = os.path.join(live, "*", "*.parquet")
    _stage(paths, live, 2)
    cart_state.start_cart_state_stream(spark, source, t.cart_items, t.products, sink, ckpt, 1,
                                       live, delay)
    _stage(paths, live, 4)
    cart_state.start_cart_state_stream(spark, source, t.cart_items, t.products, sink, ckpt, 1,
                                       live, delay)
    got = sorted((r.customer_id, r.product_id, r.quantity, r.unit_price, r.expires_at)
                 for r in cart_state.live_carts(spark, t.cart_items, sink).collect())
    log = request_log(spark, small_dir)
    outcomes, new_cart = replay_cart_requests(t.cart_items, t.products,
                                              {k: typed_requests(log, k) for k in CART_KINDS})
    want = sorted((r.customer_id, r.product_id, r.quantity, r.unit_price, r.expires_at)
                  for r in new_cart.collect())
    assert got == want
    streamed = {r.seq: r.reason for r in cart_state.stream_outcomes(spark, sink).collect()}
    replayed = {r.seq: r.reason for r in outcomes.collect()}
    assert streamed == {k: v for k, v in replayed.items() if k in streamed}


def test_live_carts_fold_many_customers_in_one_pass():
    import pandas as pd
    from tirelake.operators.cart_replay import EVENT_COLUMNS
    from tirelake.streaming.cart_state import _replay
    now = pd.Timestamp("2025-12-01 10:00")
    add = {"kind": "cart_add", "ts": now, "product_id": 7, "active": True, "stock": 5, "known": True, "recent": True}
    line = {"kind": "made", "seq": 1, "product_id": 7, "qty": 2, "expires_at": now, "recent": False}
    rows = [{"customer_id": c, **e} for c in range(1000) for e in (line, {**add, "seq": 10 + c, "qty": 1 + c % 4})]
    frames = list(_replay(iter([pd.DataFrame(rows, columns=[*EVENT_COLUMNS, "recent"])])))
    assert len(frames) == 1
    carts = frames[0][frames[0]["row_type"] == "line"]
    assert list(zip(carts["customer_id"], carts["quantity"])) == [(c, 2 if c % 4 == 3 else 3 + c % 4) for c in range(1000)]
    settled = frames[0][frames[0]["row_type"] == "settled"]
    assert list(settled["quantity"]) == [2] * 1000 and list(settled["created_seq"]) == [1] * 1000


def test_live_cart_state_outlasts_batches_that_do_not_touch_it(spark, scratch):
    from tirelake.operators.cart_replay import EVENT_TYPES
    from tirelake.streaming import cart_state
    at = lambda day: dt.datetime(2025, 12, day)
    items = spark.createDataFrame([(1, 1, 7, 1, None, at(30)), (2, 2, 7, 1, None, at(30))],
                                  "id long, customer_id long, product_id long, quantity int, unit_price decimal(12,2), expires_at timestamp")
    table = KeyedTable(spark, f"{scratch}/sink/_state", ["customer_id"], cart_state.STATE_SCHEMA, buckets=1)
    merge = cart_state.cart_merger(table, items, f"{scratch}/sink", dt.timedelta(days=2))
    event = lambda customer, seq, day, kind, qty=None: tuple({
        "customer_id": customer, "seq": seq, "ts": at(day), "kind": kind, "qty": qty, "product_id": 7 if qty else None,
        "active": True, "stock": 9, "known": True}.get(c) for c in EVENT_TYPES)
    batch = lambda *events: spark.createDataFrame(list(events), cart_state.STATE_SCHEMA)
    merge(batch(event(1, 10, 1, "cart_clear"), event(2, 11, 1, "cart_add", 2)), 0)
    merge(batch(event(2, 14, 9, "cart_add", 1)), 1)
    merge(batch(event(1, 15, 9, "cart_add", 4), event(2, 13, 8, "cart_clear")), 2)
    merge(batch(event(1, 15, 9, "cart_add", 4), event(2, 13, 8, "cart_clear")), 2)
    got = cart_state.live_carts(spark, items, f"{scratch}/sink").collect()
    assert sorted((r.customer_id, r.quantity) for r in got) == [(1, 4), (2, 1)]


def test_streams_count_requests_whose_files_arrive_newest_first(spark, small_dir, scratch):
    paths = _split_log(spark, small_dir, scratch)[::-1]
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    tables = ShopTables(spark, small_dir)
    source = os.path.join(live, "*", "*.parquet")
    for upto in range(1, 5):
        _stage(paths, live, upto)
        stock.start_stock_level_stream(spark, source, tables.products, f"{scratch}/stock", f"{scratch}/c1", 1, live)
        cart_expiry.start_cart_expiry_stream(spark, source, f"{scratch}/runs", f"{scratch}/c2", 1, live)
    log = request_log(spark, small_dir)
    want = stock_ops.adjust_stock(tables.products, distinct_requests(log, ["stock_move"]))
    assert ({r.product_id: r.stock for r in stock.current_stock(spark, tables.products, f"{scratch}/stock").collect()}
            == {r.product_id: r.stock for r in want.collect()})
    touches = distinct_requests(log, ["cart_add"]).where("customer_id is not null and product_id is not null")
    assert (sorted(map(tuple, cart_expiry.runs_from_sink(spark, f"{scratch}/runs").collect()))
            == sorted(map(tuple, cart_expiry.cart_runs(touches).collect())))


def test_stored_table_survives_repeated_and_failed_batches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", ["k"], "k bigint, n bigint", buckets=3)
    frame = lambda *rows: spark.createDataFrame(rows, "k bigint, n bigint")
    add = lambda stored, new, _: stored.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    now = lambda: {r.k: r.n for r in table.read().collect()}
    assert table.is_new() and now() == {}
    table.merge(frame((1, 1), (2, 1), (3, 1)), 0, add)
    table.merge(frame((2, 5), (4, 1)), 1, add)
    before = now()
    table.merge(frame((2, 5), (4, 1)), 1, add)
    assert now() == before == {1: 1, 2: 6, 3: 1, 4: 1}
    broken = F.when(F.col("n") < 9, F.col("n")).otherwise(F.raise_error(F.lit("stopped for the test")).cast("bigint"))
    with pytest.raises(Exception, match="stopped for the test"):
        table.merge(frame((1, 9)), 2, lambda stored, new, _: add(stored, new, _).withColumn("n", broken))
    assert now() == before
    table.merge(frame((1, 0)), 2, lambda stored, new, _: stored.where("k <> 1"))
    assert now() == {2: 6, 3: 1, 4: 1}


def test_late_touch_joins_two_runs(spark):
    at = lambda minutes: dt.datetime(2025, 12, 1) + dt.timedelta(minutes=minutes)
    runs = [(1, 1, at(0), at(10), 2), (1, 1, at(65), at(90), 3), (2, 1, at(40), at(40), 1), (1, 1, at(121), at(121), 1)]
    schema = "customer_id long, product_id long, run_start timestamp, last_touch timestamp, touches long"
    joined = lambda more: sorted((r.customer_id, r.touches) for r in cart_expiry.joined_runs(spark.createDataFrame(runs + more, schema)).collect())
    assert joined([]) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert joined([(1, 1, at(20), at(20), 1)]) == [(1, 1), (1, 3), (1, 3), (2, 1)]
    assert joined([(1, 1, at(40), at(40), 1)]) == [(1, 1), (1, 6), (2, 1)]
