"""The skew-safe helpers equal their one-partition forms."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tirelake.functions import components
from tirelake.functions.ordering import global_position
from tirelake.functions.scan import prefix_sums


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    # One hot key holds about a third of the rows; values include negatives and NULLs.
    return [(0 if rng.random() < 0.33 else rng.randint(1, 20), seq,
             None if rng.random() < 0.05 else rng.randint(-5, 9))
            for seq in rng.sample(range(1, 50_000), n)]


def test_bucketed_running_sums_equal_plain_window(spark):
    df = spark.createDataFrame(_rows(3000, 7), "k INT, seq BIGINT, v INT")
    values = {"s": F.col("v").cast("bigint")}
    for inclusive in (True, False):
        fast = prefix_sums(df, ["k"], "seq", values, inclusive, bucket_width=997)
        plain = prefix_sums(df, ["k"], "seq", values, inclusive, bucket_width=None)
        got = sorted(tuple(r) for r in fast.select("k", "seq", "s").collect())
        want = sorted(tuple(r) for r in plain.select("k", "seq", "s").collect())
        assert got == want


def test_global_position_is_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(2500, 11), "k INT, seq BIGINT, v INT").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc_nulls_first(), F.col("seq")]
    got = {r.seq: r.position for r in global_position(df, order).collect()}
    want = {r.seq: r.rn for r in df.select(
        "seq", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 2501))


def test_global_position_keeps_every_row_over_many_partitions(spark):
    held = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        df = spark.range(60_000).select("id", F.pmod(F.xxhash64("id"), F.lit(500)).alias("k"),
                                        F.repeat(F.lit("wide "), 30).alias("text"))
        placed = global_position(df, [F.col("k"), F.col("id")])
        order = F.row_number().over(Window.orderBy("k", "id")).alias("want")
        both = placed.join(df.select("id", order), "id")
        assert both.count() == 60_000
        assert both.where("position <> want").count() == 0
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)


def test_long_chain_of_conflicts_is_settled_in_few_rounds(spark, caplog):
    import logging
    import random
    from tirelake.operators.arrival import settle_in_arrival_order
    draw = random.Random(5)
    # Neighbours compete for a single unit, so each request waits for the one before it.
    claims = [(seq, f"u:{seq + side}", 1, 1, 1) for seq in range(40) for side in (0, 1)]
    claims += [(100 + k, f"p:{draw.randrange(4)}", n, n if k % 7 else -n, 12) for k in range(120) for n in [draw.randint(1, 5)]]
    used, want = {}, {}
    for seq in sorted({c[0] for c in claims}):
        own = [c for c in claims if c[0] == seq]
        want[seq] = all(used.get(r, 0) + need <= capacity for _, r, need, _, capacity in own)
        for _, r, _, amount, _ in own if want[seq] else []:
            used[r] = used.get(r, 0) + amount
    frame = spark.createDataFrame(claims, "seq long, resource string, need long, amount long, capacity long")
    with caplog.at_level(logging.INFO, "tirelake.operators.arrival"):
        for last in ({}, {"last_claims": 60}, {"last_claims": 0}):
            assert {r.seq: r.accepted for r in settle_in_arrival_order(frame, **last).collect()} == want
    few, some, many = [r.args[0] for r in caplog.records if "rounds" in r.msg]
    assert few == 0 < some < many and many >= 20


def test_settled_groups_need_no_steps_again(spark, monkeypatch):
    steps = []
    real = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda edges: steps.append(1) or real(edges))
    links = [(n, n + 1) for n in range(1, 12)] + [(20, 30), (30, 20), (40, 30), (50, 50), (60, None)]
    frame = spark.createDataFrame(links, "u long, v long")
    first = components.connected_components(frame)
    want = {n: 1 for n in range(2, 13)} | {30: 20, 40: 20}
    assert {r.node: r.component for r in first.collect()} == want and steps
    steps.clear()
    again = components.connected_components(first.toDF("u", "v"))
    assert {r.node: r.component for r in again.collect()} == want and not steps
    joined = components.connected_components(first.toDF("u", "v").unionAll(spark.createDataFrame([(5, 40)], "u long, v long")))
    assert {r.node: r.component for r in joined.collect()} == {n: 1 for n in [*range(2, 13), 20, 30, 40]}
