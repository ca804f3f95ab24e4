"""Live carts maintained from the stream of cart requests.

Cart adds, quantity sets, removals, clears, views and guest-cart merges are folded in ``seq``
order per customer under the same rules as the batch replay (``tirelake.operators.cart_replay``).
A keyed table (``tirelake.streaming.keyed_table``) holds the state of every customer seen so far.
It is seeded from the stored ``cart_items`` the first time a customer shows up; an emptied cart
keeps its latest requests there, so it is not seeded again.  Each micro-batch sorts the requests of
the customers it touches by customer and folds each partition in one pass.  It emits the whole
current cart of these customers (or an empty-cart marker) plus the outcomes of their requests,
into an exactly-once folder sink.

Files may bring requests in any order.  The state therefore holds the cart as it was
``MAX_DELAY`` before the customer's newest request and all requests since; every batch
replays those in ``seq`` order together with the new ones.  Only a request that comes later
than that is applied on top of what followed it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirelake.operators.cart_replay import EVENT_TYPES, FOLD_SCHEMA, CustomerCart, _frame, _int, naive_utc
from tirelake.session import discard, materialize
from tirelake.sources.requests import parse_body
from tirelake.streaming.common import (drop_redeliveries,
                                       folder_sink, read_sink, request_stream, run_available)
from tirelake.streaming.keyed_table import KeyedTable

CART_KINDS = ("cart_add", "cart_set", "cart_remove", "cart_clear", "cart_view", "guest_merge")
MAX_DELAY = timedelta(days=7)
# Cart lines come before requests: ``stored`` ones have an id, ``made`` ones the ``seq`` that made them.
LINE_KINDS = ("stored", "made")
STATE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in EVENT_TYPES.items())
_FLUSH_ROWS = 10_000


def _shaped(df: DataFrame) -> DataFrame:
    """The state's columns of ``df``; those it lacks are NULL."""
    return df.select([(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in EVENT_TYPES.items()])


def cart_events(stream: DataFrame, cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct logged-in cart requests as events, with product facts."""
    reqs = drop_redeliveries(stream.where(F.col("kind").isin(list(CART_KINDS))
                                          & F.col("customer_id").isNotNull()))
    reqs = parse_body(reqs, "guest_merge")
    items = F.when((F.col("kind") == "guest_merge") & F.col("parsed"), F.col("j.itens"))
    exploded = reqs.select("*", F.posexplode_outer(items).alias("pos", "item"))
    line_owner = cart_items.select(F.col("id").alias("cart_item_id"),
                                   F.col("customer_id").alias("_owner"),
                                   F.col("product_id").alias("_line_product"))
    events = (exploded.join(line_owner, "cart_item_id", "left").select(
        "customer_id", "seq", "ts", "kind", "cart_item_id",
        F.when(F.col("kind") == "guest_merge", F.col("pos")).alias("pos"),
        F.when(F.col("kind") == "cart_add", F.col("product_id"))
        .when(F.col("kind") == "guest_merge", F.col("item.pneu_id").try_cast("bigint"))
        .when(F.col("kind").isin("cart_set", "cart_remove")
              & (F.col("_owner") == F.col("customer_id")), F.col("_line_product"))
        .alias("product_id"),
        F.when(F.col("kind") == "guest_merge", F.col("item.quantidade").try_cast("bigint"))
        .otherwise(F.col("quantity").cast("bigint")).alias("qty"),
        F.round(F.col("item.preco_unitario").try_cast("decimal(38,12)"), 2)
        .try_cast("decimal(12,2)").alias("price"),
        F.col("cart_item_id").alias("line_id"), "parsed"))
    prod = products.select(F.col("id").alias("product_id"), "active", "stock",
                           F.col("price").alias("current_price"), F.lit(True).alias("known"))
    return _shaped(events.join(prod, "product_id", "left"))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold lines and requests sorted by customer, and give each cart as it was before the recent requests and as it is now."""
    cart, settled, rows = None, False, []
    rest = lambda: [*cart.finish(), {"row_type": "cart", "customer_id": cart.customer}] if cart else []
    for batch in batches:
        for e in batch.itertuples(index=False):
            if cart is None or cart.customer != e.customer_id:
                rows += rest()
                cart, settled = CustomerCart(_int(e.customer_id)), False
            if e.recent and not settled:
                settled = True
                rows += [{**row, "row_type": "settled"} for row in cart.lines()]
            if e.kind == "made":
                cart.fold(_int(e.product_id)).lines[("n", _int(e.seq))] = [None, _int(e.qty), e.price, naive_utc(e.expires_at), _int(e.seq)]
            else:
                cart.feed(e)
            if len(rows) >= _FLUSH_ROWS:
                yield _frame(rows)
                rows = []
    rows += rest()
    if rows:
        yield _frame(rows)


def _with_recent(rows: DataFrame, max_delay: timedelta) -> DataFrame:
    """Mark the requests that a late one may still precede."""
    customer = Window.partitionBy("customer_id")
    so_far = customer.orderBy(*_turn()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = F.max("ts").over(so_far) >= F.max("ts").over(customer) - F.lit(max_delay)
    return rows.withColumn("recent", F.coalesce(recent, F.lit(False)))


def _turn() -> list:
    return [(~F.col("kind").isin(*LINE_KINDS)).cast("int"), F.col("seq"), F.coalesce("pos", F.lit(0))]


def cart_merger(table: KeyedTable, cart_items: DataFrame, sink_dir: str, max_delay: timedelta) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replays the recent requests of a batch's customers with the new ones."""
    emit = folder_sink(sink_dir)

    def merge(events: DataFrame, batch_id: int) -> None:
        made = []

        def combine(state: DataFrame, new: DataFrame, _) -> DataFrame:
            customers = new.select("customer_id").distinct()
            seeds = cart_items.join(customers.join(state, "customer_id", "left_anti"), "customer_id", "left_semi").select(
                "customer_id", "product_id", F.lit("stored").alias("kind"), F.col("quantity").alias("qty"),
                F.col("unit_price").alias("price"), F.col("id").alias("line_id"), "expires_at")
            rows = state.join(customers, "customer_id", "left_semi").unionByName(new).unionByName(_shaped(seeds))
            turns = materialize(_with_recent(rows, max_delay), "cart-turns")
            made.append(turns)
            carts = materialize(turns.repartition("customer_id").sortWithinPartitions("customer_id", *_turn())
                                .mapInPandas(_replay, FOLD_SCHEMA), "carts")
            made.append(carts)
            emit(carts.where("row_type <> 'settled'"), batch_id)
            lines = carts.where("row_type = 'settled'").select(
                "customer_id", "product_id", F.when(F.col("line_id").isNull(), "made").otherwise("stored").alias("kind"),
                F.col("created_seq").alias("seq"), F.col("quantity").alias("qty"), F.col("unit_price").alias("price"), "line_id", "expires_at")
            return (state.join(customers, "customer_id", "left_anti").unionByName(turns.where("recent").drop("recent"))
                    .unionByName(_shaped(lines)))

        table.merge(events, batch_id, combine)
        for frame in made:
            discard(frame)
    return merge


def start_cart_state_stream(spark: SparkSession, source: str, cart_items: DataFrame,
                            products: DataFrame, sink_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            base_path: str | None = None,
                            max_delay: timedelta = MAX_DELAY) -> None:
    """Fold all available cart requests into per-customer cart state."""
    events = cart_events(request_stream(spark, source, max_files_per_trigger, base_path),
                         cart_items, products)
    # Readers of the sink pass over names that begin with an underscore.
    table = KeyedTable(spark, f"{sink_dir.rstrip('/')}/_state", ["customer_id"], STATE_SCHEMA)
    run_available(events.writeStream.foreachBatch(cart_merger(table, cart_items, sink_dir, max_delay)), checkpoint)


def live_carts(spark: SparkSession, cart_items: DataFrame, sink_dir: str) -> DataFrame:
    """Every customer's cart lines as the stream leaves them.

    Customers the stream never touched keep their stored lines; for the rest
    the lines of their latest emitted cart count.
    """
    sink = read_sink(spark, sink_dir)
    stored = cart_items.select(F.col("id").alias("line_id"), "customer_id", "product_id",
                               F.col("quantity").cast("bigint").alias("quantity"),
                               "unit_price", "expires_at")
    if sink is None:
        return stored
    carts = sink.where(F.col("row_type").isin("line", "cart"))
    latest = carts.groupBy("customer_id").agg(F.max("batch_id").alias("batch_id"))
    current = (carts.join(latest, ["customer_id", "batch_id"])
               .where(F.col("row_type") == "line")
               .select("line_id", "customer_id", "product_id", "quantity", "unit_price",
                       "expires_at"))
    untouched = stored.join(latest.select("customer_id"), "customer_id", "left_anti")
    return untouched.unionByName(current)


def stream_outcomes(spark: SparkSession, sink_dir: str) -> DataFrame | None:
    """What became of every request, as the latest batch that replayed it has it."""
    sink = read_sink(spark, sink_dir)
    if sink is None:
        return None
    return (sink.where(F.col("row_type") == "outcome").groupBy("seq")
            .agg(F.max_by(F.struct("kind", "accepted", "reason"), "batch_id").alias("o"))
            .select("seq", "o.kind", "o.accepted", "o.reason"))
