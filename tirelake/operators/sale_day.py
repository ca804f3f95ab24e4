"""A day on which carts and checkouts depend on each other, replayed in arrival order.

A checkout sells what the cart holds at that moment and empties it; the stock it takes
decides which later adds and checkouts of other customers succeed. Serving all requests one
by one would take one process. Here each round supposes which checkouts succeed and what
they sell, and then

1. gives every request the stock that is left at its turn, by running sums per product;
2. replays each customer's cart on its own, which tells what every checkout and view sees;
3. lets the checkouts compete for stock and coupons with the carts they saw.

The outcome is what the next round supposes. A request's result depends on earlier requests
only, so each round makes at least one more of them final, and an outcome equal to what was
supposed is that of serving them one by one. Only customers for whom another stock or outcome
can matter are replayed again, and only their checkouts are priced again: a request cannot tell
stocks apart that all exceed whatever its customer asks for.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.money import MONEY_SUM
from tirelake.functions.scan import prefix_sums
from tirelake.operators.cart_changes import CART_COLUMNS
from tirelake.operators.cart_replay import FOLD_SCHEMA, CustomerCart, _frame, _int, naive_utc
from tirelake.operators.checkout import checkout_facts, explain_checkouts, settle_checkouts
from tirelake.session import discard, materialize

CART_KINDS = ("cart_add", "cart_set", "cart_remove", "cart_clear", "cart_view", "checkout")
_FLUSH_ROWS = 10_000


class SaleDay(NamedTuple):
    """What a replayed day leaves behind."""

    decisions: DataFrame  # as ``checkout_decisions`` gives them
    seen: DataFrame  # the lines that each view and checkout saw: seq, kind, customer_id and the line
    sales: DataFrame  # seq, product_id, sold
    outcomes: DataFrame  # seq, kind, accepted, reason of every request that changes a cart
    cart_items: DataFrame  # the carts at the end of the day


def _events(requests: Mapping[str, DataFrame], cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Stored lines (``seq`` -1) and all requests of logged-in customers, with facts of the product."""
    columns = ["seq", "kind", "ts", "customer_id", "product_id", "line_id", "qty", "price", "expires_at"]
    none = {"ts": "timestamp", "product_id": "bigint", "line_id": "bigint", "qty": "bigint", "price": "decimal(12,2)", "expires_at": "timestamp"}

    def shape(df: DataFrame) -> DataFrame:
        return df.select([F.col(c) if c in df.columns else F.lit(None).cast(none[c]).alias(c) for c in columns])

    stored = shape(cart_items.select(F.lit(-1).cast("bigint").alias("seq"), F.lit("stored").alias("kind"), "customer_id", "product_id",
                                     F.col("id").alias("line_id"), F.col("quantity").cast("bigint").alias("qty"),
                                     F.col("unit_price").alias("price"), "expires_at"))
    own = {kind: df.where("customer_id is not null") for kind, df in requests.items()}
    quantity = F.col("quantity").cast("bigint").alias("qty")
    adds = own["cart_add"].select("seq", "kind", "ts", "customer_id", "product_id", quantity)
    lines = (cart_items.select(F.col("id").alias("line_id"), "customer_id", "product_id")
             .unionByName(adds.select(F.col("seq").alias("line_id"), "customer_id", "product_id")))
    by_line = (own["cart_set"].unionByName(own["cart_remove"])
               .select("seq", "kind", "ts", "customer_id", F.col("cart_item_id").alias("line_id"), quantity)
               .join(lines, ["line_id", "customer_id"], "left"))
    whole = [own[kind].select("seq", "kind", "ts", "customer_id") for kind in ("cart_clear", "cart_view", "checkout")]
    events = stored
    for part in (adds, by_line, *whole):
        events = events.unionByName(shape(part))
    facts = products.select(F.col("id").alias("product_id"), "active", F.coalesce("stock", F.lit(0)).cast("bigint").alias("opening"),
                            F.col("price").alias("current_price"), F.lit(True).alias("known"))
    # ``most`` is no less than the customer can ever ask of the product. A request with several rows is fed once per pair of them.
    copies = F.when(F.col("kind") == "stored", 1).otherwise(F.count(F.lit(1)).over(Window.partitionBy("customer_id", "seq")))
    asked = F.greatest(F.coalesce("qty", F.lit(1)), F.lit(0)) * F.col("copies") * F.col("copies")
    return (events.join(facts, "product_id", "left").repartition("customer_id").withColumn("copies", copies)
            .withColumn("most", F.sum(asked).over(Window.partitionBy("customer_id", "product_id"))).drop("copies"))


def _sold_before(rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Add to each row the units of its product that checkouts before its ``seq`` sold, as ``gone``."""
    marked = rows.withColumn("asks", F.lit(True)).unionByName(sales.where("product_id is not null"), allowMissingColumns=True)
    return (prefix_sums(marked, ["product_id"], "seq", {"gone": F.col("sold")}, inclusive=False)
            .where("asks").drop("asks", "sold").withColumn("gone", F.col("gone").cast("bigint")))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold events sorted by customer and ``seq``, one cart at a time, and note what views and checkouts see."""
    cart, rows = None, []
    rest = lambda: [{**row, "customer_id": cart.customer} for row in cart.finish()] if cart else []
    for batch in batches:
        for e in batch.itertuples(index=False):
            if cart is None or cart.customer != e.customer_id:
                rows += rest()
                cart = CustomerCart(_int(e.customer_id), named_by_seq=True)
            if e.kind != "checkout":
                cart.feed(e)
            if e.kind in ("cart_view", "checkout"):
                now = naive_utc(e.ts)
                for fold in cart.folds.values():
                    rows += [{"row_type": "seen", "seq": _int(e.seq), "kind": e.kind, "customer_id": cart.customer, "line_id": line_id,
                              "product_id": fold.product, "quantity": quantity, "unit_price": price, "expires_at": expires}
                             for line_id, quantity, price, expires, _ in fold.lines.values() if e.kind == "cart_view" or expires > now]
            if e.kind == "checkout" and e.bought:
                cart.folds.clear()
            if len(rows) >= _FLUSH_ROWS:
                yield _frame(rows)
                rows = []
    rows += rest()
    if rows:
        yield _frame(rows)


def checkout_lines(seen: DataFrame) -> DataFrame:
    """The live lines in the buyer's cart at each checkout, in the form of stored ones and with the checkout's ``seq``."""
    return seen.where("kind = 'checkout' and line_id is not null").select(
        "seq", F.col("line_id").alias("id"), "customer_id", "product_id", F.col("quantity").cast("int"), "unit_price", "expires_at")


def _differ(a: DataFrame, b: DataFrame) -> DataFrame:
    """The rows that one of the frames has more often than the other."""
    both = a.withColumn("side", F.lit(1)).unionByName(b.withColumn("side", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("side").alias("side")).where("side <> 0").drop("side")


def _renewed(old: DataFrame | None, new: DataFrame, priced: DataFrame, label: str) -> DataFrame:
    """The rows by ``seq`` with those of the checkouts ``priced`` again replaced."""
    rows = materialize(new if old is None else old.join(priced.select("seq"), "seq", "left_anti").unionByName(new), label)
    if old is not None:
        discard(old)
    return rows


def _last_replays(replays: list[DataFrame], replayed: list[DataFrame]) -> DataFrame:
    """Each customer's rows of the last replay; the first has all customers, the others those in ``replayed``."""
    numbered = lambda frames, first: reduce(DataFrame.unionByName, [df.withColumn("turn", F.lit(k)) for k, df in enumerate(frames, first)])
    if not replayed:
        return replays[0]
    last = numbered(replayed, 1).groupBy("customer_id").agg(F.max("turn").alias("last"))
    return numbered(replays, 0).join(last, "customer_id", "left").where(F.col("turn") == F.coalesce("last", F.lit(0))).drop("turn", "last")


def replay_sale_day(requests: Mapping[str, DataFrame], cart_items: DataFrame, products: DataFrame, coupons: DataFrame) -> SaleDay:
    """Serve all requests as if one by one in ``seq`` order.

    ``requests`` maps each of ``CART_KINDS`` to its typed table, one row per ``seq``. A line that
    a ``cart_add`` makes has that request's ``seq`` as its id. Requests without a customer change nothing.
    """
    checkouts = materialize(requests["checkout"], "checkouts")
    events = materialize(_events({**requests, "checkout": checkouts}, cart_items, products), "sale-events")
    plausible = "parsed and customer_id is not null and address_id is not null and size(cards) between 1 and 2"
    sales = materialize(checkouts.where(plausible).select("seq", F.lit(None).cast("bigint").alias("product_id"), F.lit(0).cast("bigint").alias("sold")),
                        "sales")
    facing = facts = claims = units = decided = None
    replays, replayed = [], []
    asks = F.col("kind").isin("cart_add", "cart_set")
    while True:
        bought = sales.select("seq").distinct().withColumn("bought", F.lit(True))
        turns = _sold_before(events.where(asks).select("seq", "product_id"), sales)
        shown = F.greatest(F.lit(0), F.least(F.col("opening") - F.col("gone"), "most"))
        before, facing = facing, materialize(
            events.where(asks | (F.col("kind") == "checkout")).select("seq", "customer_id", "opening", "most")
            .join(turns.select("seq", "gone"), "seq", "left").join(bought, "seq", "left")
            .withColumns({"gone": F.coalesce("gone", F.lit(0)), "bought": F.coalesce("bought", F.lit(False))})
            .select("seq", "customer_id", "gone", "bought", shown.alias("shown")), "sale-turns")
        again, turns, priced = events, facing, checkouts
        if before is not None:
            changed = materialize(_differ(facing.drop("gone"), before.drop("gone")).select("customer_id").distinct(), "changed-customers")
            discard(before)
            if changed.isEmpty():
                discard(changed)
                break
            replayed.append(changed)
            again, turns, priced = (df.join(changed, "customer_id", "left_semi") for df in (events, facing, checkouts))
        replay = materialize(
            again.join(turns.select("seq", "gone", "bought"), "seq", "left")
            .withColumns({"stock": F.col("opening") - F.coalesce("gone", F.lit(0)), "bought": F.coalesce("bought", F.lit(False)),
                          "pos": F.lit(0), "parsed": F.lit(True)})
            .repartition("customer_id").sortWithinPartitions("customer_id", "seq", "line_id").mapInPandas(_replay, FOLD_SCHEMA), "sale-carts")
        replays.append(replay)
        lines = checkout_lines(replay)
        new_facts, _, new_claims = checkout_facts(priced, lines, products, coupons)
        new_units = (lines.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
                     .groupBy("seq", "product_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("sold")))
        facts = _renewed(facts, new_facts, priced, "checkout-facts")
        claims = _renewed(claims, new_claims, priced, "checkout-claims")
        units = _renewed(units, new_units, priced, "checkout-units")
        for old in (sales, new_facts, *([decided] if decided else [])):
            discard(old)
        decided = settle_checkouts(facts, claims)
        sales = materialize(units.join(decided.where("accepted"), "seq", "left_semi"), "sales")
    decisions = materialize(explain_checkouts(facts, claims, decided), "checkout-decisions")
    folded = materialize(_last_replays(replays, replayed), "sale-day")
    for done in (events, facing, facts, claims, units, decided, *replays, *replayed):
        discard(done)
    seen = folded.where("row_type = 'seen'").select("seq", "kind", "customer_id", "line_id", "product_id", "quantity", "unit_price", "expires_at")
    carts = folded.where("row_type = 'line'").withColumns({"id": F.col("line_id"), "quantity": F.col("quantity").cast("int")})
    return SaleDay(decisions, seen, sales, folded.where("row_type = 'outcome'").select("seq", "kind", "accepted", "reason"),
                   carts.select(*CART_COLUMNS))


def viewed_carts(day: SaleDay, views: DataFrame, products: DataFrame) -> DataFrame:
    """The lines that every cart view showed, with the stock left then and whether it was short.

    ``views`` holds ``seq, ts``. Lines of missing products are not shown.
    """
    stock = products.select(F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).cast("bigint").alias("opening"))
    lines = _sold_before(day.seen.where("kind = 'cart_view'").drop("kind", "expires_at"), day.sales).join(stock, "product_id")
    left = F.col("opening") - F.col("gone")
    return (lines.join(views.select("seq", "ts"), "seq")
            .select("seq", "customer_id", "ts", F.row_number().over(Window.partitionBy("seq").orderBy("line_id")).alias("position"),
                    "line_id", "product_id", "quantity", "unit_price", (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("line_total"),
                    left.alias("stock"), F.coalesce(left < F.col("quantity"), F.lit(False)).alias("short")))
