"""Replay every kind of cart request in arrival order to produce the new stored carts.

Adds, quantity sets, line removals, whole-cart clears, cart views (which
purge expired lines) and guest-cart merges interleave, and each depends on
the line as the previous requests left it, so the rule is a fold over each
customer's requests.  Spark shuffles the events by customer, sorts each
partition by customer and ``seq``, and ``mapInPandas`` folds the sorted events
in one pass, holding one customer's cart (at most one line per product) at a
time.  A clear or a view touches the customer's whole cart in place, so no
request is copied per product, and a very busy customer streams through one
task in constant memory.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.operators.cart_changes import CART_COLUMNS
from tirelake.operators.changes import max_id, with_new_ids
from tirelake.session import materialize

_TTL = timedelta(minutes=30)

EVENT_TYPES = {"customer_id": "bigint", "product_id": "bigint", "seq": "bigint", "pos": "int",
               "ts": "timestamp", "kind": "string", "qty": "bigint", "price": "decimal(12,2)",
               "line_id": "bigint", "active": "boolean", "stock": "int",
               "current_price": "decimal(12,2)", "known": "boolean", "expires_at": "timestamp",
               "parsed": "boolean"}
EVENT_COLUMNS = list(EVENT_TYPES)

FOLD_SCHEMA = ("row_type string, seq bigint, kind string, accepted boolean, reason string, "
               "line_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
               "unit_price decimal(12,2), expires_at timestamp, created_seq bigint")

def _true(value) -> bool:
    """A nullable flag read as false when missing."""
    return not pd.isna(value) and bool(value)


def naive_utc(value):
    """An instant as a naive UTC pandas Timestamp (NaT when missing)."""
    if value is None or pd.isna(value):
        return pd.NaT
    stamp = pd.Timestamp(value)
    return stamp.tz_convert("UTC").tz_localize(None) if stamp.tzinfo is not None else stamp


def _int(value):
    """A nullable number as a Python int (pandas hands NULL-able columns over as floats)."""
    return None if pd.isna(value) else int(value)


class _PairFold:
    """The cart line state of one (customer, product) while its events stream past."""

    def __init__(self, customer, product, named_by_seq=False):
        self.customer = customer
        self.product = product
        self.named_by_seq = named_by_seq
        self.lines: dict = {}   # key -> [line_id, quantity, unit_price, expires_at, created_seq]
        self.out: list = []

    def current(self):
        """The line adds and merges grow: the lowest stored id, else the new line."""
        stored = [k for k in self.lines if k[0] == "s"]
        if stored:
            return min(stored, key=lambda k: k[1])
        return next(iter(self.lines), None)

    def note(self, e, accepted, reason=None):
        self.out.append({"row_type": "outcome", "seq": _int(e.seq), "kind": e.kind,
                         "accepted": bool(accepted), "reason": reason})

    def feed(self, e) -> None:
        lines = self.lines
        if e.kind == "stored":
            lines[("s", _int(e.line_id))] = [_int(e.line_id), _int(e.qty), e.price,
                                              naive_utc(e.expires_at), None]
        elif e.kind == "cart_add":
            q = 1 if pd.isna(e.qty) else int(e.qty)
            stock = 0 if pd.isna(e.stock) else int(e.stock)
            key = self.current()
            held = 0 if key is None or lines[key][1] is None else int(lines[key][1])
            if q < 1:
                self.note(e, False, "bad_quantity")
            elif not _true(e.active):
                self.note(e, False, "unavailable")
            elif stock < q or stock < held + q:
                self.note(e, False, "insufficient_stock")
            else:
                if key is None:
                    seq = _int(e.seq)
                    name = ("s", seq) if self.named_by_seq else ("n", seq)
                    lines[name] = [seq if self.named_by_seq else None, q, e.current_price,
                                   naive_utc(e.ts) + _TTL, seq]
                else:
                    lines[key][1] = held + q
                    lines[key][3] = naive_utc(e.ts) + _TTL
                self.note(e, True)
        elif e.kind == "cart_set":
            key = ("s", _int(e.line_id))
            stock = 0 if pd.isna(e.stock) else int(e.stock)
            if pd.isna(e.qty) or int(e.qty) < 1:
                self.note(e, False, "bad_quantity")
            elif key not in lines:
                self.note(e, False, "not_found")
            elif not _true(e.known) or stock < int(e.qty):
                self.note(e, False, "insufficient_stock")
            else:
                lines[key][1] = int(e.qty)
                lines[key][3] = naive_utc(e.ts) + _TTL
                self.note(e, True)
        elif e.kind == "cart_remove":
            key = ("s", _int(e.line_id))
            if key in lines:
                del lines[key]
                self.note(e, True)
            else:
                self.note(e, False, "not_found")
        elif e.kind == "cart_clear":
            lines.clear()
        elif e.kind == "cart_view":
            now = naive_utc(e.ts)
            for key in [k for k, v in lines.items() if not pd.isna(v[3]) and v[3] < now]:
                del lines[key]
        elif e.kind == "guest_merge":
            if not _true(e.known) or pd.isna(e.qty) or pd.isna(e.price):
                return
            key = self.current()
            if key is None:
                lines[("n", _int(e.seq))] = [None, int(e.qty), e.price, naive_utc(e.ts) + _TTL,
                                             _int(e.seq)]
            else:
                held = 0 if lines[key][1] is None else int(lines[key][1])
                lines[key][1] = held + int(e.qty)
                lines[key][3] = naive_utc(e.ts) + _TTL

    def finish(self) -> list:
        return self.out + self.line_rows()

    def line_rows(self) -> list:
        return [{"row_type": "line", "line_id": line_id, "customer_id": self.customer,
                 "product_id": self.product, "quantity": qty, "unit_price": price,
                 "expires_at": expires, "created_seq": created}
                for line_id, qty, price, expires, created in self.lines.values()]


class CustomerCart:
    """One customer's cart: a line state per product, fed events in seq order.

    With ``named_by_seq``, a line that an add makes has the add's ``seq`` as its id.
    """

    def __init__(self, customer, named_by_seq=False):
        self.customer = customer
        self.named_by_seq = named_by_seq
        self.folds: dict = {}
        self.out: list = []
        self.noted: set = set()

    def fold(self, product) -> _PairFold:
        if product not in self.folds:
            self.folds[product] = _PairFold(self.customer, product, self.named_by_seq)
        return self.folds[product]

    def _once(self, e, accepted: bool, reason=None) -> None:
        if e.seq not in self.noted:
            self.noted.add(e.seq)
            self.out.append({"row_type": "outcome", "seq": _int(e.seq), "kind": e.kind,
                             "accepted": accepted, "reason": reason})

    def feed(self, e) -> None:
        kind = e.kind
        product = None if pd.isna(e.product_id) else int(e.product_id)
        if kind in ("cart_clear", "cart_view"):
            for fold in self.folds.values():
                fold.feed(e)
            self._once(e, True)
        elif kind in ("cart_set", "cart_remove") and product is None:
            bad = kind == "cart_set" and (pd.isna(e.qty) or int(e.qty) < 1)
            self._once(e, False, "bad_quantity" if bad else "not_found")
        elif kind == "guest_merge":
            if not _true(e.parsed):
                self._once(e, False, "malformed")
                return
            self._once(e, True)
            if product is not None:
                self.fold(product).feed(e)
        else:
            self.fold(product).feed(e)

    def lines(self) -> list:
        """The lines as they are now."""
        return [row for fold in self.folds.values() for row in fold.line_rows()]

    def finish(self) -> list:
        rows = self.out
        for fold in self.folds.values():
            rows.extend(fold.finish())
            fold.out = []
        self.out = []
        return rows


_FOLD_COLUMNS = [f.split()[0] for f in FOLD_SCHEMA.split(", ")]


def _frame(rows: list) -> pd.DataFrame:
    frame = {}
    for col in _FOLD_COLUMNS:
        values = [row.get(col) for row in rows]
        if col == "expires_at":
            frame[col] = pd.to_datetime(pd.Series(values))
        else:
            frame[col] = pd.Series(values, dtype=object)
            frame[col][frame[col].isna()] = None
    return pd.DataFrame(frame)


def fold_sorted_events(batches):
    """Fold a partition's events, sorted by (customer, stored first, seq, pos).

    A customer never straddles partitions, so the state is one cart at a time.
    """
    cart = None
    rows: list = []
    for batch in batches:
        for e in batch.itertuples(index=False):
            customer = _int(e.customer_id)
            if cart is None or cart.customer != customer:
                if cart is not None:
                    rows.extend(cart.finish())
                cart = CustomerCart(customer)
            cart.feed(e)
        if len(rows) >= 10_000:
            yield _frame(rows)
            rows = []
    if cart is not None:
        rows.extend(cart.finish())
    if rows:
        yield _frame(rows)


def _events(cart_items: DataFrame, products: DataFrame, requests: dict[str, DataFrame]):
    """All logged-in cart requests and stored lines as events keyed by customer."""
    prod = products.select(F.col("id").alias("product_id"), "active", "stock",
                           F.col("price").alias("current_price"),
                           F.lit(True).alias("known"))
    line_owner = cart_items.select(F.col("id").alias("cart_item_id"),
                                   F.col("customer_id").alias("_owner"),
                                   F.col("product_id").alias("_line_product"))

    def shape(df: DataFrame, **cols) -> DataFrame:
        base = {c: F.lit(None) for c in EVENT_COLUMNS}
        base.update(cols)
        return df.select(*[(F.col(v) if isinstance(v, str) else v).cast(EVENT_TYPES[k]).alias(k)
                           for k, v in base.items()])

    stored = shape(cart_items, customer_id="customer_id", product_id="product_id",
                   seq=F.lit(-1).cast("bigint"), kind=F.lit("stored"), qty="quantity",
                   price="unit_price", line_id="id", expires_at="expires_at")
    adds = shape(requests["cart_add"].where(F.col("customer_id").isNotNull()),
                 customer_id="customer_id", product_id="product_id", seq="seq", ts="ts",
                 kind=F.lit("cart_add"), qty="quantity")
    by_line = (requests["cart_set"].unionByName(requests["cart_remove"])
               .where(F.col("customer_id").isNotNull())
               .join(line_owner, "cart_item_id", "left"))
    line_events = shape(by_line, customer_id="customer_id",
                        product_id=F.when(F.col("_owner") == F.col("customer_id"),
                                          F.col("_line_product")),
                        seq="seq", ts="ts", kind="kind", qty="quantity", line_id="cart_item_id")
    whole_cart = shape(requests["cart_clear"].unionByName(requests["cart_view"])
                       .where(F.col("customer_id").isNotNull()),
                       customer_id="customer_id", seq="seq", ts="ts", kind="kind")
    merges = (requests["guest_merge"].where(F.col("customer_id").isNotNull())
              .select("seq", "ts", "customer_id", "parsed",
                      F.posexplode_outer("items").alias("pos", "i")))
    merge_events = shape(merges, customer_id="customer_id", product_id=F.col("i.product_id"),
                         seq="seq", pos="pos", ts="ts", kind=F.lit("guest_merge"),
                         qty=F.col("i.quantity"), price=F.col("i.unit_price"),
                         parsed="parsed")
    events = (stored.unionByName(adds).unionByName(line_events).unionByName(whole_cart)
              .unionByName(merge_events)
              .drop("active", "stock", "current_price", "known")
              .join(prod, "product_id", "left"))
    return events


def replay_cart_requests(cart_items: DataFrame, products: DataFrame,
                         requests: dict[str, DataFrame]):
    """Apply cart requests in arrival order.

    ``requests`` maps each kind (cart_add, cart_set, cart_remove, cart_clear,
    cart_view, guest_merge) to its typed table.  Returns ``(outcomes,
    new_cart_items)``; outcomes hold seq, kind, accepted, reason for every
    request (clears, views and merges are always accepted).
    """
    events = _events(cart_items, products, requests)
    order = F.when(F.col("kind") == "stored", F.lit(0)).otherwise(F.lit(1))
    folded = (events.repartition("customer_id")
              .sortWithinPartitions("customer_id", order, "seq", F.coalesce("pos", F.lit(0)))
              .mapInPandas(fold_sorted_events, FOLD_SCHEMA))
    folded = materialize(folded, "cart-replay")
    outcomes = (folded.where(F.col("row_type") == "outcome")
                .select("seq", "kind", "accepted", "reason"))
    lines = folded.where(F.col("row_type") == "line")
    kept = lines.where(F.col("line_id").isNotNull()).select(
        F.col("line_id").alias("id"), "customer_id", "product_id",
        F.col("quantity").cast("int"), "unit_price", "expires_at")
    fresh = with_new_ids(lines.where(F.col("line_id").isNull()),
                         [F.col("created_seq"), F.col("customer_id"), F.col("product_id")],
                         max_id(cart_items)).select(
        "id", "customer_id", "product_id", F.col("quantity").cast("int"), "unit_price",
        "expires_at")
    return outcomes, kept.unionByName(fresh).select(*CART_COLUMNS)
