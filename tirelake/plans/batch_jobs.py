"""Batch jobs that apply a period's requests of several kinds and write the new tables.

Each returns the per-request outcomes and, given ``out_dir``, writes every
changed table into that new folder together, or none of them. Both folders may
be a :class:`TableStore` instead; then only changed parts are written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.operators import changes, checkout, profiles
from tirelake.operators.cart_replay import replay_cart_requests
from tirelake.session import materialize
from tirelake.sources.requests import request_log, typed_requests
from tirelake.sources.table_store import TableStore
from tirelake.sources.tables import ShopTables, write_tables

CART_KINDS = ("cart_add", "cart_set", "cart_remove", "cart_clear", "cart_view", "guest_merge")


def catalog_change_batch(spark: SparkSession, data_dir: str | TableStore,
                         out_dir: str | TableStore | None = None) -> DataFrame:
    """The catalog after product inserts, updates and activations in arrival order.

    With ``out_dir``, writes the new products table and the per-request
    outcomes (seq, op, accepted, reason) there together.
    """
    outcomes, new_products = changes.catalog_change_batch(
        ShopTables(spark, data_dir).products,
        typed_requests(request_log(spark, data_dir), "product_change"))
    if out_dir is not None:
        write_tables(spark, {"products": new_products, "product_change_outcomes": outcomes},
                     out_dir)
    return new_products


def customer_account_batch(spark: SparkSession, data_dir: str | TableStore,
                           out_dir: str | TableStore | None = None) -> DataFrame:
    """The customers table after sign-ups, profile updates and activations in arrival order.

    With ``out_dir``, writes the new customers table and the per-request
    outcomes (seq, op, accepted, reason) there together.
    """
    outcomes, new_customers = changes.customer_account_batch(
        ShopTables(spark, data_dir).customers,
        typed_requests(request_log(spark, data_dir), "customer_change"))
    if out_dir is not None:
        write_tables(spark, {"customers": new_customers, "customer_change_outcomes": outcomes},
                     out_dir)
    return new_customers


def customer_profile_batch(spark: SparkSession, data_dir: str | TableStore,
                           out_dir: str | TableStore | None = None) -> DataFrame:
    """Address, card, vehicle and primary-choice requests; writes the new profile tables.

    Returns one outcome row per request: seq, kind, outcome.
    """
    t = ShopTables(spark, data_dir)
    log = request_log(spark, data_dir)
    # Each new table and the outcomes read these several times, so the log is parsed once per kind.
    requests = {kind: materialize(typed_requests(log, kind), kind.replace("_", "-"))
                for kind in ("primary_choice", "address_change", "card_change", "vehicle_change")}
    choices = requests["primary_choice"]
    addr_out, addresses = profiles.apply_profile_changes(
        t.addresses, requests["address_change"], profiles.ADDRESSES)
    card_out, cards = profiles.apply_profile_changes(
        t.cards, requests["card_change"], profiles.CARDS,
        profiles.primary_choices(choices, "cartao"))
    veh_out, vehicles = profiles.apply_profile_changes(
        t.vehicles, requests["vehicle_change"], profiles.VEHICLES,
        profiles.primary_choices(choices, "veiculo"))
    choice_out = choices.select(
        "seq", F.lit("primary_choice").alias("kind"),
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(F.col("choice_kind").isin("cartao", "veiculo"), F.lit("chosen"))
        .otherwise(F.lit("ignored")).alias("outcome"))
    outcomes = (addr_out.select("seq", F.lit("address_change").alias("kind"), "outcome")
                .unionByName(card_out.select("seq", F.lit("card_change").alias("kind"),
                                             "outcome"))
                .unionByName(veh_out.select("seq", F.lit("vehicle_change").alias("kind"),
                                            "outcome"))
                .unionByName(choice_out))
    if out_dir is not None:
        write_tables(spark, {"addresses": addresses, "cards": cards, "vehicles": vehicles,
                             "profile_outcomes": outcomes}, out_dir)
    return outcomes


def cart_request_batch(spark: SparkSession, data_dir: str | TableStore,
                       out_dir: str | TableStore | None = None) -> DataFrame:
    """Replay every cart request in arrival order; writes the new cart_items.

    Returns one outcome row per request: seq, kind, accepted, reason.
    """
    t = ShopTables(spark, data_dir)
    log = request_log(spark, data_dir)
    outcomes, new_cart = replay_cart_requests(
        t.cart_items, t.products, {k: typed_requests(log, k) for k in CART_KINDS})
    if out_dir is not None:
        write_tables(spark, {"cart_items": new_cart, "cart_outcomes": outcomes}, out_dir)
    return outcomes


def checkout_batch(spark: SparkSession, data_dir: str | TableStore, day: date | None = None,
                   out_dir: str | TableStore | None = None) -> DataFrame:
    """Decide and apply one day's checkouts (all of them when ``day`` is None).

    Decisions see the stored carts, stock and coupons; accepted requests
    become orders, lines and payments, lower stock, spend coupons and empty
    the buyers' carts.  Returns the decisions joined with their receipts.
    """
    t = ShopTables(spark, data_dir)
    requests = typed_requests(request_log(spark, data_dir), "checkout")
    if day is not None:
        requests = requests.where(F.to_date("ts") == F.lit(day))
    decisions = materialize(checkout.checkout_decisions(requests, t.cart_items, t.products,
                                                        t.coupons), "checkout-decisions")
    tables = checkout.checkout_apply(spark, decisions, t.cart_items, t.products, t.coupons,
                                     t.shop_orders, t.order_items, t.payments)
    if out_dir is not None:
        write_tables(spark, {k: v for k, v in tables.items()}, out_dir)
    receipts = tables["receipts"].select("seq", "line_count", "payment_count")
    return (decisions.select("seq", "accepted", "reason", "total")
            .join(receipts, "seq", "left"))
