"""Whole accounts: everything stored about a customer, and accounts of the same person."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.components import connected_components
from tirelake.functions.cpf import cpf_digits, cpf_is_valid
from tirelake.functions.ordering import partition_position
from tirelake.operators.customers import customer_addresses, customer_cards, customer_vehicles

OWNED_TABLES = ("addresses", "cards", "vehicles", "coupons", "shop_orders")


def _gathered(rows: DataFrame, name: str) -> DataFrame:
    """One array per customer with all other columns of ``rows``, in order of ``position``."""
    fields = [c for c in rows.columns if c not in ("customer_id", "position")]
    in_order = F.sort_array(F.collect_list(F.struct("position", F.struct(*fields).alias("row"))))
    return rows.groupBy("customer_id").agg(F.transform(in_order, lambda entry: entry["row"]).alias(name))


def customer_documents(tables: Mapping[str, DataFrame], customer_id: int | None = None) -> DataFrame:
    """One document per customer with addresses, cards, vehicles and orders as nested arrays.

    Customers that own nothing have empty arrays. Card tokens are left out. Each table is
    gathered on its own before the join, so no array repeats the rows of another.
    """
    mine = lambda name, key="customer_id": (
        tables[name] if customer_id is None else tables[name].where(F.col(key) == customer_id))
    lines = tables["order_items"].groupBy("order_id").agg(F.count("*").alias("line_count"))
    newest_first = [F.col("created_at").desc_nulls_first(), F.col("order_id").desc()]
    orders = (mine("shop_orders").withColumnRenamed("id", "order_id").join(lines, "order_id", "left")
              .select("customer_id", partition_position(["customer_id"], newest_first).alias("position"), "order_id", "status",
                      "freight", "total", "created_at", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")))
    documents = mine("customers", "id").select(F.col("id").alias("customer_id"), "first_name", "last_name", "cpf", "email",
                                               "active", "created_at")
    parts = {"addresses": customer_addresses(mine("addresses")), "cards": customer_cards(mine("cards")),
             "vehicles": customer_vehicles(mine("vehicles")), "orders": orders}
    for name, rows in parts.items():
        documents = documents.join(_gathered(rows, name), "customer_id", "left")
    return documents.withColumns({name: F.coalesce(name, F.array()) for name in parts})


def _normal_email(email: Column) -> Column:
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """``customer_id, kept_id, accounts``: the oldest account of each person, and how many they have.

    Accounts with the same valid CPF, however it is written, or the same email apart from case
    and outer blanks belong to one person, also through a chain of other accounts. Each
    account is linked with the smallest id that shares its CPF or email, never with all.
    """
    email = _normal_email(F.col("email"))
    keys = customers.select("id", F.explode(F.array(
        F.when(cpf_is_valid(F.col("cpf")), F.concat(F.lit("cpf:"), cpf_digits(F.col("cpf")))),
        F.when(email != "", F.concat(F.lit("email:"), email)))).alias("key")).where(F.col("key").isNotNull())
    links = keys.join(keys.groupBy("key").agg(F.min("id").alias("v")), "key").select(F.col("id").alias("u"), "v")
    people = connected_components(links).withColumnRenamed("node", "id")
    placed = (customers.select("id", "created_at").join(people, "id", "left")
              .withColumn("person", F.coalesce("component", "id")))
    oldest = placed.groupBy("person").agg(
        F.min(F.struct(F.col("created_at").isNull(), "created_at", "id")).getField("id").alias("kept_id"), F.count("*").alias("accounts"))
    return placed.join(oldest, "person").select(F.col("id").alias("customer_id"), "kept_id", "accounts")


def merged_tables(tables: Mapping[str, DataFrame], accounts: DataFrame) -> dict[str, DataFrame]:
    """Customers with only the kept accounts, and what they own under the kept account."""
    gone = accounts.where("customer_id <> kept_id").select("customer_id", "kept_id")
    merged = {"customers": tables["customers"].join(gone.select(F.col("customer_id").alias("id")), "id", "left_anti")}
    for name in OWNED_TABLES:
        rows = tables[name]
        merged[name] = (rows.join(gone, "customer_id", "left")
                        .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(rows.columns))
    return merged
