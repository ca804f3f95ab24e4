"""Customer listings, account checks and CPF quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.operators import accounts, text_search
from tirelake.operators import customers as ops
from tirelake.session import materialize
from tirelake.sources.requests import request_log, typed_requests
from tirelake.sources.tables import ShopTables, write_tables


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_directory(ShopTables(spark, data_dir).customers)


def customer_search(spark: SparkSession, data_dir: str, text: str | None = "silva") -> DataFrame:
    return ops.customer_search(ShopTables(spark, data_dir).customers, text)


def customer_addresses(spark: SparkSession, data_dir: str,
                       customer_id: int | None = None) -> DataFrame:
    return ops.customer_addresses(ShopTables(spark, data_dir).addresses, customer_id)


def customer_cards(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    return ops.customer_cards(ShopTables(spark, data_dir).cards, customer_id)


def customer_vehicles(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    return ops.customer_vehicles(ShopTables(spark, data_dir).vehicles, customer_id)


def account_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = typed_requests(request_log(spark, data_dir), "account_check")
    return ops.account_status_check(checks, ShopTables(spark, data_dir).customers)


def cpf_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cpf_audit(ShopTables(spark, data_dir).customers)


def cpf_standardize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Masked CPFs; with ``out_dir``, also writes the standardized customers table."""
    customers = ShopTables(spark, data_dir).customers
    if out_dir is not None:
        write_tables(spark, {"customers": ops.standardized_customers(customers)}, out_dir)
    return ops.cpf_standardize(customers)


def signup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = typed_requests(request_log(spark, data_dir), "customer_change")
    return changes.where(F.col("op") == "insert")


def signup_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signup_screening(signup_requests(spark, data_dir))


def customer_documents(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    """Everything stored about one or all customers, for the account page or a data request."""
    return accounts.customer_documents(ShopTables(spark, data_dir), customer_id)


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The account to keep of each person; with ``out_dir``, also writes the merged tables."""
    tables = ShopTables(spark, data_dir)
    merged = materialize(accounts.duplicate_accounts(tables.customers), "accounts")
    if out_dir is not None:
        write_tables(spark, accounts.merged_tables(tables, merged), out_dir)
    return merged


def known_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored customers already bear each sign-up's name, and the first of them."""
    return text_search.known_signups(ShopTables(spark, data_dir).customers, signup_requests(spark, data_dir))
