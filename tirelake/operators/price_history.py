"""Every product's past and present cost, price and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelake.operators.changes import product_inserts, settle_unique_inserts

_STATE = ("cost", "price", "active")


def stored_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions of every stored product; the first one has no ``from_seq``."""
    none = lambda kind: F.lit(None).cast(kind)
    stored = products.select(F.col("id").alias("product_id"), none("long").alias("seq"), none("timestamp").alias("ts"),
                             F.struct("cost", "price").alias("prices"), "active")
    edits = (changes.where(F.col("parsed") & F.col("op").isin("update", "activate", "deactivate"))
             .drop("product_id").withColumnRenamed("target_id", "product_id")
             .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
             .select("product_id", "seq", "ts", F.when(F.col("op") == "update", F.struct("cost", "price")).alias("prices"),
                     F.when(F.col("op") != "update", F.col("op") == "activate").alias("active")))
    in_order = Window.partitionBy("product_id").orderBy(F.col("seq").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (stored.unionByName(edits)
              .select("product_id", "seq", "ts", F.last("prices", ignorenulls=True).over(so_far).alias("prices"),
                      F.last("active", ignorenulls=True).over(so_far).alias("active"))
              .select("product_id", "seq", "ts", "prices.cost", "prices.price", "active"))
    state = F.struct(*_STATE)
    return (states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where("seq is null or not same")
                .join(products.select(F.col("id").alias("product_id"), "sku"), "product_id")
                .select("product_id", "sku", F.row_number().over(in_order).alias("version"), F.col("seq").alias("from_seq"),
                        F.lead("seq").over(in_order).alias("to_seq"), F.col("ts").alias("changed_at"), *_STATE))


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a product, in order of the change requests' ``seq``.

    Version 1 is the stored row, or the values of an accepted insert (whose ``product_id`` is
    NULL, as ids are given only when the catalog is written). An update replaces cost and
    price, an activation the flag, and a request that changes none of them starts no version.
    """
    none = lambda kind: F.lit(None).cast(kind)
    versions = stored_versions(products, changes)
    inserts = product_inserts(changes)
    accepted = settle_unique_inserts(inserts, products, {"s:": "sku", "e:": "ean"}).where("accepted").select("seq")
    return versions.unionByName(inserts.join(accepted, "seq").select(
        none("long").alias("product_id"), "sku", F.lit(1).alias("version"), F.col("seq").alias("from_seq"),
        none("long").alias("to_seq"), F.col("ts").alias("changed_at"), "cost", "price", F.lit(True).alias("active")))
