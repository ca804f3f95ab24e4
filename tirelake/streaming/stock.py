"""Current stock per product, kept up to date from the stream of stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.operators.stock import stock_changes
from tirelake.streaming.common import drop_redeliveries, request_stream, run_available
from tirelake.streaming.keyed_table import KeyedTable


def stock_table(spark: SparkSession, sink_dir: str) -> KeyedTable:
    """The stored stock of every product: ``product_id, stock``."""
    return KeyedTable(spark, sink_dir, ["product_id"], "product_id bigint, stock bigint", buckets=8)


def _opening(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).cast("bigint").alias("opening"))


def start_stock_level_stream(spark: SparkSession, source: str, products: DataFrame,
                             sink_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             base_path: str | None = None) -> None:
    """Apply all available movements to the stock stored at ``sink_dir`` (resumable from ``checkpoint``).

    The first run stores every product's opening stock. Movements of unknown products drop
    out; a product that is new in ``products`` joins with its first movement.
    """
    table = stock_table(spark, sink_dir)

    def apply(moves: DataFrame, batch_id: int) -> None:
        table.merge(stock_changes(moves), batch_id, lambda stored, changes, of_batch: (
            of_batch(_opening(products)).join(stored, "product_id", "left").join(changes, "product_id", "left")
            .select("product_id", (F.coalesce("stock", "opening") + F.coalesce("change", F.lit(0))).alias("stock"))))

    if table.is_new():
        table.merge(_opening(products), -1, lambda _, opening, __: opening.withColumnRenamed("opening", "stock"))
    moves = drop_redeliveries(request_stream(spark, source, max_files_per_trigger, base_path).where(F.col("kind") == "stock_move"))
    run_available(moves.select("product_id", "quantity").writeStream.foreachBatch(apply), checkpoint)


def current_stock(spark: SparkSession, products: DataFrame, sink_dir: str) -> DataFrame:
    """Every product's stock as stored; products without a stored one have their opening stock."""
    return (_opening(products).join(stock_table(spark, sink_dir).read(), "product_id", "left")
            .select("product_id", F.coalesce("stock", "opening").alias("stock")))
