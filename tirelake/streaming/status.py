"""Latest status per order, maintained from the stream of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.streaming.common import (drop_redeliveries,
                                       folder_sink, read_sink, request_stream, run_available)


def status_change_stream(stream: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known order: the status of its highest-seq change and the change count.

    The highest ``seq`` wins even when its ``ts`` is older; text is kept as
    sent, NULL included.
    """
    changes = drop_redeliveries(stream.where(F.col("kind") == "order_status"))
    known = orders.select(F.col("id").alias("order_id"))
    return (changes.join(known, "order_id", "inner").groupBy("order_id")
            .agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("changes")))


def start_order_status_stream(spark: SparkSession, source: str, orders: DataFrame,
                              sink_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                             base_path: str | None = None) -> None:
    """Process all available status changes into ``sink_dir``."""
    latest = status_change_stream(request_stream(spark, source, max_files_per_trigger, base_path), orders)
    run_available(latest.writeStream.outputMode("update").foreachBatch(folder_sink(sink_dir)),
                  checkpoint)


def latest_status(spark: SparkSession, orders: DataFrame, sink_dir: str) -> DataFrame:
    """Every order with its latest status (stored status when it never changed)."""
    sink = read_sink(spark, sink_dir)
    base = orders.select(F.col("id").alias("order_id"), F.col("status").alias("stored"))
    if sink is None:
        return base.select("order_id", F.col("stored").alias("status"),
                           F.lit(0).cast("bigint").alias("changes"))
    latest = sink.groupBy("order_id").agg(
        F.max_by(F.struct("status", "changes"), "batch_id").alias("s"))
    return (base.join(latest, "order_id", "left")
            .select("order_id",
                    F.when(F.col("s").isNull(), F.col("stored")).otherwise(F.col("s.status"))
                    .alias("status"),
                    F.coalesce(F.col("s.changes"), F.lit(0)).cast("bigint").alias("changes")))


def orders_with_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """The orders table with ``status`` replaced by the maintained latest status."""
    return (orders.join(statuses.select(F.col("order_id").alias("id"),
                                        F.col("status").alias("_status")), "id", "left")
            .withColumn("status", F.col("_status")).select(*orders.columns))
