"""Runs of cart activity per (customer, product) and when each run's line expires.

A touch (a logged-in add) renews the line for 30 minutes, so touches less
than or exactly 30 minutes apart form one run.  The stream stores the runs and merges each
batch of touches into them: a late touch extends a run, starts one of its own or joins two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirelake.operators.carts import CART_TTL_MINUTES
from tirelake.streaming.common import drop_redeliveries, request_stream, run_available
from tirelake.streaming.keyed_table import KeyedTable

_LINE = ["customer_id", "product_id"]


def _ttl() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(CART_TTL_MINUTES))


def touch_stream(stream: DataFrame) -> DataFrame:
    """Logged-in add touches, re-deliveries included."""
    return (stream.where((F.col("kind") == "cart_add") & F.col("customer_id").isNotNull()
                         & F.col("product_id").isNotNull())
            .select("seq", "ts", "customer_id", "product_id"))


def run_table(spark: SparkSession, sink_dir: str) -> KeyedTable:
    """The stored runs of every line, without their expiry."""
    return KeyedTable(spark, sink_dir, _LINE, "customer_id bigint, product_id bigint, run_start timestamp, "
                                              "last_touch timestamp, touches bigint")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Join runs of a line that lie within the time a touch keeps it; single touches are runs too."""
    earlier = Window.partitionBy(*_LINE).orderBy("run_start", "last_touch")
    reach = F.max("last_touch").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + _ttl()
    return (runs.withColumn("starts", F.coalesce(F.col("run_start") > reach, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_LINE, "run").agg(F.min("run_start").alias("run_start"), F.max("last_touch").alias("last_touch"),
                                        F.sum("touches").alias("touches")).drop("run"))


def start_cart_expiry_stream(spark: SparkSession, source: str, sink_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             base_path: str | None = None) -> None:
    """Merge all available touches into the runs stored at ``sink_dir``."""
    table = run_table(spark, sink_dir)

    def merge(touches: DataFrame, batch_id: int) -> None:
        single = touches.select(*_LINE, F.col("ts").alias("run_start"), F.col("ts").alias("last_touch"),
                                F.lit(1).cast("bigint").alias("touches"))
        table.merge(single, batch_id, lambda stored, new, _: joined_runs(stored.unionByName(new)))

    touches = drop_redeliveries(touch_stream(request_stream(spark, source, max_files_per_trigger, base_path)))
    run_available(touches.writeStream.foreachBatch(merge), checkpoint)


def cart_runs(touches: DataFrame) -> DataFrame:
    """Session windows of touches: one row per run with its expiry."""
    gap = f"{CART_TTL_MINUTES} minutes"
    return (touches.groupBy("customer_id", "product_id", F.session_window("ts", gap).alias("w"))
            .agg(F.min("ts").alias("run_start"), F.max("ts").alias("last_touch"),
                 F.count(F.lit(1)).alias("touches"))
            .select("customer_id", "product_id", "run_start", "last_touch",
                    (F.col("last_touch") + _ttl()).alias("expires_at"),
                    "touches"))


def runs_from_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The stored runs with their expiry."""
    return run_table(spark, sink_dir).read().select(*_LINE, "run_start", "last_touch", (F.col("last_touch") + _ttl()).alias("expires_at"), "touches")
