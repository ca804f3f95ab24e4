"""The typed request tables, filled from the log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.sources.requests import BODY_KINDS, COLUMN_KINDS, request_tables
from tirelake.streaming.common import drop_redeliveries, folder_sink, read_sink, request_stream, run_available

TABLES = (*COLUMN_KINDS, *BODY_KINDS, "malformed", "other")


def start_request_tables_stream(spark: SparkSession, source: str, sink_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, base_path: str | None = None) -> None:
    """Append all available requests to the table of their kind below ``sink_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        with request_tables(batch, dedupe=False) as tables:
            for name, rows in tables.items():
                folder_sink(f"{sink_dir}/{name}")(rows, batch_id)

    requests = drop_redeliveries(request_stream(spark, source, max_files_per_trigger, base_path))
    run_available(requests.writeStream.foreachBatch(write), checkpoint)


def streamed_table(spark: SparkSession, sink_dir: str, name: str) -> DataFrame | None:
    """One of ``TABLES`` as the stream has filled it; None before the first batch."""
    rows = read_sink(spark, f"{sink_dir}/{name}")
    return None if rows is None else rows.drop("batch_id")


def table_summary(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``table_name, requests, first_seq, last_seq`` of every table, also of empty ones."""
    summary = spark.createDataFrame([], "table_name string, requests bigint, first_seq bigint, last_seq bigint")
    for name in TABLES:
        rows = streamed_table(spark, sink_dir, name)
        if rows is not None:
            summary = summary.unionAll(rows.agg(F.lit(name), F.count(F.lit(1)), F.min("seq"), F.max("seq")))
    return summary
