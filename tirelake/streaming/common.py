"""Stream sources, de-duplication and exactly-once folder sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tirelake.sources.schemas import schema_of


def request_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """The request log as a stream of Parquet files at ``source`` (a folder or a glob).

    ``base_path`` is the folder a glob's files live in.
    """
    reader = spark.readStream.schema(schema_of("api_requests"))
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """Keep one copy per ``seq``, whatever the order in which files arrive.

    A backlog may be read newest first, so no watermark can tell that a ``seq`` won't
    come again: the state remembers every ``seq``. Use the RocksDB state store, which
    keeps it on disk. A batch frame is simply de-duplicated.
    """
    return stream.dropDuplicates(["seq"]) if stream.isStreaming else stream.distinct()


def folder_sink(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<sink>/batch_id=<id>``.

    Overwriting the batch's own folder makes a replay after failure idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumes from ``checkpoint``)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame | None:
    """Everything a folder sink holds, with ``batch_id``; None before the first batch."""
    try:
        return spark.read.parquet(sink_dir)
    except AnalysisException:
        return None
