"""Turn raw documents into training data: filter, remove copies and leaks, and mix.

``STAGES`` lists the steps in order. Each takes the documents that its predecessor kept;
``run`` writes every stage's result to the shared checkpoint folder, reads it again, and
deletes it once the next stage is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelake.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from tirelake.session import discard, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr("doc_id", "quality as label")
    return quality.keep_good(docs, quality.train_quality(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents until every source has its weight."""
    return mixing.repeat_to_targets(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(docs)
        docs = kept
    return docs
