"""Typed reads of the shop tables and all-or-nothing writes of new tables."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.sources.schemas import (BUSINESS_TABLES, REQUIRED_REFERENCES,
                                      schema_of)
from tirelake.sources.table_store import TableStore

COMMIT_MARKER = "_TABLES_COMMITTED"


def read_table(spark: SparkSession, root: str | TableStore, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema, or read it from a store."""
    if isinstance(root, TableStore):
        return root.read(name)
    return spark.read.schema(schema_of(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


class ShopTables:
    """Lazy, cached-by-name access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str | TableStore):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def quarantine_reasons(df: DataFrame, name: str) -> DataFrame:
    """Tag each row with why it cannot be kept (NULL when it is fine).

    A row goes to quarantine when its id is NULL, when its id occurs more than
    once (every copy goes), or when a required reference is NULL.  Duplicate
    ids are found with a partial aggregation, so a hot id cannot stall a task.
    """
    dup_ids = (df.where(F.col("id").isNotNull()).groupBy("id").count()
               .where(F.col("count") > 1).select("id", F.lit(True).alias("_dup")))
    tagged = df.join(dup_ids, "id", "left")
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(
        F.col("_dup"), F.lit("duplicate_id"))
    for ref in REQUIRED_REFERENCES.get(name, ()):
        reason = reason.when(F.col(ref).isNull(), F.lit(f"null_{ref}"))
    return tagged.withColumn("_reason", reason).drop("_dup")


def load_shop_tables(spark: SparkSession, root: str):
    """Load the eleven business tables and split kept rows from quarantined ones.

    Returns ``(kept, quarantine, summary)``: a dict of kept DataFrames with the
    declared columns, one quarantine DataFrame (``table_name``, ``reason``,
    ``row_json``) and a summary of rows read, kept and quarantined per table.
    """
    kept: dict[str, DataFrame] = {}
    rejected = []
    summaries = []
    for name in BUSINESS_TABLES:
        df = read_table(spark, root, name)
        tagged = quarantine_reasons(df, name)
        kept[name] = tagged.where(F.col("_reason").isNull()).select(*df.columns)
        rejected.append(tagged.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*df.columns)).alias("row_json")))
        summaries.append(tagged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_reason").isNull()).alias("rows_kept"),
            F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined")))
    quarantine = rejected[0]
    for part in rejected[1:]:
        quarantine = quarantine.unionByName(part)
    summary = summaries[0]
    for part in summaries[1:]:
        summary = summary.unionByName(part)
    return kept, quarantine, summary


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str | TableStore) -> str | TableStore:
    """Write several tables into a new folder, all or none, or their changed parts into a store.

    Each table goes to ``<out_dir>/<name>`` (the folder must not exist yet);
    a commit marker listing the tables is written last, so a reader that
    honours :func:`read_committed` never sees a half-written set.
    """
    if isinstance(out_dir, TableStore):
        out_dir.write(tables)
        return out_dir
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
    manifest = json.dumps({"tables": sorted(tables)})
    (spark.createDataFrame([(manifest,)], "manifest STRING").coalesce(1)
     .write.mode("errorifexists").text(f"{out_dir.rstrip('/')}/{COMMIT_MARKER}"))
    return out_dir


def read_committed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a table from a folder written by :func:`write_tables`."""
    marker = spark.read.text(f"{out_dir.rstrip('/')}/{COMMIT_MARKER}").first()
    if marker is None or name not in json.loads(marker[0])["tables"]:
        raise FileNotFoundError(f"{name} is not committed in {out_dir}")
    reader = spark.read.schema(schema_of(name)) if name in BUSINESS_TABLES else spark.read
    return reader.parquet(f"{out_dir.rstrip('/')}/{name}")
