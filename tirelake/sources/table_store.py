"""Tables kept in one folder, of which each batch writes only the parts that it changed.

A table's rows lie in parts by ranges of its first column, the id: new orders fill the last
parts, and a changed stock touches the part of its product. For each part the store keeps a
digest of its rows, so that a batch may hand over whole new tables and still write little. The
last thing a batch writes is a catalog of the files that now make up every table. Nothing is
overwritten: readers see all tables before the batch or all after it, a failed batch changes
nothing, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from tirelake.session import hadoop_path, write_new

# Ids in one part.
PART_IDS = 1_000_000


class TableStore:
    """The tables below the folder ``path``; one job writes them at a time.

    ``part_ids`` must stay as it was when the store was first written. A table whose first
    column is no whole number is a single part.
    """

    def __init__(self, spark: SparkSession, path: str, part_ids: int = PART_IDS) -> None:
        self.spark, self.path, self.part_ids = spark, path.rstrip("/"), part_ids

    def versions(self) -> list[int]:
        """Numbers of all complete batches, the oldest first."""
        return sorted(self._catalogs())

    def _catalogs(self) -> dict[int, str]:
        at, files = hadoop_path(self.spark, f"{self.path}/catalogs")
        folders = [f.getPath() for f in files.listStatus(at)] if files.exists(at) else []
        done = [p.getName() for p in folders if files.exists(hadoop_path(self.spark, f"{p}/_SUCCESS")[0])]
        return {int(name.split("_")[0]): name for name in done}

    def _catalog(self, version: int | None = None) -> dict:
        """Each table's ``schema`` and ``parts``: the folder, row count and digest of every part."""
        found = self._catalogs()
        if version is None and not found:
            return {}
        name = found[max(found) if version is None else version]
        return json.loads(self.spark.read.parquet(f"{self.path}/catalogs/{name}").first()[0])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as the last batch left it, or as an earlier ``version`` did."""
        tables = self._catalog(version)
        if name not in tables:
            raise FileNotFoundError(f"{name} is not stored in {self.path}")
        schema = StructType.fromJson(tables[name]["schema"])
        folders = [f"{self.path}/{folder}" for folder, _, _ in tables[name]["parts"].values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _part(self, df: DataFrame) -> Column:
        key = df.schema[0]
        if not isinstance(key.dataType, IntegralType):
            return F.lit(0).cast("long")
        return F.coalesce(F.floor(F.col(f"`{key.name}`") / self.part_ids), F.lit(-1)).cast("long")

    def _digests(self, df: DataFrame) -> dict[str, tuple[int, str]]:
        """Row count and digest of every part, whatever the order of its rows."""
        columns = [F.col(f"`{c}`") for c in df.columns]
        # Hashes pass over nulls, so where they stand is hashed too.
        nested = [c.cast("string") for c, f in zip(columns, df.schema) if isinstance(f.dataType, (ArrayType, StructType))]
        row = F.xxhash64(*columns, *[c.isNull() for c in columns], *nested)
        parts = df.groupBy(self._part(df).alias("part")).agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("digest"))
        return {str(r.part): (r.n, str(r.digest)) for r in parts.toLocalIterator()}  # one row for each part

    def parts(self, version: int | None = None) -> DataFrame:
        """``table_name, part, n_rows, version`` of every part: its rows, and the batch that wrote it."""
        rows = [(name, int(part), n, int(folder.split("/")[2].split("_")[0]))
                for name, table in self._catalog(version).items() for part, (folder, n, _) in table["parts"].items()]
        return self.spark.createDataFrame(rows, "table_name string, part long, n_rows long, version int")

    def write(self, tables: Mapping[str, DataFrame]) -> int:
        """Store new contents of some tables, all or none, and return the new version's number.

        The other tables stay. Each table is computed twice, once to find what changed and
        once to write that, so it must give the same rows both times.
        """
        now = self._catalog()
        number = max(self._catalogs(), default=0) + 1
        version = f"{number}_{uuid.uuid4().hex}"
        for name, df in tables.items():
            schema = df.schema.jsonValue()
            old = now.get(name, {})
            held = old["parts"] if old and _shape(old["schema"]) == _shape(schema) else {}
            new = self._digests(df)
            changed = [part for part, digest in new.items() if part not in held or tuple(held[part][1:]) != digest]
            parts = {part: held[part] for part in new if part not in changed}
            if changed:
                folder = f"tables/{name}/{version}"
                part = self._part(df)
                # A part of very many bytes is split over tasks, small ones share a task.
                rows = df.where(part.isin([int(p) for p in changed])).withColumn("_part", part).hint("rebalance", "_part")
                write_new(rows, f"{self.path}/{folder}", ["_part"])
                parts |= {p: (f"{folder}/_part={p}", *new[p]) for p in changed}
            now[name] = {"schema": schema, "parts": parts}
        write_new(self.spark.createDataFrame([(json.dumps(now),)], "tables string").coalesce(1), f"{self.path}/catalogs/{version}")
        return number


def _shape(schema: dict) -> list:
    """Names and types of a stored schema's columns."""
    return [(f["name"], f["type"]) for f in schema["fields"]]
