"""A stored table of current values that batches of changes are merged into.

Rows are dealt into buckets by key. A batch writes the buckets that its changes touch to new
files, and then a manifest that says which files hold each bucket. Nothing is overwritten: a
batch that fails leaves the old manifest in force, and one that runs again starts from the
state before it. Reading takes the newest manifest and never looks at past batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.session import discard, hadoop_path, materialize, remove_written, write_new

BUCKETS = 64
# Takes the stored rows, the changes, and a function that keeps a frame's rows of the same buckets.
Combine = Callable[[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]


class KeyedTable:
    """The table below the folder ``path``; all frames it takes and gives hold the ``keys``.

    One stream writes it at a time. ``buckets`` must stay as they were when it was first written.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.keys, self.schema, self.buckets = spark, path.rstrip("/"), keys, schema, buckets
        self._made: list[str] = []

    def _names(self, folder: str) -> list[str]:
        at, files = hadoop_path(self.spark, f"{self.path}/{folder}")
        return [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []

    def _manifest(self, before: int | None = None) -> dict[str, str]:
        """The folder of each bucket after the last batch, or after the last one ``before`` another."""
        versions = sorted(((int(name.rsplit("_", 1)[0]), name) for name in self._names("manifests")), reverse=True)
        for batch, name in versions:
            if (before is None or batch < before) and "_SUCCESS" in self._names(f"manifests/{name}"):
                return json.loads(self.spark.read.parquet(f"{self.path}/manifests/{name}").first()[0])
        return {}

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}/bucket={b}" for b, folder in folders.items()])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def is_new(self) -> bool:
        """Whether nothing has been merged yet."""
        return not self._manifest()

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._manifest())

    def merge(self, changes: DataFrame, batch_id: int, combine: Combine) -> None:
        """Replace the buckets that ``changes`` touch by what ``combine`` makes of them."""
        changes = materialize(changes, "changes")
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]  # one row for each bucket at most
        if touched:
            held = self._manifest(before=batch_id)
            old = self._rows({b: held[b] for b in map(str, touched) if b in held})
            new = combine(old, changes, lambda df: df.where(self._bucket().isin(touched)))
            version = f"{batch_id}_{uuid.uuid4().hex}"
            write_new(new.withColumn("bucket", self._bucket()).repartition("bucket"), f"{self.path}/rows/{version}", ["bucket"])
            filled = {name.split("=")[1] for name in self._names(f"rows/{version}") if name.startswith("bucket=")}
            now = {b: folder for b, folder in held.items() if int(b) not in touched} | dict.fromkeys(filled, f"rows/{version}")
            write_new(self.spark.createDataFrame([(json.dumps(now),)], "folders string").coalesce(1), f"{self.path}/manifests/{version}")
            self._made.append(f"rows/{version}")
            self._clean({*held.values(), *now.values()})
        discard(changes)

    def _clean(self, used: set[str]) -> None:
        """Delete rows written in this run that neither this batch's state nor the one before it holds."""
        for folder in [f for f in self._made if f not in used]:
            self._made.remove(folder)
            remove_written(self.spark, f"{self.path}/{folder}")
