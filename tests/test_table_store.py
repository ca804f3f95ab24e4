"""A store of tables writes only changed parts and keeps earlier versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import money, product, table
from tirelake.sources.table_store import TableStore


def written(store, version):
    """The parts that a version wrote."""
    return {(r.table_name, r.part) for r in store.parts(version).collect() if r.version == version}


def rows(df):
    return sorted(df.collect(), key=repr)


def test_a_batch_writes_only_the_parts_it_changes(spark, scratch):
    store = TableStore(spark, scratch, part_ids=10)
    first = table(spark, "products", [product(i) for i in range(35)])
    notes = spark.createDataFrame([("a", None, [1, None])], "name string, note string, sizes array<int>")
    assert store.write({"products": first, "notes": notes}) == 1
    assert written(store, 1) == {("products", p) for p in range(4)} | {("notes", 0)}
    assert rows(store.read("products")) == rows(first)

    # The same rows in another order change nothing.
    assert store.write({"products": first.repartition(3, "sku")}) == 2
    assert written(store, 2) == set()

    # One new price, one product gone with its whole part, one new.
    second = table(spark, "products", [product(i, price=money("90.00") if i == 12 else money("100.00"))
                                       for i in range(30)] + [product(51)])
    store.write({"products": second})
    assert written(store, 3) == {("products", 1), ("products", 5)}
    assert rows(store.read("products")) == rows(second) and rows(store.read("products", 2)) == rows(first)
    assert rows(store.read("notes")) == rows(notes) and store.versions() == [1, 2, 3]


def test_moved_nulls_new_columns_and_empty_tables(spark, scratch):
    store = TableStore(spark, scratch, part_ids=10)
    schema = "id long, a string, b string, c array<string>"
    for values in ([(1, "x", None, ["y", None])], [(1, None, "x", ["y", None])], [(1, None, "x", [None, "y"])],
                   [(1, None, "x", [None, "y"])] * 2, [(None, "x", "x", None), (-5, "x", "x", None)], []):
        df = spark.createDataFrame(values, schema)
        store.write({"t": df})
        assert rows(store.read("t")) == rows(df)
    df = spark.createDataFrame([(1, "x")], "id long, a string")
    store.write({"t": df})
    store.write({"t": df.withColumnRenamed("a", "z")})
    assert store.read("t").columns == ["id", "z"]
    with pytest.raises(FileNotFoundError):
        store.read("u")


def test_a_failed_batch_leaves_all_tables_as_they_were(spark, scratch):
    store = TableStore(spark, scratch, part_ids=10)
    good = spark.range(20)
    store.write({"a": good, "b": good})
    failing = good.withColumn("id", F.when(F.col("id") < 19, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        store.write({"a": spark.range(5), "b": failing})
    assert store.read("a").count() == store.read("b").count() == 20 and store.versions() == [1]


def test_profile_batch_parses_the_log_once(spark, scratch):
    from tirelake.plans.batch_jobs import customer_profile_batch
    from tirelake.sources.schemas import schema_of
    for name in ("addresses", "cards", "vehicles", "api_requests"):
        schema = schema_of(name)
        request = {"seq": 1, "kind": "card_change", "customer_id": 1, "body": "{"}
        rows = [tuple(request.get(c) for c in schema.fieldNames())] if name == "api_requests" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    outcomes = customer_profile_batch(spark, scratch)
    assert [tuple(r) for r in outcomes.collect()] == [(1, "card_change", "malformed")]
    assert not any("api_requests" in path for path in outcomes.inputFiles())
