"""Many searches at once find what each search alone would."""

from __future__ import annotations

from tests.builders import table
from tirelake.operators.customers import customer_search
from tirelake.operators.text_search import search_customers


def test_each_text_finds_what_a_single_search_finds(spark):
    # Made up for the test, with absent parts, wildcards, accents and texts shorter than an index piece.
    people = [("Ana", "Silva", "ana@x.example"), ("ana maria", None, None), (None, None, "SILVA_%@x.example"), (None, "Érica", ""),
              ("Ana", "Silva", "ana@x.example"), ("", "", None), ("aaaa", "aaab", "b")]
    customers = table(spark, "customers", [{"id": n, "first_name": a, "last_name": b, "email": m} for n, (a, b, m) in enumerate(people)])
    texts = ["silva", "SILVA", "a", "a ", "", " ", "ana s", "_%", "érica", "erica", "aaab", "nobody at all", "x.example", "aaaaa", "ana"]
    searches = spark.createDataFrame([(t,) for t in [*texts, "ana", None]], "text string")
    got = sorted(map(tuple, search_customers(customers, searches).collect()))
    assert got == sorted((t, r.customer_id) for t in texts for r in customer_search(customers, t).collect())


def test_no_texts_and_no_customers(spark):
    customers = table(spark, "customers", [])
    texts = spark.createDataFrame([("a",), (None,)], "text string")
    assert search_customers(customers, texts).isEmpty()
    assert search_customers(table(spark, "customers", [{"id": 1, "first_name": "a"}]), texts.limit(0)).isEmpty()
