"""Operators over texts without words, very deep URLs and columns of unusual names and types."""

from __future__ import annotations

from pyspark.sql import functions as F

from tirelake.llm.line_dedup import drop_repeated_lines
from tirelake.llm.near_duplicates import keep_one_of_each
from tirelake.llm.quality import keep_good, score_quality, train_quality
from tirelake.llm.toxicity import score_toxicity, train_toxicity
from tirelake.llm.url_filter import judge_urls

PASSAGE = " ".join("w%d" % n for n in range(45))


def test_toxicity_without_any_labelled_word(spark, documents):
    docs = documents((1, "..."), (2, None), (3, "words without a label"))
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    scores = [r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_urls_far_deeper_than_any_rule(spark):
    rules = spark.createDataFrame([("b.org", "/x/y/", "block"), ("org", "", "allow")], "host string, path string, verdict string")
    deep = "/x/y/" + "d/" * 10_000
    pages = spark.createDataFrame([(1, "http://" + "a." * 5_000 + "b.org" + deep), (2, "http://c.org" + deep), (3, "http://b.org/x/y"), (4, "http://c.com" + deep)],
                                  "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, "unknown").collect()}
    assert got == {1: ("b.org/x/y/", "block"), 2: ("org", "allow"), 3: ("org", "allow"), 4: (None, "unknown")}
    assert {r.rule for r in judge_urls(pages, rules.limit(0)).collect()} == {None}


def test_extra_columns_of_any_name_and_type_stay(spark, documents):
    docs = (documents((1, PASSAGE + " first"), (2, PASSAGE + " second"), (3, None)).withColumn("a.b", F.lit("kept"))
            .withColumn("Helper", F.col("doc_id")).withColumn("n_chars", F.when(F.col("doc_id") == 1, "many").otherwise("30")))
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, label int")
    model = train_quality(docs, labels)
    good = {r.doc_id for r in score_quality(docs, model).filter("score >= 0.5").collect()}
    assert {r.doc_id for r in keep_good(docs, model, 0.5).collect()} == good
    for result in (keep_good(docs, model, 0.0), drop_repeated_lines(docs.drop("n_chars")), keep_one_of_each(docs)):
        assert {r["a.b"] for r in result.collect()} == {"kept"}
    assert [r.text for r in drop_repeated_lines(docs.drop("n_chars")).orderBy("doc_id").collect()] == [PASSAGE + " first", "second", None]
