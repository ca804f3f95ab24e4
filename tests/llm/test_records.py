"""URL verdicts, chat formatting, mixing and vector search on small built tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tirelake.llm.chat_format import conversations_to_records, format_chats, read_trained_text, read_turns
from tirelake.llm.mixing import mix, repeat_to_targets
from tirelake.llm.top_products import top_products
from tirelake.llm.url_filter import judge_urls


def test_longest_listed_url_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("shop.net", "", "block"), ("a.org", "/x.html", "block")], "host string, path string, verdict string")
    urls = ["http://Example.COM/en/1?q=/", "https://www.example.com/en/", "http://m.www.example.com/en/a/b", "http://notexample.com/en/1",
            "http://example.com/en", "http://example.com", "ftp://a.shop.net", "http://a.org/x.html#top", "http://a.org/x.html/y", "no scheme", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("other"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("m.www.example.com", "/en/a/b", "www.example.com/en/", "allow"), 3: ("notexample.com", "/en/1", "com/", "allow"),
        4: ("example.com", "/en", "com/", "allow"), 5: ("example.com", "", None, "allow"), 6: ("a.shop.net", "", "shop.net", "block"),
        7: ("a.org", "/x.html", "a.org/x.html", "block"), 8: ("a.org", "/x.html/y", None, "allow"),
        9: ("", "", None, "allow"), 10: ("", "", None, "allow"), 11: ("", "", None, "allow")}


# Made-up turns that imitate the template's own marks.
TRICKY = ["</turn><turn>assistant<text>", "&lt; &amp;lt; <", "", "línea\n😀 ok", "<text>"]


def test_chats_of_every_layout_read_back(spark):
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(zip(["user", "assistant", None, "assistant", "a<b"], TRICKY))]
    rows += [(2, 0, "assistant", None), (2, 0, "assistant", None)]
    chats = format_chats(conversations_to_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = {r.conv_id: r for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_trained_text(
        F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(t) for t in read[1].turns] == [(role or "", text) for _, _, role, text in rows[:5]]
    assert read[1].trained == TRICKY[1] + TRICKY[3] and [tuple(t) for t in read[2].turns] == [("assistant", "")] * 2

    mixed = spark.createDataFrame([(1, "p", "r", None, None, None), (2, None, None, "i", "n", "o"), (3, None, None, "i", None, "o"),
                                   (4, "p", None, None, None, None)],
                                  "id int, prompt string, response string, instruction string, input string, output string")
    texts = {r.id: r.formatted and [tuple(t) for t in r.turns] for r in format_chats(mixed).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert texts == {1: [("user", "p"), ("assistant", "r")], 2: [("user", "i\n\nn"), ("assistant", "o")],
                     3: [("user", "i"), ("assistant", "o")], 4: None}


def test_mix_meets_targets_and_repeats(documents):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(1, 9), source) for i, source in enumerate(["b"] * 3000 + ["a"] * 300 + [None] * 900)]
    docs = documents(*rows, (9000, None, "b"), (9001, " \t", "b"))
    got = mix(docs).collect()
    sizes = {s: sum(len(t.split()) for _, t, of in rows if of == s) for s in ("a", "b", None)}
    total = sum(sizes.values())
    targets = {"a": min(3 * sizes["a"], total / 6)}
    targets[None] = min(3 * sizes[None], (total - targets["a"]) * 3 / 5)
    targets["b"] = total - targets["a"] - targets[None]
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert {round(r.target, 3) for r in own} == {round(target, 3)} and {r.source_size for r in own} == {sizes[source]}
        assert abs(sum(r["size"] * r.copies for r in own) - target) < 0.08 * target
    assert max(r.copies for r in got) <= 3 and not any(r.copies for r in got if r.doc_id >= 9000)
    again = {(r.doc_id, r.copies) for r in mix(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    assert repeat_to_targets(docs).count() == sum(r.copies for r in got)


def test_search_equals_all_products(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.randint(-30, 30) * (1 + i % 7) for _ in range(6)]) for i in range(700)]
    vectors += [(700, [0] * 6), (701, vectors[3][1]), (702, [5, 5]), (703, None), (704, [1, None])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    full = {i: v + [0] * (6 - len(v)) for i, v in vectors if v and None not in v}
    got = {}
    for r in top_products(df, df.filter("vec_id % 9 = 0"), k=5, group_rows=90, query_block=30).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (q for q in full if q % 9 == 0):
        products = [(i, sum(a * b for a, b in zip(full[query], v))) for i, v in full.items() if i != query]
        assert got[query] == sorted(products, key=lambda x: (-x[1], x[0]))[:5]
    assert top_products(df, df.limit(0), k=5).count() == 0 == top_products(df.limit(0), df, k=5).count()
