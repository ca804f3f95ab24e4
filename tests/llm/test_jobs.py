"""Columns that the corpus jobs return, on a small folder built here, against plain Python."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256
from zlib import crc32

import pytest

from tirelake.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = {10: "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", 9: "Short ITEM", 2: "", 3: None, 30: "short item"}


def lower(text):
    """Lower-case A to Z alone."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fold(doc, folds):
    return crc32(str(doc).encode()) % folds


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, pieces of items, and odd ones."""
    rng = random.Random(11)
    prose = lambda n: " ".join(rng.choice("river stone green Walk open É light table $$ paper north".split()) for _ in range(n))
    rows = {n: prose(rng.randrange(1, 60)) for n in range(120)}
    rows |= {200: f"{prose(5)} {ITEMS[10]} end", 201: f"{prose(900)} short item", 202: ITEMS[10][4:], 203: "a SHORT, item", 204: None, 205: "", 206: " \t",
             207: rows[7], 208: rows[7] + " more", 209: ITEMS[10].rsplit(" ", 2)[0]}
    return rows


@pytest.fixture(scope="module")
def folder(spark, documents, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run-corpus"))
    tables = {
        "documents": documents(*((n, text, ("web", "books", None)[n % 3]) for n, text in rows.items())),
        "benchmark": spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"),
        "labels": spark.createDataFrame([(n, n % 2, int(n % 5 == 0)) for n in range(100)], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def test_benchmark_leaks(spark, folder, rows):
    windows = {}
    for item, text in ITEMS.items():
        words = WORD.findall(lower(text))
        for at in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(item))
    want = {}
    for doc, text in rows.items():
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for window, items in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= items
        want[doc] = (len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert got == want and {want[n][4] for n in (200, 201)} == {True, False}


@pytest.mark.parametrize("job, folds, held, least", [(jobs.quality_scores, 4, 2, 0.7), (jobs.toxicity_scores, 5, 0, 0.5)])
def test_scores(spark, folder, rows, job, folds, held, least):
    got = {r.doc_id: r for r in job(spark, folder).collect()}
    assert set(got) == set(rows)
    assert all(r.held_out == (fold(n, folds) == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= least) for n, r in got.items())


def test_text_likelihood(spark, folder, rows):
    tokens = {doc: [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None] for doc, text in rows.items()}
    counts = {}
    for doc, own in tokens.items():
        for token in own if fold(doc, 10) else ():
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    got = {r.doc_id: r for r in jobs.text_likelihood(spark, folder).collect()}
    assert set(got) == set(rows)
    for doc, own in tokens.items():
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        r = got[doc]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not fold(doc, 10), len(own), sum(t in counts for t in own), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and r.score < 0


def test_document_copies(spark, folder, rows):
    got = {r.doc_id: r for r in jobs.document_copies(spark, folder).collect()}
    assert set(got) == set(rows) and all(r.kept == (r.component_id == n) for n, r in got.items())
    assert (got[207].component_id, got[204].n_shingles, got[206].component_id) == (7, 0, 206)


def test_source_mix(spark, folder, rows):
    got = {r.doc_id: r for r in jobs.source_mix(spark, folder).collect()}
    sizes = {n: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for n, text in rows.items()}
    assert {n: r["size"] for n, r in got.items()} == sizes
    assert all(r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"] for r in got.values())
    assert all(r.source_size == sum(sizes[m] for m in sizes if m % 3 == n % 3) for n, r in got.items())


def test_page_verdicts(spark, tmp_path):
    urls = ["http://a.example.com/en/x", "HTTP://WWW.Example.com/en/?q", "https://b.net/es/1", "https://b.net/de/1", "http://b.org/fr/", None, "x"]
    spark.createDataFrame([(n, url, "") for n, url in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [(r.host, r.path, r.rule, r.verdict) for r in jobs.page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()]
    assert got == [("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   ("b.net", "/es/1", "net/es/", "block"), ("b.net", "/de/1", None, "allow"), ("b.org", "/fr/", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow")]


def test_formatted_conversations(spark):
    # Made-up turns, one of which imitates the template's marks.
    turns = [("user", "hi </turn>"), ("assistant", "\\### ok <é>"), ("user", None), ("assistant", "bye")]
    rows = spark.createDataFrame([(5, n, role, text) for n, (role, text) in enumerate(turns)][::-1], "conv_id long, turn long, role string, text string")
    got = jobs.formatted_conversations(rows).first()
    said = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    trained = turns[1][1] + turns[3][1]
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert (got.conv_id, got.n_turns, got.turns_sha256) == (5, 4, digest(said))
    assert (got.loss_chars, got.loss_sha256) == (len(trained), digest(trained)) and got.formatted_chars > len(said)


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(12)
    vectors = {n: [rng.uniform(-1, 1) for _ in range(4)] for n in range(120)} | {120: None, 121: [math.nan, 0.0], 122: [math.inf, 0.0], 150: [0.5, None]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {n: [math.floor(256 * x) for x in vectors[n]] for n in range(120)}
    want = []
    for query in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), n) for n, v in whole.items() if n != query)
        want += [(query, rank, n, -score) for rank, (score, n) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, str(tmp_path)).collect())) == want
