"""Token ids read back from files, importance draws and the tree of shared beginnings."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import defaultdict
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tirelake.llm import token_files
from tirelake.llm.jobs import shared_beginnings
from tirelake.llm.resampling import draw_by_importance, rank_by_importance, run_checksums
from tirelake.llm.token_files import pack, read_token_ids, unpack, write_token_ids


@pytest.fixture(scope="module")
def tokenizer_json():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: open(os.path.join(folder, name), encoding="utf-8").read()


# Made up for the test: odd white space, combining marks, special marks and several scripts.
ODD_TEXTS = ["", None, "It's  THE <|endoftext|>end of it\tall", "é ́a ΑΣ ΑΣΑ 12,5%", "ab" * 3000, "one\n\ntwo " * 500, "x"]


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_survive_the_files(spark, documents, scratch, tokenizer_json, name, by_word):
    rows = [(9 - k, text) for k, text in enumerate(ODD_TEXTS)] + [(4, "again"), (None, "no id"), (-3, "first")]
    path = os.path.join(scratch, "ids")
    write_token_ids(documents(*rows).repartition(4).withColumnRenamed("lang", "part"), path, tokenizer_json(name), end_id=1,
                    by_word=by_word, block_ids=64)
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    want = sorted((doc is not None, doc or 0, tokenizer.encode(text or "", add_special_tokens=False).ids + [1]) for doc, text in rows)
    got = sorted(read_token_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, -3, *sorted([4, *range(3, 10)])]
    found = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(found) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(ids) for _, _, ids in found)])[:-1].tolist()


def test_remembered_words_take_little_memory(tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "_KNOWN_WORDS", 20_000)
    encoder = token_files.Encoder(tokenizer_json("word_bpe_49k.json"), end_id=1, by_word=True)
    column = pa.array([" ".join(f"w{n}" for n in range(30_000))])
    tracemalloc.start()
    ids, starts = encoder.encode(column)
    n_ids = len(ids)
    del ids, starts
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert n_ids == len(encoder.tokenizer.encode(column[0].as_py(), add_special_tokens=False).ids) + 1
    assert len(encoder.known) == 20_000 and held < 200 * 20_000


def test_planes_keep_all_bits(spark, documents, scratch, tokenizer_json):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, np.uint32)
    assert (unpack(pack(ids)) == ids).all() and len(unpack(pack(ids[:0]))) == 0
    path = os.path.join(scratch, "none")
    write_token_ids(documents((1, "x")).limit(0), path, tokenizer_json("word_bpe_49k.json"), end_id=1)
    assert read_token_ids(spark, path).count() == 0


def test_checksums_of_runs_match_hashing_each():
    texts = [b"one two  three", b"", b" ", "é ".encode() + b"x" * 3000 + b" y", b"one two"]
    sizes, runs = run_checksums(texts, 3)
    assert sizes.tolist() == [3, 0, 0, 3, 2]
    for size, (crcs, of) in enumerate(runs, 1):
        want = [(k, crc32(b" ".join(t.split()[a:a + size]))) for k, t in enumerate(texts) for a in range(len(t.split()) - size + 1)]
        assert list(zip(of.tolist(), crcs.tolist())) == want


def _ranked(rows, target, longest, percent, min_words, seed, buckets):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = lambda w: [crc32(" ".join(w[a:a + n]).encode()) % buckets for n in range(1, longest + 1) for a in range(len(w) - n + 1)]
    own, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((own, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for b in features(words(text)):
                counts[b] += 1
    gain = [floor(1000 * log((t + 1) * (sum(own) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(own, wanted)]
    out = []
    for doc, text in rows:
        found = features(words(text))
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(words(text)), len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None])
    may = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(may[:percent * len(may) // 100], 1):
        row[5] = place
    return {r[0]: tuple(r) for r in out}


def test_importance_draw_matches_the_definition(spark, documents):
    rng = random.Random(5)
    vocabulary = ["Wort%d" % n for n in range(60)] + ["não", "x-y", "A_b"]
    rows = [(n, " ".join(rng.choice(vocabulary[n % 3 * 20:]) for _ in range(rng.randrange(40)))) for n in range(150)] + [(200, None), (201, "")]
    target = ["wort1 wort2 wort3", None, "não WORT5"]
    docs, like = documents(*rows), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id long")
    options = {"longest": 2, "percent": 30, "min_words": 12, "seed": 7, "buckets": 50}
    want = _ranked(rows, target, **options)
    assert {r.doc_id: tuple(r) for r in rank_by_importance(docs, like, **options).collect()} == want
    drawn = draw_by_importance(docs.withColumnRenamed("lang", "a.b"), like, **options)
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(d for d, r in want.items() if r[5]) and drawn.columns[2] == "a.b"


def test_importance_draw_of_odd_rows(spark, documents):
    like = spark.createDataFrame([("a b",)], "text string")
    docs = documents((None, "a b c"), (1, "a b c"), (1, "a b c"))
    got = rank_by_importance(docs, like, percent=100, min_words=1).collect()
    assert sorted((str(r.doc_id), r.rank) for r in got if r.rank) == [("1", 1), ("1", 2)] and len(got) == 3
    assert rank_by_importance(docs.limit(0), like.limit(0)).count() == 0


def _nodes(convs):
    """The tree's nodes by looking at every beginning of every conversation."""
    members, size = defaultdict(list), {(): 0}
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            size[turns[:depth]] = len(turns[depth - 1][1].encode()) if depth else 0
    children = {path: [p for p in members if len(p) == len(path) + 1 and p[:-1] == path] for path in members}

    def below(path):
        parts = [below(p) for p in children[path]]
        return sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[path]) - 1) * size[path]

    return sorted((m[0], len(path), members[path[:-1]][0] if path else -1, len(m), len(children[path]), *below(path),
                   sha256(",".join(str(c) for c in m if len(convs[c]) == len(path)).encode()).hexdigest())
                  for path, m in members.items())


def test_tree_matches_all_beginnings(spark):
    rng = random.Random(6)
    convs = {n: tuple((rng.choice("ua"), rng.choice(["", "é", "yes", "no, thanks"])) for _ in range(rng.randrange(6))) for n in range(0, 300, 3)}
    convs |= {n: (("u", "common"), ("a", "reply")) for n in range(1, 200, 3)}  # many equal ones over several shards
    convs |= {n: (("u", "common"), ("a", "reply"), ("u", str(n))) for n in range(2, 60, 3)}
    rows = [(c, t or None, role, text or None) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "u", "lost")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = [(r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in shared_beginnings(turns, ids).collect()]
    assert sorted(got) == _nodes(convs)


def test_tree_of_nothing_and_of_repeated_rows(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a")] * 2, "conv_id long, turn long, role string, text string")
    assert shared_beginnings(turns.limit(0)).count() == 0
    assert sorted((r.depth, r.n_leaves) for r in shared_beginnings(turns).collect()) == [(0, 1), (1, 1), (2, 1)]
