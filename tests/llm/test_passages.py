"""Benchmark leaks, repeated lines and near duplicates against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from tirelake.llm.decontamination import ItemAutomaton, decontaminate, find_contamination
from tirelake.llm.line_dedup import drop_repeated_lines
from tirelake.llm.near_duplicates import keep_one_of_each, near_duplicate_groups


def _hits(words, items, window):
    hit, found = set(), set()
    for item, own in items:
        runs = [own] if len(own) < window else [own[a:a + window] for a in range(len(own) - window + 1)]
        for run in filter(None, runs):
            for at in range(len(words) - len(run) + 1):
                if words[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(item)
    return hit, found


def test_automaton_finds_the_windows_that_comparing_finds():
    rng = random.Random(1)
    for _ in range(500):
        letters = [b"a", b"b", b"c"][:rng.choice([2, 3])]
        items = [(str(i), [rng.choice(letters) for _ in range(rng.randint(0, 9))]) for i in range(rng.randint(1, 5))]
        window, words = rng.randint(1, 5), [rng.choice([*letters, b"x"]) for _ in range(25)]
        spans, found = ItemAutomaton(items, window).spans(words)
        assert ({at for start, end in spans for at in range(start, end)}, found) == _hits(words, items, window)


def test_leaks_over_several_automata_and_odd_rows(spark, documents):
    items = spark.createDataFrame([(1, "one two three"), (2, "Four, FIVE six"), (3, None), (4, "!!")], "item_id long, text string")
    docs = documents((1, "zero one two three four"), (2, None), (3, ""), (4, "four five six"), (4, "four five six"), (None, "seven"))
    got = [tuple(r) for r in find_contamination(docs, items, window=3, block_words=1).orderBy("doc_id").collect()]
    assert got == [(None, 1, 0, [], []), (1, 5, 3, [[1, 4]], ["1"]), (2, 0, 0, [], []), (3, 0, 0, [], []),
                   (4, 3, 3, [[0, 3]], ["2"]), (4, 3, 3, [[0, 3]], ["2"])]
    kept = decontaminate(docs, items, window=3)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "None"] and kept.schema == docs.schema
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, window=3, cut=True).collect()}
    assert cut[1] == "zero  four" and cut[4] == ""


def test_leaks_over_several_passes(spark, documents):
    rng = random.Random(4)
    some = lambda n: [rng.choice("abcd") for _ in range(n)]
    items = [(str(i), some(rng.randint(1, 6))) for i in range(10)]
    texts = {i: some(rng.randint(0, 40)) for i in range(30)}
    stored = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id string, text string")
    docs = documents(*((i, " ".join(words)) for i, words in texts.items())).withColumnRenamed("lang", "a.b")
    want = {i: _hits(words, items, 4) for i, words in texts.items()}
    for r in find_contamination(docs, stored, window=4, block_words=1).collect():
        assert ({at for start, end in r.spans for at in range(start, end)}, set(r["items"])) == want[r.doc_id]
        assert r.n_hit == len(want[r.doc_id][0])
    kept = decontaminate(docs, stored, window=4, max_coverage_percent=60, block_words=1)
    assert {r.doc_id for r in kept.collect()} == {i for i, (hit, _) in want.items() if not hit or 100 * len(hit) < 60 * len(texts[i])}
    assert kept.schema == docs.schema


def test_later_copies_of_passages_go(spark, documents):
    rng = random.Random(2)
    words = lambda n: " ".join("w%d" % rng.randrange(10 ** 6) for _ in range(n))
    passage = "\n".join(words(12) + "." for _ in range(5))
    docs = documents((5, f"{words(9)}\n{passage}\n{words(9)}"), (2, f"start\n{passage}"), (7, passage), (8, passage.split("\n")[0]),
                     (9, None), (10, ""), (11, f"{passage}\n{passage}"))
    docs = docs.withColumnRenamed("lang", "names")
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    before = {r.doc_id: r for r in docs.collect()}
    lines = before[5].text.split("\n")
    assert got[5].text.split("\n") == [lines[0], lines[-1]] and got[5].n_chars == len(got[5].text)
    assert [got[i] for i in (2, 8, 9, 10)] == [before[i] for i in (2, 8, 9, 10)]
    assert got[7].text == "" == got[11].text
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def _without_copies(rows, size):
    """Words left of each text, by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc, words in sorted(rows):
        gone, own = set(), set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen or window in own:
                gone |= set(range(at, at + size))
            own.add(window)
        seen |= own
        out[doc] = [w for at, w in enumerate(words) if at not in gone]
    return out


def test_copies_go_wherever_they_start_and_end(documents):
    rng = random.Random(4)
    words = lambda n: ["w%d" % rng.randrange(10 ** 6) for _ in range(n)]
    passages, rows = [words(70) for _ in range(6)], []
    for doc in range(60):
        own = words(rng.randrange(20))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(40)
            own += rng.choice(passages)[start:start + rng.randrange(25, 70)] + words(rng.randrange(9))
        rows.append((doc, own))
    got = {r.doc_id: r.text.split() for r in drop_repeated_lines(documents(*[(d, " ".join(w)) for d, w in rows])).collect()}
    assert got == _without_copies(rows, 30)


def test_rows_without_an_id_lose_copies_to_each_other(documents):
    words = " ".join("w%d" % n for n in range(40))
    docs = documents((None, f"{words} a"), (None, f"{words} b"), (None, words), (None, words), (None, None))
    texts = [r.text for r in drop_repeated_lines(docs).collect()]
    assert len(texts) == 5 and None in texts
    assert sum(words in (t or "") for t in texts) == 1


def _groups(rows, words, percent):
    sets = {}
    for doc, text in rows:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[a:a + words]) for a in range(max(len(own) - words + 1, 1))} if own else set()
    group = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc: low if of == high else of for doc, of in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_of_copies_match_comparing_all_pairs(documents):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "only two"), (3, "Only  two"), (4, "two only")]
    for base in range(6):
        words = ["v%d" % rng.randrange(500) for _ in range(120)]
        for copy in range(12):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 6, 9])):
                own[rng.randrange(len(own))] = "edit%d" % rng.randrange(10 ** 6)
            rows.append((100 * base + 10 + copy, " ".join(own)))
    docs = documents(*rows)
    groups = near_duplicate_groups(docs, words=4, block_members=3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()}
    assert got == _groups(rows, 4, 80)
    want = {doc for doc, (_, group) in _groups(rows, 5, 80).items() if doc == group}
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == want


def test_texts_are_shuffled_once(spark, documents, capsys):
    docs = documents((1, "one text"), (2, "one text"))
    # Without adaptive execution and broadcasts, the plan tells which shuffles are shared.
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        drop_repeated_lines(docs.withColumn("source", F.lit("web"))).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shared = [line for line in capsys.readouterr().out.splitlines() if "ReusedExchange" in line and "text#" in line]
    assert len(shared) == 2
