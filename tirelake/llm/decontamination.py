"""Find and remove benchmark items that leaked into training documents.

The items go into one generalised suffix automaton over words. A document's words
stream through it, and the automaton tracks the longest run of item words that ends
at each word. A run as long as the window marks its last words as hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tirelake.llm.text import map_batches, pieces, plain, raw_texts, unused_name
from tirelake.session import materialize

WINDOW_WORDS = 13
# A document is contaminated when items cover this many percent of its words.
MAX_COVERAGE_PERCENT = 5
# Words in one automaton, a few hundred bytes each; more items make more automata.
BLOCK_WORDS = 100_000
# Automata that a worker holds at a time; more of them take more passes over the documents.
PASS_BLOCKS = 4
_FOUND = pa.struct([("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def normalised_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return plain(text).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        self.window, self.codes = window, {}
        self.step, self.link, self.length = [{}], [-1], [0]
        paths = []
        for item, words in items:
            state, path = 0, []
            for word in words:
                state = self._extend(state, self.codes.setdefault(word, len(self.codes)))
                path.append(state)
            paths.append((item, path))
        self.items: dict[int, set[str]] = {}   # states of full windows
        self.short: dict[int, list[tuple[int, str]]] = {}  # states of whole short items
        for item, path in paths:
            if 0 < len(path) < window:
                self.short.setdefault(path[-1], []).append((len(path), item))
                continue
            for state in path:
                while self.length[state] >= window and item not in self.items.setdefault(state, set()):
                    self.items[state].add(item)
                    state = self.link[state]
        shortest = min([window, *(n for found in self.short.values() for n, _ in found)])
        self.run = re.compile(rb"\x01{%d,}" % shortest)

    def _clone(self, state: int, word: int, target: int) -> int:
        """Split ``target`` so that a state ends exactly one word after ``state``."""
        copy = len(self.step)
        self.step.append(dict(self.step[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        target = self.step[state].get(word)
        if target is not None:
            return target if self.length[target] == self.length[state] + 1 else self._clone(state, word, target)
        new = len(self.step)
        self.step.append({})
        self.link.append(0)
        self.length.append(self.length[state] + 1)
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            self.link[new] = (target if self.length[target] == self.length[state] + 1
                              else self._clone(state, word, target))
        return new

    def spans(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Word ranges hit by windows, merged and in order, and the items they come from."""
        spans: list[list[int]] = []
        found: set[str] = set()
        # A window can only lie in a run of words that all occur in items.
        for run in self.run.finditer(bytes(map(self.codes.__contains__, words))):
            state = length = 0
            for at in range(run.start(), run.end()):
                word = self.codes[words[at]]
                while state and word not in self.step[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.step[state]:
                    state, length = self.step[state][word], length + 1
                hit = self._ending(state, length, found)
                if hit:
                    start = at + 1 - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, at + 1])
        return spans, found

    def _ending(self, state: int, length: int, found: set[str]) -> int:
        """Words of the longest window that ends here; its items go to ``found``."""
        hit = 0
        if length >= self.window:
            hit, holder = self.window, state
            while self.length[self.link[holder]] >= self.window:
                holder = self.link[holder]
            found |= self.items[holder]
        while self.short and state > 0:
            for size, item in self.short.get(state, ()):
                if size <= length:
                    hit = max(hit, size)
                    found.add(item)
            state = self.link[state]
        return hit


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over the items, each of a bounded number of words (or one longer item)."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = normalised_words((text or "").encode())
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        if words:
            block.append(("" if item is None else item, words))
            size += len(words)
    if block:
        yield ItemAutomaton(block, window)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _scan(piece: pa.RecordBatch, automata: list, earlier: str) -> Iterator[tuple[bytes, int, list[list[int]], set[str]]]:
    """Text, word count, spans and items of each document, with what an ``earlier`` pass found."""
    known = piece.column(earlier).to_pylist() if earlier in piece.schema.names else [None] * piece.num_rows
    for text, before in zip(raw_texts(piece.column("text")), known):
        words = normalised_words(text)
        spans, found = (before["spans"], set(before["items"])) if before else ([], set())
        for automaton in automata:
            more, items = automaton.value.spans(words)
            spans = _merged(spans + more) if spans else more
            found |= items
        yield text, len(words), spans, found


def _all_but_last_pass(docs: DataFrame, items: DataFrame, window: int, block_words: int,
                       earlier: str) -> tuple[DataFrame, list]:
    """The automata for a last pass over the returned documents.

    If there are more than one pass can hold, the documents come with a column ``earlier`` of
    what the others found.
    """
    automata: list = []
    for block in item_blocks(items, window, block_words):
        if len(automata) == PASS_BLOCKS:
            docs = materialize(_with_found(docs, automata, earlier), "contamination")
            for automaton in automata:
                automaton.unpersist()
            automata = []
        automata.append(docs.sparkSession.sparkContext.broadcast(block))
    return docs, automata


def _with_found(docs: DataFrame, automata: list, earlier: str) -> DataFrame:
    """The documents with the spans and items that one pass and those before it found."""
    names = [c for c in docs.columns if c != earlier]
    schema = StructType([docs.schema[c] for c in names]).add(
        earlier, DataType.fromDDL("struct<spans: array<array<long>>, items: array<string>>"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [{"spans": spans, "items": sorted(items)} for _, _, spans, items in _scan(piece, automata, earlier)]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in names), pa.array(found, _FOUND)], names=[*names, earlier])

    return map_batches(docs, scan, schema)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, spans, items``.

    ``spans`` are word ranges [start, end) that windows of items cover; ``items`` the
    sorted ids of those items. An item of fewer words than the window counts as one
    window. Null and empty texts have no words, items without words never match, an
    item without an id is reported as an empty string, repeated rows are reported
    each, and other columns are ignored.
    """
    docs, automata = _all_but_last_pass(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), items, window, block_words, "earlier")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                        ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sizes, hits, ranges, sources = [], [], [], []
            for _, size, spans, found in _scan(piece, automata, "earlier"):
                sizes.append(size)
                hits.append(sum(end - start for start, end in spans))
                ranges.append(spans)
                sources.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(values, kind.type) for values, kind
                                           in zip((sizes, hits, ranges, sources), list(schema)[1:]))],
                schema=schema)

    return docs.mapInArrow(
        scan, "doc_id long, n_words long, n_hit long, spans array<array<long>>, items array<string>")


def is_contaminated(n_hit: int | Column, n_words: int | Column,
                    max_coverage_percent: int = MAX_COVERAGE_PERCENT) -> bool | Column:
    """Whether items cover at least that share of a document's words; for numbers or columns."""
    return (n_hit > 0) & (100 * n_hit >= max_coverage_percent * n_words)


def cut_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the given ranges and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  max_coverage_percent: int = MAX_COVERAGE_PERCENT, cut: bool = False,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents without those that items cover by ``max_coverage_percent`` or more.

    With ``cut`` such documents stay and lose the covered passages instead. All
    other documents pass unchanged, with every column; null and empty texts pass.
    """
    schema, earlier = docs.schema, unused_name(docs)
    docs, automata = _all_but_last_pass(docs, items, window, block_words, earlier)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            keep, texts = [], []
            for text, size, spans, _ in _scan(piece, automata, earlier):
                bad = is_contaminated(sum(e - s for s, e in spans), size, max_coverage_percent)
                keep.append(cut or not bad)
                texts.append(cut_spans(text, spans) if bad and cut else None)
            if cut and any(t is not None for t in texts):
                at = piece.schema.get_field_index("text")
                old = piece.column(at)
                new = pa.array([o if t is None else t.decode() for o, t in zip(old.to_pylist(), texts)],
                               old.type)
                piece = piece.set_column(at, piece.schema.field(at), new)
            yield piece.select(schema.names).filter(pa.array(keep, pa.bool_()))

    return map_batches(docs, clean, schema)
