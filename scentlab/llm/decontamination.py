"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every word sequence of the items. A document's words stream through it once while it
keeps the longest sequence that ends at the current word and occurs in an item, so the work per word does
not depend on the number of items. A match counts when it is ``window`` words long, or covers the share
``coverage`` of an item that is shorter.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case. A null or
empty document has no words and is clean; an item without words, or a null text, matches nothing; repeated
items match together. An item without an id matches like others, but no list names it. Items are split into parts of about ``PART_WORDS`` words; each part has its own
automaton and its own pass over the documents, which bounds what is broadcast.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.texts import WORD_TABLE, add_columns, read_table, words
from scentlab.session import materialize

WINDOW = 10
COVERAGE = 1.0
PART_WORDS = 500_000


class ItemAutomaton:
    """Suffix automaton over the words of many items, marked where a match is long enough to count."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW, coverage: float = COVERAGE):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(item, ws) for item, ws in items if ws]
        for _, ws in items:
            last = 0
            for word in ws:
                last = self._extend(last, word)
        marks: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, ws in items:
            needed = min(window, math.ceil(coverage * len(ws)))
            for state in self._states_of_runs(ws, needed):
                marks[state][needed].update([] if item is None else [item])
        # What counts at a state also counts wherever the state is a suffix; shorter states come first.
        self.marks: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple(sorted((needed, frozenset(found)) for needed, found in marks[state].items())) if state in marks else ()
            self.marks[state] = self.marks[self.link[state]] + own

    def _new(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state for exactly the sequence read by way of ``state``, taken out of the longer ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _states_of_runs(self, ws: list[bytes], needed: int) -> Iterator[int]:
        """The state of every run of ``needed`` consecutive words of an item."""
        state = 0
        for position, word in enumerate(ws):
            state = self.next[state][word]
            while self.length[self.link[state]] >= needed:
                state = self.link[state]
            if position + 1 >= needed:
                yield state

    def matches(self, ws: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges (end exclusive) that matches cover, and the items found."""
        edges, link, length, marks = self.next, self.link, self.length, self.marks
        root = edges[0]
        spans: list[list[int]] = []
        found: set[str] = set()
        state = matched = 0
        for position, word in enumerate(ws, 1):
            if state:
                target = edges[state].get(word)
                while target is None and state:
                    state = link[state]
                    matched = length[state]
                    target = edges[state].get(word)
            else:
                target = root.get(word)
            if target is None:
                matched = 0
                continue
            state = target
            matched += 1
            for needed, items in marks[state]:
                if needed <= matched:
                    found |= items
                    start = position - needed
                    while spans and spans[-1][0] >= start:
                        spans.pop()
                    if spans and spans[-1][1] >= start:
                        spans[-1][1] = position
                    else:
                        spans.append([start, position])
        return [(a, b) for a, b in spans], found


def item_parts(items: DataFrame, id_column: str, text_column: str, part_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in parts of about ``part_words`` words, one at a time."""
    rows = items.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / 5 / part_words))
    for part in range(parts):
        yield [(r["id"], words(r["text"])) for r in rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()]


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what separated them from their neighbours stays."""
    data = text.encode("utf-8", "surrogatepass")
    bounds = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_TABLE))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : bounds[start][0]])
        at = bounds[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
MATCH_FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("hits", SPANS), T.StructField("items", T.ArrayType(T.StringType())),
])


def find_matches(docs: DataFrame, automaton: Broadcast, text_column: str = "text") -> DataFrame:
    """Add n_words, hits (merged word ranges found in items) and items (ids of items with a match)."""

    def search(texts: pa.Array) -> list[list]:
        split = [words(text) for text in texts.to_pylist()]
        found = [automaton.value.matches(ws) for ws in split]
        return [
            [len(ws) for ws in split],
            [[{"start": a, "end": b} for a, b in spans] for spans, _ in found],
            [sorted(items) for _, items in found],
        ]

    return add_columns(docs, text_column, search, MATCH_FIELDS)


def automata(
    items: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, coverage: float = COVERAGE,
    part_words: int = PART_WORDS,
) -> Iterator[Broadcast]:
    """One broadcast automaton for each part of the items."""
    for part in item_parts(items, item_id, item_text, part_words):
        yield items.sparkSession.sparkContext.broadcast(ItemAutomaton(part, window, coverage))


def contamination(docs: DataFrame, items: DataFrame, text_column: str = "text", **limits) -> DataFrame:
    """Add n_words, n_hit (words inside matches), items (sorted ids) to the documents."""
    out = None
    for automaton in automata(items, **limits):
        if out is None:
            out = find_matches(docs, automaton, text_column)
            continue
        before = materialize(out.withColumnsRenamed({"hits": "_hits", "items": "_items"}), "matches")
        more = find_matches(before, automaton, text_column)
        out = more.withColumns({"hits": F.concat("_hits", "hits"), "items": F.array_distinct(F.concat("_items", "items"))}).drop("_hits", "_items")
    # Ranges of several parts may overlap: add up what each one, in order, adds to those before it.
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("sum")),
        lambda acc, hit: F.struct(
            F.greatest(acc["end"], hit["end"]).alias("end"),
            (acc["sum"] + F.greatest(hit["end"] - F.greatest(hit["start"], acc["end"]), F.lit(0))).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )
    return out.withColumns({"n_hit": covered, "items": F.array_sort("items")}).drop("hits")


def remove_matches(docs: DataFrame, items: DataFrame, text_column: str = "text", **limits) -> DataFrame:
    """The documents with all matches cut out of their texts; a document of which no word is left goes.

    Documents without a match keep their text as it is, also a null or empty one. Cutting can bring the
    ends of two passages together, so texts are searched again, by all parts of the items, until nothing is found.
    """
    fields = T.StructType([T.StructField(text_column, T.StringType()), T.StructField("_emptied", T.BooleanType()), T.StructField("_cut", T.BooleanType())])
    columns, again = docs.columns, True
    while again:
        docs, parts = docs.select(*columns, F.lit(False).alias("_changed")), 0
        for automaton in automata(items, **limits):

            def clean(texts: pa.Array, automaton: Broadcast = automaton) -> list[list]:
                cleaned, emptied, was_cut = [], [], []
                for text in texts.to_pylist():
                    cut = False
                    while spans := automaton.value.matches(words(text))[0]:
                        text, cut = without(text, spans), True
                    cleaned.append(text)
                    emptied.append(cut and not words(text))
                    was_cut.append(cut)
                return [cleaned, emptied, was_cut]

            found = add_columns(materialize(docs, "cleaned") if parts else docs, text_column, clean, fields)
            docs = found.filter(~F.col("_emptied")).select(*columns, (F.col("_changed") | F.col("_cut")).alias("_changed"))
            parts += 1
        # A single part has already searched each text until it found nothing.
        again = parts > 1
        if again:
            docs = materialize(docs, "cleaned")
            again = not docs.filter("_changed").isEmpty()
    return docs.select(columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
