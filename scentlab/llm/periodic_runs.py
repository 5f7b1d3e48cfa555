"""Periodic runs: stretches of words that repeat with one period, such as a phrase said over and over.

A run is a stretch with smallest period q (words q apart are identical) of at least ``MIN_WORDS`` words and
``MIN_REPEATS`` periods, which no neighbouring word extends. Words are runs of bytes that are no white space.

Comparing the text with itself q words earlier is a diagonal, and a run is a long match on it. The words of a
text are read in order: each that occurred q words earlier adds one to the length matched on diagonal q, and a
diagonal that ends with enough matches yields its run at once. Only diagonals that can hold a run are followed.
A run of period q repeats whole blocks of words, so an earlier occurrence counts only with the 5, 10, 20, ...
words that end there, and only the nearest one, no farther back than the block is long. In a run that nearest
occurrence is exactly one period back, so no run is lost, and a text of n words has at most n such occurrences for
each block length, whatever it repeats.

Texts are independent of each other, so nothing is shuffled. A task holds about a megabyte of text at a time, or one
longer text. A null or empty text has no words and no runs. Repeated rows each get the same result, and an
empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.texts import add_columns

MIN_WORDS = 6
MIN_REPEATS = 4
# A run of period q has at least q + BLOCK words, and the same holds for every doubled block and its periods.
BLOCK = 5

RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])
FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType()),
])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def earlier_occurrences(words: np.ndarray, texts: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every block length, the positions whose block occurred a little earlier in the text, and how many words earlier.

    ``words`` holds word numbers, ``texts`` the number of the text of each word, ``places`` its place in that text.
    """
    one = _mixed(words.astype(np.uint64) + np.uint64(1))
    # The text's number is part of the hash, so blocks of different texts never match.
    hashes = _mixed(texts.astype(np.uint64) + np.uint64(1 << 40))
    for back in range(min(BLOCK, len(one))):
        hashes[back:] = _mixed(hashes[back:] + one[: len(one) - back])
    block, nearest_lag = BLOCK, 1
    at = np.flatnonzero(places >= BLOCK - 1)
    while len(at):
        order = np.argsort(hashes[at], kind="stable")
        ordered = at[order]
        again = hashes[ordered[1:]] == hashes[ordered[:-1]]
        lag = ordered[1:] - ordered[:-1]
        found = again & (lag >= nearest_lag) & (lag <= block)
        yield block, ordered[1:][found], lag[found]
        # A block twice as long can only occur again where this one does.
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = True
        repeated[order[:-1][again]] = True
        at = at[repeated]
        at = at[places[at] >= 2 * block - 1]
        doubled = hashes.copy()
        doubled[at] = _mixed(hashes[at] + _mixed(hashes[at - block]))
        hashes = doubled
        block, nearest_lag = 2 * block, block + 1


def find_runs(words: np.ndarray, texts: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, ordered by start and then by period."""
    runs = []

    def finish(lag: int, first: int, last: int) -> None:
        length = last - first + 1 + lag
        if length >= max(MIN_WORDS, MIN_REPEATS * lag):
            runs.append((first - lag, length, lag))

    for block, positions, lags in earlier_occurrences(words, texts, places):
        order = np.argsort(positions, kind="stable")
        diagonals: dict[int, list[int]] = {}  # by lag: the first and last word of the match that is going on
        for position, lag in zip(positions[order].tolist(), lags[order].tolist()):
            match = diagonals.get(lag)
            if match and match[1] == position - 1:
                match[1] = position
            else:
                if match:
                    finish(lag, *match)
                diagonals[lag] = [position - block + 1, position]
        for lag, match in diagonals.items():
            finish(lag, *match)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of_texts(texts: pa.Array) -> list:
    split = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
    counts = np.array([len(words) for words in split])
    begin = np.cumsum(counts) - counts
    numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    text_of = np.repeat(np.arange(len(split)), counts)
    found: list[list] = [[] for _ in split]
    for start, length, period in find_runs(numbers, text_of, np.arange(len(numbers)) - begin[text_of]):
        text = int(text_of[start])
        found[text].append({"start": start - int(begin[text]), "length": length, "period": period})
    for words, runs in zip(split, found):
        for run in runs:
            for n in range(run["start"] + run["period"], run["start"] + run["length"]):
                words[n] = None
    collapsed = [b" ".join([w for w in words if w is not None] if runs else words) for words, runs in zip(split, found)]
    return [counts, found, pa.array(collapsed, pa.binary()).cast(pa.string())]


def periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``n_words``, their ``runs`` and ``collapsed``: the words left when each run keeps only its
    first period, joined by one space."""
    return add_columns(docs, text_column, _runs_of_texts, FIELDS)


def run_report(docs: DataFrame) -> DataFrame:
    """For every document the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("a"), r["start"].alias("b"), r["period"].alias("c"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.b").alias("start"),
        (-F.col("longest.a")).alias("length"),
        F.col("longest.c").alias("period"),
        F.expr("-1000 * longest.a div longest.c").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
