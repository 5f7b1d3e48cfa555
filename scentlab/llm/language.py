"""Language identification of mixed-language text, word by word.

The code-point range of a word's letters tells its script, and only languages that use that script are
candidates. Every word gets one score per language: the log-likelihood of its letter triples, learned
from labelled texts. Viterbi decoding with a penalty for switching labels the words, and runs of equally
labelled words are the spans. A text's language is the one that labels most of its letters (by bytes), and its
score is that share.

A text that is null or has no letter is ``und`` with score 0 and no spans. Ties go to the language that comes
first by name. Without any labelled text every result is ``und``; ``has_letters`` tells such texts from those
without a letter. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.texts import SLICE_BYTES, add_columns, hash_fold, read_table, slices, smallest_by_hash, text_buffer, word_bounds

UNDETERMINED = "und"
# Labelled texts of each language that the model is fitted on: those whose ids hash lowest.
TEXTS_PER_LANGUAGE = 500
SWITCH_PENALTY = 12.0
TRIPLES = 1 << 16
# A language uses a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.005
# Texts decoded together: the decoder steps through the words of all of them at once.
DECODED_BYTES = 24 << 20

# First code point of each range and the script written in it; 0 stands for Latin and for anything not listed.
SCRIPT_RANGES = (
    (0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0780, 0), (0x0900, 6),
    (0x0E00, 7), (0x0E80, 0), (0x10A0, 8), (0x1100, 9), (0x1200, 0), (0x3040, 10), (0x3100, 0), (0x3400, 11),
    (0xA000, 0), (0xAC00, 9), (0xD7B0, 0), (0x20000, 11), (0x30000, 0),
)
SCRIPTS = 12
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([script for _, script in SCRIPT_RANGES], dtype=np.uint8)

_IS_LETTER = np.array([c >= 0x80 or chr(c).isalpha() for c in range(256)])
_LOWER = np.array([c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """The words of a slice of texts: byte ranges, their number per text, letter triples, and scripts."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    triples: np.ndarray
    scripts: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    starts, ends, counts = word_bounds(data, offsets, _IS_LETTER)
    low = _LOWER[data]
    # Capitals of the Latin-1 letters: C3 80-9E become C3 A0-BE.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    low[accented[low[accented] < 0x9F]] += 32
    letter = _IS_LETTER[data]
    spaced = np.zeros(len(low) + 2, np.uint32)
    spaced[1:-1] = np.where(letter, low, 0)
    hashed = (spaced[:-2] * np.uint32(0x9E3779B1) + spaced[1:-1] * np.uint32(0x85EBCA77) + spaced[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    scripts = np.zeros(len(low), np.uint8)
    leads = np.flatnonzero(data >= 0xCD)
    if len(leads):
        padded = np.append(data, np.zeros(3, np.uint8))
        a, b, c, d = (padded[leads + i].astype(np.int64) & m for i, m in enumerate((0xFF, 0x3F, 0x3F, 0x3F)))
        points = np.where(a < 0xE0, (a & 0x1F) << 6 | b, np.where(a < 0xF0, (a & 0x0F) << 12 | b << 6 | c, (a & 0x07) << 18 | b << 12 | c << 6 | d))
        scripts[leads] = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, points, side="right") - 1]
    word_scripts = np.maximum.reduceat(scripts, starts) if len(starts) else np.zeros(0, np.uint8)
    return Words(starts, ends, counts, hashed, word_scripts)


@dataclass
class LanguageModel:
    languages: list[str]
    triple_scores: np.ndarray  # triples x languages
    uses_script: np.ndarray  # scripts x languages

    def word_scores(self, data: np.ndarray, found: Words) -> np.ndarray:
        """Words x languages, relative to the best candidate of each word."""
        if not len(found.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        letters = _IS_LETTER[data]
        per_byte = self.triple_scores[found.triples]
        per_byte[~letters] = 0
        scores = np.add.reduceat(per_byte, found.starts, axis=0)
        scores[~self.uses_script[found.scripts]] -= 1000.0
        scores -= scores.max(axis=1, keepdims=True)
        return np.maximum(scores, -1000.0)


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit letter-triple scores and script use on all the given labelled texts."""
    schema = "lang string, kind string, item int, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text_column):
            langs = np.array(piece.column(lang_column).to_pylist(), dtype=object)
            data, offsets = text_buffer(piece.column(text_column))
            found = read_words(data, offsets)
            of_row = np.repeat(np.arange(len(langs)), found.counts)
            for lang in sorted(set(langs)):
                rows = np.flatnonzero(langs == lang)
                inside = _IS_LETTER[data] & np.isin(np.repeat(np.arange(len(langs)), np.diff(offsets)), rows)
                triples = np.bincount(found.triples[inside], minlength=TRIPLES)
                scripts = np.bincount(found.scripts[np.isin(of_row, rows)], minlength=SCRIPTS)
                for kind, counted in (("triple", triples), ("script", scripts)):
                    items = np.flatnonzero(counted)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(items), pa.string()), "kind": pa.array([kind] * len(items), pa.string()),
                        "item": pa.array(items, pa.int32()), "n": pa.array(counted[items], pa.int64()),
                    })

    rows = labelled.select(text_column, lang_column).filter(F.col(lang_column).isNotNull())
    counts = rows.mapInArrow(count, schema).groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    triples, scripts = np.zeros((TRIPLES, len(languages))), np.zeros((SCRIPTS, len(languages)))
    for kind, table in (("triple", triples), ("script", scripts)):
        part = counts[counts["kind"] == kind]
        table[part["item"], part["lang"].map(languages.index).astype(int)] = part["n"]
    seen = int((triples.sum(axis=1) > 0).sum())
    scores = np.log((triples + 0.1) / (triples.sum(axis=0) + 0.1 * max(seen, 1)))
    uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    uses[~uses.any(axis=1)] = True  # a script that no language uses rules none out
    return LanguageModel(languages, scores.astype(np.float32), uses)


def decode(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of every word: the best-scoring labelling of each text, less ``penalty`` for each switch.

    The texts are decoded side by side, one word of each per step, longest texts first.
    """
    n_words, n_langs = scores.shape
    labels = np.zeros(n_words, np.uint16)
    if not n_words:
        return labels
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than t
    best_before = np.zeros(n_words, np.uint16)
    stays = np.zeros((n_words, n_langs), bool)
    value = np.zeros((n_langs, len(counts)), np.float32)
    for t, a in enumerate(active.tolist()):
        at, now = first[:a] + t, value[:, :a]
        if t:
            best = now.max(axis=0)
            best_before[at] = now.argmax(axis=0)
            floor = best - penalty
            stays[at] = (now >= floor).T
            np.maximum(now, floor, out=now)
            now -= best
        now += scores[at].T
    state = value.argmax(axis=0).astype(np.uint16)
    for t in range(len(active) - 1, -1, -1):
        a = active[t]
        at, now = first[:a] + t, state[:a]
        labels[at] = now
        if t:
            state[:a] = np.where(stays[at, now], now, best_before[at])
    return labels


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())])
FIELDS = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_spans", T.ArrayType(SPAN)),
    T.StructField("has_letters", T.BooleanType()),
])


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add lang_pred, score, lang_spans (code points, end exclusive, language) and has_letters to the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        n_langs = max(len(model.languages), 1)
        scores, counts, sizes, starts, ends = [], [], [], [], []
        for piece in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", SLICE_BYTES):
            data, offsets = text_buffer(piece.column("text"))
            found = read_words(data, offsets)
            # A text without ASCII letters may hold only signs such as dashes or emoji: those are no words.
            ascii_letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data] & (data < 0x80))])
            unsure = np.flatnonzero((found.counts > 0) & (np.diff(ascii_letters[offsets]) == 0))
            wordless = [r for r in unsure.tolist() if not any(c.isalpha() for c in piece.column("text")[r].as_py())]
            keep = np.ones(len(found.starts), bool)
            if wordless:
                keep = ~np.isin(np.repeat(np.arange(len(found.counts)), found.counts), wordless)
                found.counts[wordless] = 0
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
            row_points = np.repeat(points[offsets[:-1]], found.counts)
            scores.append(model.word_scores(data, found)[keep] if model.languages else np.zeros((int(keep.sum()), 1), np.float32))
            counts.append(found.counts)
            sizes.append((found.ends - found.starts)[keep])
            starts.append(points[found.starts[keep]] - row_points)
            ends.append(points[found.ends[keep]] - row_points)
        scores, counts, sizes, starts, ends = (np.concatenate(x) for x in (scores, counts, sizes, starts, ends))
        labels = decode(scores, counts, penalty)
        rows = np.repeat(np.arange(len(counts)), counts)
        weight = np.bincount(rows * n_langs + labels, weights=sizes, minlength=len(counts) * n_langs).reshape(-1, n_langs)
        total, best = weight.sum(axis=1), weight.argmax(axis=1)
        known = (total > 0) & bool(model.languages)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        share = np.where(known, weight[np.arange(len(counts)), best] / np.maximum(total, 1), 0.0)
        turn = np.ones(len(labels), bool)
        turn[1:] = (labels[1:] != labels[:-1]) | (rows[1:] != rows[:-1])
        begin = np.flatnonzero(turn) if model.languages else np.zeros(0, np.int64)
        finish = np.append(begin[1:], len(labels))[: len(begin)] - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[begin]), pa.array(ends[finish]), pa.array(names[labels[begin]], pa.string())], names=["start", "end", "lang"]
        )
        per_row = np.concatenate([[0], np.cumsum(np.bincount(rows[begin], minlength=len(counts)))]).astype(np.int32)
        predicted = pa.array(names[np.where(known, best, -1)], pa.string())
        return [predicted, pa.array(share), pa.ListArray.from_arrays(pa.array(per_row), spans), pa.array(total > 0)]

    return add_columns(docs, text_column, label, FIELDS, DECODED_BYTES)


def fit_on_sample(docs: DataFrame, id_column: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` labelled documents of each language."""
    chosen = smallest_by_hash(docs.filter("lang is not null").select(id_column, "lang"), "lang", id_column, per_language)
    return fit(docs.join(chosen.select(id_column), id_column, "left_semi"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = hash_fold("doc_id", 4) == 2
    model = fit_on_sample(docs.filter(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")
