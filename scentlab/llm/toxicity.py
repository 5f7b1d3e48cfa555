"""Toxicity by compression distance between two zstandard dictionaries.

A text is cut into windows of one word each, with the spaces around it. One dictionary holds windows that
recur in ordinary texts, the other windows that recur in toxic texts and that the first one does not
explain. A window counts when the toxic dictionary compresses it at least ``GAIN`` bytes better. How many
windows count, and by how much, is calibrated on labelled texts that the dictionaries have not seen.

Words are lower-cased runs of ASCII letters and digits and of non-ASCII characters. A null text, and one
without words, scores like any text in which nothing counts. Without labelled texts of both kinds every
score is 0. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.texts import WORD_TABLE, add_columns, hash_fold, read_table, text_buffer, word_bounds, words

# Labelled texts of each kind that the model is fitted on: those whose ids hash lowest.
TEXTS_PER_LABEL = 6000
ORDINARY_BYTES = 400_000
TOXIC_BYTES = 16_000
# A window enters the toxic dictionary if it is in this share of the toxic texts, and in three at least.
TOXIC_SHARE = 0.005
GAIN = 3
LEVEL = 12
THRESHOLD = 0.7

# zstandard leaves very short blocks as they are and starts no match in the last bytes of a block.
# Zeros around each window, which occur in neither dictionary, keep it clear of both rules.
BEFORE, AFTER = b"\0" * 8, b"\0" * 32
# The shortest match zstandard uses at LEVEL; a window sharing no string of that length with the toxic dictionary gains nothing.
SHORTEST_MATCH = 4

_IS_WORD = np.frombuffer(WORD_TABLE, np.uint8) != ord(" ")


def dictionary(windows: list[bytes], max_bytes: int) -> bytes:
    """The first windows that fit, the first of them last, where references to them are cheapest."""
    total = np.cumsum([len(w) for w in windows])
    return b"".join(reversed(windows[: int(np.searchsorted(total, max_bytes, side="right"))]))


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)


def _hash4(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of the four bytes that start at each position."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    packed = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))
    fitted: bool = False

    def __post_init__(self):
        self._gains: dict[bytes, int] | None = None

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "fitted": self.fitted, "_gains": None}

    def gain(self, window: bytes) -> int:
        """Bytes by which the toxic dictionary compresses a window better than the ordinary one."""
        if self._gains is None:
            self._gains, self._pair = {}, (compressor(self.ordinary), compressor(self.toxic))
        known = self._gains.get(window)
        if known is None:
            ordinary, toxic = (len(c.compress(BEFORE + window + AFTER)) for c in self._pair)
            known = ordinary - toxic
            if len(self._gains) < 500_000:
                self._gains[window] = known
        return known

    def features(self, texts: pa.Array) -> np.ndarray:
        """Texts x (1, log of the windows that count, gain relative to the text's length)."""
        data, offsets = text_buffer(texts)
        data = np.frombuffer(WORD_TABLE, np.uint8)[data]
        starts, ends, counts = word_bounds(data, offsets, _IS_WORD)
        number, excess = np.zeros(len(counts)), np.zeros(len(counts))
        if len(starts) and self.toxic:
            shared = np.zeros(1 << 16, bool)
            shared[_hash4(np.frombuffer(self.toxic, np.uint8))] = True
            spaced = np.full(len(data) + 2, ord(" "), np.uint8)
            spaced[1:-1] = data
            some = np.concatenate([[0], np.cumsum(shared[_hash4(spaced)])])
            # The window of a word is the word with a space on each side: bytes starts .. ends + 2 of ``spaced``.
            # Words at the edge of a text are always measured: in ``spaced`` the next text may follow them directly.
            edge = np.isin(starts, offsets) | np.isin(ends, offsets)
            possible = np.flatnonzero(edge | (some[np.maximum(ends + 2 - SHORTEST_MATCH + 1, starts)] > some[starts]))
            rows = np.repeat(np.arange(len(counts)), counts)[possible]
            raw = data.tobytes()
            for row, a, b in zip(rows.tolist(), starts[possible].tolist(), ends[possible].tolist()):
                gained = self.gain(b" " + raw[a:b] + b" ")
                if gained >= GAIN:
                    number[row] += 1
                    excess[row] += gained - GAIN + 1
        return np.stack([np.ones(len(counts)), np.log1p(number), excess / np.sqrt(np.maximum(counts, 1))], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-features @ self.weights)) if self.fitted else np.zeros(len(features))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the first column, the constant, is not shrunk."""
    w, shrink = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    shrink[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + shrink
        step = np.linalg.solve(hessian, x.T @ (y - p) - shrink @ w)
        w += np.clip(step, -5, 5)
    return w


def recurring_windows(labelled: DataFrame, text_column: str, label_column: str) -> pd.DataFrame:
    """Windows of the dictionaries' size that recur, with the number of ordinary and toxic texts that have them."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, part in frame.groupby(label_column):
                found = Counter(w for text in part[text_column] for w in set(words(text)))
                yield pd.DataFrame({"window": [b" " + w + b" " for w in found], "label": int(label), "n": list(found.values())})

    counted = labelled.select(text_column, label_column).mapInPandas(count, "window binary, label int, n long")
    total = counted.groupBy("label", "window").agg(F.sum("n").alias("n")).filter("n > 1")
    parts = [
        total.filter(F.col("label") == label).orderBy(F.desc("n"), "window").limit(max_bytes // 4)
        for label, max_bytes in ((0, ORDINARY_BYTES), (1, TOXIC_BYTES * 8))
    ]
    return parts[0].unionByName(parts[1]).toPandas()


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on at most TEXTS_PER_LABEL texts of each label: three quarters for the dictionaries, the rest to calibrate."""
    calibrates = hash_fold(id_column, 4) == 0
    sample = labelled.select(id_column, text_column, label_column).filter(F.col(label_column).isin(0, 1))
    recurring = recurring_windows(sample.filter(~calibrates), text_column, label_column)
    n_toxic = sample.filter(~calibrates & (F.col(label_column) == 1)).count()
    by_label = {label: part.sort_values(["n", "window"], ascending=[False, True]) for label, part in recurring.groupby("label")}
    if set(by_label) != {0, 1}:
        return ToxicityModel(b"", b"")
    toxic = by_label[1]
    toxic = [bytes(w) for w in toxic[toxic["n"] >= max(3, TOXIC_SHARE * n_toxic)]["window"]]
    ordinary = dictionary([bytes(w) for w in by_label[0]["window"]], ORDINARY_BYTES)
    draft = ToxicityModel(ordinary, dictionary(toxic, TOXIC_BYTES * 8))
    model = ToxicityModel(ordinary, dictionary([w for w in toxic if draft.gain(w) >= GAIN], TOXIC_BYTES))

    shared = labelled.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    measured = add_columns(sample.filter(calibrates), text_column, lambda texts: [shared.value.features(texts).tolist()], fields)
    rows = measured.select("features", label_column).toPandas()
    if rows[label_column].nunique() == 2:
        model.weights = logistic(np.array(rows["features"].tolist()), rows[label_column].to_numpy(float))
        model.fitted = True
    return model


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1, higher: toxic likelier) and predicted (1 from THRESHOLD on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("score", T.DoubleType())])
    scored = add_columns(docs, text_column, lambda texts: [shared.value.scores(shared.value.features(texts))], fields)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_sample(labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows (doc_id, toxic) of each label, those whose ids hash lowest; each task keeps only its lowest."""
    parts = [labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    return parts[0].unionByName(parts[1])


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = hash_fold("doc_id", 3) == 1
    model = fit(docs.join(labelled_sample(labels.filter(~held_out), TEXTS_PER_LABEL), "doc_id"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
