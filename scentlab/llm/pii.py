"""Personal data in text: patterns with checks, and a neural tagger for what the patterns miss.

The patterns find e-mail and IP addresses, card numbers and phone numbers. Their spans in a sample of texts
are the labels on which a character-level bidirectional LSTM with CRF transitions is trained, also in
spellings that the patterns don't allow, such as phone numbers without the plus sign. Texts are cut into
overlapping windows; the spans decoded in them are reconciled over the whole text, where those of patterns
always stay and of overlapping others the surest wins. A tagged span must pass its kind's check.

Every kind needs a digit or an at sign, so windows with neither cannot hold a span and are not decoded. A
null or empty text has no personal data. Spans count code points, end exclusive. Repeated rows get equal
results.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.tagger import Tagger, encode
from scentlab.llm.texts import add_columns, read_table

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.findall(r"[0-9]+", text)]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or "0") <= 255 for p in parts)


def is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = [int(c) for c in reversed(_digits(text))]
    return 13 <= len(digits) <= 19 and (sum(digits[0::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def is_email(text: str) -> bool:
    return re.search(r"[^\s@]@[^\s@]+\.[^\s@]", text) is not None


LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, at sign and domain, leftmost first. The search starts at the at signs: a long word has none."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def matches_of(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern)
    return lambda text: (m.span() for m in found.finditer(text))


# Kind, search, check of what it finds, check of a tagged span.
KINDS: tuple[tuple[str, Callable[[str], Iterator[tuple[int, int]]], Callable[[str], bool], Callable[[str], bool]], ...] = (
    ("email", emails, lambda _: True, is_email),
    # Where a run of digits doesn't begin an address, no later digit of it does.
    ("ip", matches_of(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), is_ip, is_ip),
    ("card", matches_of(r"[0-9]([\x20-]?[0-9])+"), is_card, is_card),
    ("phone", matches_of(r"\+[0-9][\x20().0-9-]+[0-9]"), is_phone, is_phone),
)
SIGNS = re.compile(r"[0-9@]+")

WINDOW, STRIDE = 96, 48
# Texts and windows that the tagger is trained on: those whose ids hash lowest.
TRAINING_TEXTS, TRAINING_WINDOWS = 20_000, 4_000
# Mean advantage of a span's tags over "no personal data" that makes the tagger sure.
SURE = 1.0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the patterns, by kind and start."""
    if not SIGNS.search(text):
        return []
    kinds = range(len(KINDS)) if "@" in text else range(1, len(KINDS))
    return [(k, start, end) for k in kinds for start, end in KINDS[k][1](text) if KINDS[k][2](text[start:end])]


def window_starts(text: str) -> list[int]:
    """Starts of the windows with a digit or an at sign."""
    last = max(0, -(-(len(text) - WINDOW) // STRIDE))
    found: set[int] = set()
    for m in SIGNS.finditer(text):
        found.update(range(max(0, (m.start() - WINDOW) // STRIDE + 1), min(last, (m.end() - 1) // STRIDE) + 1))
    return [n * STRIDE for n in sorted(found)]


def tags_of(spans: list[Span], start: int) -> list[int]:
    """Tags of a window: 0, or for each kind one tag for the first character and one for the others."""
    tags = [0] * WINDOW
    for kind, a, b in spans:
        if a >= start and b <= start + WINDOW:
            tags[a - start : b - start] = [2 * kind + 1] + [2 * kind + 2] * (b - a - 1)
    return tags


def respell(text: str, tags: list[int], seed: int) -> tuple[str, list[int]]:
    """Every other phone number loses its plus sign: people write both."""
    phone = 2 * 3 + 1
    if seed % 2 and phone in tags:
        at = tags.index(phone)
        return text[:at] + text[at + 1 :] + " ", tags[:at] + [phone] + tags[at + 2 :] + [0]
    return text, tags


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Tagger | None:
    """Train the tagger on the patterns' spans in a bounded sample of windows; None if there are no spans."""
    ids = docs.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(TRAINING_TEXTS)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame[text_column]:
                spans = pattern_spans(text)
                rows += [(text[s : s + WINDOW], tags_of(spans, s)) for s in window_starts(text)]
            yield pd.DataFrame(rows, columns=["window", "tags"])

    texts = docs.join(ids, id_column, "left_semi").select(text_column).filter(F.col(text_column).rlike("[0-9@]"))
    windows = texts.mapInPandas(cut, "window string, tags array<int>")
    sample = windows.orderBy(F.xxhash64("window"), "window").limit(TRAINING_WINDOWS).collect()
    if not any(any(r["tags"]) for r in sample):
        return None
    respelled = [respell(r["window"].ljust(WINDOW, "\0"), list(r["tags"]), n) for n, r in enumerate(sample)]
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(encode([w for w, _ in respelled], WINDOW), np.array([t for _, t in respelled]))
    return tagger


def decoded_spans(text: str, start: int, tags: np.ndarray, margins: np.ndarray) -> Iterator[tuple[float, Span]]:
    """Spans of one window that pass their checks; those cut off by its edge are left to its neighbour."""
    at = 0
    while at < WINDOW:
        tag = int(tags[at])
        end = at + 1
        if tag:
            kind = (tag - 1) // 2
            while end < WINDOW and tags[end] == 2 * kind + 2:
                end += 1
            cut = (at == 0 and start > 0) or (end == WINDOW and start + WINDOW < len(text))
            sure = float(margins[at:end].mean())
            if not cut and sure >= SURE and start + end <= len(text) and KINDS[kind][3](text[start + at : start + end]):
                yield sure, (kind, start + at, start + end)
        at = end


def reconcile(fixed: list[Span], tagged: list[tuple[float, Span]]) -> list[Span]:
    """All fixed spans, and of the tagged ones the surest that overlap neither those nor each other."""
    kept = list(fixed)
    # What is covered so far, as sorted stretches that don't overlap: a new span can only touch its neighbours there.
    covered: list[tuple[int, int]] = []
    for start, end in sorted((a, b) for _, a, b in fixed):
        if covered and start < covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]))
        else:
            covered.append((start, end))
    for _, span in sorted(set(tagged), key=lambda x: (-x[0], x[1])):
        at = bisect.bisect(covered, span[1:])
        if (at == 0 or covered[at - 1][1] <= span[1]) and (at == len(covered) or covered[at][0] >= span[2]):
            covered.insert(at, span[1:])
            kept.append(span)
    return sorted(kept)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text_column: str = "text") -> DataFrame:
    """Add pattern_spans and pii_spans (those and the tagger's), both by kind in the order of KINDS and start."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def search(texts: pa.Array) -> list[list]:
        texts = [t or "" for t in texts.to_pylist()]
        fixed = [pattern_spans(t) for t in texts]
        places = [(n, s) for n, t in enumerate(texts) for s in window_starts(t)] if shared.value else []
        tagged: dict[int, list] = {}
        for i in range(0, len(places), 1024):
            part = places[i : i + 1024]
            tags, margins = shared.value.decode(encode([texts[n][s : s + WINDOW] for n, s in part], WINDOW))
            for row in np.flatnonzero(tags.any(axis=1)).tolist():
                n, s = part[row]
                tagged.setdefault(n, []).extend(decoded_spans(texts[n], s, tags[row], margins[row]))
        everything = [reconcile(spans, tagged[n]) if n in tagged else spans for n, spans in enumerate(fixed)]
        named = lambda spans: [{"kind": KINDS[k][0], "start": a, "end": b} for k, a, b in spans]
        return [[named(s) for s in fixed], [named(s) for s in everything]]

    return add_columns(docs, text_column, search, T.StructType([T.StructField("pattern_spans", SPANS), T.StructField("pii_spans", SPANS)]))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: numbers by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs))
    number = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[number(kind) for kind, *_ in KINDS], F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256"),
        listed("pii_spans").alias("spans"),
    )
