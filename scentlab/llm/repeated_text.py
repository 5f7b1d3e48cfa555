"""Remove byte strings that repeat earlier text, found with suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts earlier, in a document with a smaller
id or further up in its own. Strings are judged on the input.

Of all ``GRAM``-byte strings in each string of ``length`` bytes, the one with the least hash is its anchor, so
equal strings have equal anchors and meet under them. Only the surroundings of anchors that occur twice can
hold repeats. Surroundings that are equal as a whole are settled by their hashes; of those that differ, what no
other one under the anchor shares is cut away, and a suffix array over the rest brings equal strings together.
An anchor with more different surroundings than one array takes is settled string by string, over all tasks.

Texts are handled as UTF-8; a null text is empty. Texts shorter than ``length`` keep everything. Rows without an id
have no place in the order: they keep everything, and nothing counts as a repeat of them. Repeated rows with one id
are removed together or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlab.llm.suffix_array import suffix_array
from scentlab.llm.texts import read_table, slices, text_buffer
from scentlab.session import materialize

LENGTH = 100
GRAM = 32
BEFORE = LENGTH - GRAM  # bytes of a string that can stand before its anchor
# Surroundings that one suffix array is built over.
ARRAY_ROWS = 2_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def anchors(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Of every anchor its text's number, place in the text, bytes before and after, hash and hash of those bytes.

    The surroundings of an anchor are all strings of which it is the anchor, so a string is in those of one only.
    """
    n = len(data)
    sizes = np.diff(offsets)
    if n < LENGTH or sizes.max() < LENGTH:
        return [np.zeros(0, np.int64)] * 6
    power, inverse = _powers(_BASE, n), _powers(_INVERSE, n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    hashes = lambda a, b: _mixed((total[b] - total[a]) * inverse[a])
    grams = _mixed((total[GRAM:] - total[:-GRAM]) * inverse[: n - GRAM + 1])
    # The leftmost least hash of every window: the place is the low half of the key.
    key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, done = BEFORE + 1, 1
    while done * 2 <= width:
        key = np.minimum(key[:-done], key[done:])
        done *= 2
    key = np.minimum(key[: n - LENGTH + 1], key[width - done : width - done + n - LENGTH + 1])
    inside = np.zeros(n + 1, np.int64)
    long = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    begins = np.flatnonzero(np.cumsum(inside)[: len(key)] > 0)
    anchor = (key[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    turns = np.flatnonzero(np.diff(anchor, prepend=-1))
    at, first, last = anchor[turns], begins[turns], begins[np.append(turns[1:], len(begins)) - 1]
    row = np.searchsorted(offsets, at, side="right") - 1
    before, after = at - first, last + LENGTH - at
    around = hashes(first, last + LENGTH) + _mixed((before * LENGTH * 2 + after).astype(np.uint64))
    return [row, at - offsets[row], before, after, grams[at].view(np.int64), around.view(np.int64)]


def anchor_table(docs: DataFrame) -> DataFrame:
    """(id, at, before, after, anchor, around) of documents (id, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            row, at, before, after, anchor, around = anchors(*text_buffer(piece.column("text")))
            lengths = [pa.array(x.astype(np.int32)) for x in (before, after)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(row)), pa.array(at), *lengths, pa.array(anchor), pa.array(around)],
                names=["id", "at", "before", "after", "anchor", "around"],
            )

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, at long, before int, after int, anchor long, around long")


def _shared_length(ordered: np.ndarray, same: np.ndarray) -> np.ndarray:
    """For rows in lexicographic order, the longest start each shares with a neighbour of the same anchor."""
    differs = ordered[1:] != ordered[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), ordered.shape[1]) * same
    return np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))


def _lexicographic(anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return np.lexsort((*padded.view(">u8").T[::-1], anchor))


def repeats(anchor: np.ndarray, document: np.ndarray, at: np.ndarray, before: list[bytes], after: list[bytes]) -> list[tuple[int, int, int]]:
    """(row, start, end) of repeated bytes, from surroundings of anchors at ``at``; ``document`` numbers the texts in order."""
    n = len(anchor)
    # Symbols above 1 are bytes; 0 pads, and padding never equals padding because the lengths cap it.
    sides = []
    for texts, width in (([b[::-1] for b in before], BEFORE), (after, LENGTH)):
        matrix = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(n, width)
        order = _lexicographic(anchor, matrix)
        shared = np.empty(n, np.int64)
        shared[order] = _shared_length(matrix[order], anchor[order][1:] == anchor[order][:-1])
        sides.append(np.minimum(shared, [len(t) for t in texts]))
    left, right = sides
    found: list[tuple[int, int, int]] = []
    firsts: dict[tuple[int, bytes, int], int] = {}
    for row in np.lexsort((at, document)).tolist():
        a, b = int(left[row]), int(right[row])
        if a + b < LENGTH:
            continue
        trimmed = before[row][len(before[row]) - a :] + after[row][:b]
        if firsts.setdefault((int(anchor[row]), trimmed, a), row) != row:
            found.append((row, int(at[row]) - a, int(at[row]) + b))
    if not firsts:
        return found
    texts = [t for _, t, _ in firsts]
    rows, lefts = np.array(list(firsts.values())), np.array([a for _, _, a in firsts])
    sizes = np.array([len(t) for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols[begins + sizes] = 1
    symbols[-1] = 0
    order = suffix_array(symbols)
    text = np.searchsorted(begins, order, side="right") - 1
    whole = order - begins[text] + LENGTH <= sizes[text]
    order, text = order[whole], text[whole]
    # Equal strings are neighbours now: the earliest start of each run stays.
    windows = np.lib.stride_tricks.sliding_window_view(symbols, LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 4096):
        new[i : i + 4096] = (windows[order[i : i + 4096]] != windows[order[i - 1 : i - 1 + len(order[i : i + 4096])]]).any(axis=1)
    run = np.cumsum(new) - 1
    source = rows[text]
    start = at[source] + order - begins[text] - lefts[text]
    # One string can be in the surroundings of two anchors; it is later than the first only if it starts later.
    by_age = np.lexsort((start, document[source], run))
    leads = np.flatnonzero(np.diff(run[by_age], prepend=-1))
    first = by_age[np.repeat(leads, np.diff(np.append(leads, len(by_age))))]
    later = by_age[(document[source[by_age]] != document[source[first]]) | (start[by_age] != start[first])]
    return found + list(zip(source[later].tolist(), start[later].tolist(), (start[later] + LENGTH).tolist()))


def compare_surroundings(rows: DataFrame) -> DataFrame:
    """(id, start, end) of repeats in rows (anchor, id, at, before, after), those of one anchor in one task."""
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, end long"

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, n = [], 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            begin = 0
            for turn in (np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist():
                if n + turn - begin >= ARRAY_ROWS:
                    yield pa.Table.from_batches([*waiting, batch.slice(begin, turn - begin)])
                    waiting, n, begin = [], 0, turn
            waiting.append(batch.slice(begin))
            n += batch.num_rows - begin
        if waiting:
            yield pa.Table.from_batches(waiting)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables(batches):
            ids, at = table.column("id").combine_chunks(), table.column("at").to_numpy()
            names = ids.dictionary_encode()
            document = np.empty(len(names.dictionary), np.int64)
            document[pc.array_sort_indices(names.dictionary).to_numpy()] = np.arange(len(document))
            found = repeats(
                table.column("anchor").to_numpy(), document[names.indices.to_numpy()], at,
                table.column("before").to_pylist(), table.column("after").to_pylist(),
            )
            row, start, end = (np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(start), pa.array(end)], names=["id", "start", "end"])

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, schema)


def compare_strings(rows: DataFrame) -> DataFrame:
    """The same result by the hash of every single string, so that no task needs all rows of an anchor."""
    around = rows.select("anchor", "id", (F.col("at") - F.octet_length("before")).alias("begin"), F.concat("before", "after").alias("around"))
    places = F.sequence(F.lit(0), F.octet_length("around") - LENGTH)
    hashed = F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.substring("around", i + 1, F.lit(LENGTH))).alias("string")))
    strings = around.select("anchor", "id", "begin", F.explode(hashed).alias("s")).select(
        "anchor", "s.string", "id", (F.col("begin") + F.col("s.place")).alias("start")
    )
    firsts = strings.groupBy("anchor", "string").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(firsts.filter("n > 1").drop("n"), "first-strings")
    later = strings.join(firsts, ["anchor", "string"]).filter(F.struct("id", "start") != F.col("first"))
    return later.select("id", "start", (F.col("start") + LENGTH).alias("end"))


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, spans) of documents (id, text) with repeats: array of (start, end) in bytes, unordered, may overlap."""
    docs = docs.filter("id is not null")
    copies = docs.select("id", F.octet_length("text").alias("size"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    copies = materialize(copies.filter(F.col("size") >= LENGTH), "text-digests")
    firsts = copies.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = materialize(copies.join(firsts, "digest").filter("id > first").select("id", "size"), "whole-copies")

    texts = docs.join(copies.select("id"), "id", "left_anti")
    # Counts are written before they are joined: Spark then splits the join where one anchor has very many rows.
    places = anchor_table(texts)
    often = materialize(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"), "anchor-counts")
    places = materialize(places.join(often, "anchor"), "repeated-anchors")
    sizes = [F.min("before").alias("n_before"), F.min("after").alias("n_after")]  # equal surroundings are equally long
    earliest = places.groupBy("anchor", "around").agg(F.min("id").alias("first"), *sizes).join(
        places.groupBy("anchor", "around", F.col("id").alias("first")).agg(F.min("at").alias("first_at")), ["anchor", "around", "first"]
    )
    earliest = materialize(earliest, "surroundings")
    equal = places.join(earliest, ["anchor", "around"]).filter((F.col("id") != F.col("first")) | (F.col("at") != F.col("first_at")))
    equal = equal.select("id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))

    several = earliest.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    several = materialize(several.select("anchor", (F.col("n") > ARRAY_ROWS).alias("many")), "surroundings-counts")
    place = F.struct("anchor", "many", F.col("first_at").alias("at"), "n_before", "n_after")
    wanted = earliest.join(several, "anchor").groupBy(F.col("first").alias("id")).agg(F.collect_list(place).alias("places"))
    cut = texts.join(wanted, "id").select("id", F.col("text").cast("binary").alias("data"), F.explode("places").alias("p")).select(
        "id", "p.anchor", "p.many", "p.at",
        F.substring("data", (F.col("p.at") - F.col("p.n_before")).cast("int") + 1, F.col("p.n_before")).alias("before"),
        F.substring("data", F.col("p.at").cast("int") + 1, F.col("p.n_after")).alias("after"),
    )
    cut = materialize(cut, "different-surroundings")
    differing = compare_surroundings(cut.filter("not many").drop("many")).unionByName(compare_strings(cut.filter("many")))
    spans = equal.unionByName(differing).unionByName(copies.select("id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")))
    return spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the bytes left."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = materialize(repeated_spans(texts), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows = []
            for text, spans in zip(piece.column("text"), piece.column("spans").to_pylist()):
                data = text.as_py().encode("utf-8", "surrogatepass")
                runs = merged([(s["start"], min(s["end"], len(data))) for s in spans or []])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(runs), kept))
            n_bytes, n_removed, n_spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    schema = f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(found, "id", "left").mapInArrow(cut, schema)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier text, and a digest of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
