"""Helpers shared by the text operators: table access, Arrow text buffers and word boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Space and the control characters tab to carriage return, as a regular-expression class body.
WHITE_SPACE = r"\x20\x09-\x0D"

# Bytes of one slice of an Arrow batch: numpy temporaries stay small whatever the batch holds.
SLICE_BYTES = 1 << 20


def _word_table() -> bytes:
    table = bytearray(b" " * 256)
    for c in range(256):
        if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c >= 0x80:
            table[c] = c
    for c in range(ord("A"), ord("Z") + 1):
        table[c] = c + 32
    return bytes(table)


# Maps UTF-8 bytes for word splitting: A-Z to lower case, every ASCII byte that is no letter or digit to a space.
WORD_TABLE = _word_table()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """Lower-cased words (UTF-8) of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_TABLE).split()


def hash_fold(id_column: str, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its id written as text (null ids: fold of the empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def smallest_by_hash(df: DataFrame, group: str, id_column: str, per_group: int) -> DataFrame:
    """At most ``per_group`` rows of each group, those whose ids hash lowest; the same rows on every run.

    Only ids below a hash limit, about four times as many as are wanted, are ranked, however large a group is.
    """
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.approx_count_distinct(id_column).alias("_ids"))
    place = F.xxhash64(id_column) / float(1 << 64) + 0.5  # 0 to 1
    near = df.join(sizes, df[group].eqNullSafe(sizes["_group"])).filter(place <= 4.0 * per_group / F.greatest("_ids", F.lit(1)))
    order = Window.partitionBy(group).orderBy(F.xxhash64(id_column), F.col(id_column))
    return near.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_group).drop("_rank", "_group", "_ids")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text_column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text; a longer single text is a slice of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffer(batch.column(text_column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each row.

    ``is_word`` is a 256-entry table of the bytes that belong to words. Words never cross rows.
    """
    inside = is_word[data]
    before = np.empty(len(inside) + 1, bool)
    before[0] = False
    before[1:] = inside
    before[offsets] = False  # a row starts afresh
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(inside) + 1, bool)
    after[-1] = False
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, counts


def add_columns(df: DataFrame, text_column: str, compute, fields: T.StructType, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append columns that ``compute`` derives from the texts of one Arrow slice at a time.

    ``compute`` takes a string array and returns one list or array per field. The other columns pass
    through untouched; a column that already has the name of a field is replaced.
    """
    names = [f.name for f in fields.fields]
    kept = df.drop(*names) if text_column not in names else df.drop(*[n for n in names if n != text_column])
    arrow = to_arrow_schema(fields)
    schema = T.StructType([f for f in kept.schema.fields if f.name not in names] + list(fields.fields))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text_column, max_bytes):
            made = compute(piece.column(text_column))
            old = [(n, c) for n, c in zip(piece.schema.names, piece.columns) if n not in names]
            new = [(f.name, a if isinstance(a, pa.Array) else pa.array(a, type=f.type)) for f, a in zip(arrow, made)]
            yield pa.RecordBatch.from_arrays([c for _, c in old + new], names=[n for n, _ in old + new])

    return kept.mapInArrow(apply, schema)


def keep_once(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose id is in ``ids`` (one column, null included); of rows with equal id and text one stays."""
    wanted = ids.toDF("_wanted").distinct()
    found = docs.join(wanted, docs[id_column].eqNullSafe(wanted["_wanted"]), "left_semi")
    same = Window.partitionBy(id_column, F.xxhash64(text_column)).orderBy(F.lit(0))
    return found.withColumn("_copy", F.row_number().over(same)).filter("_copy = 1").drop("_copy")
