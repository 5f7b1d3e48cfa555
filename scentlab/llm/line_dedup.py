"""Line deduplication: lines that many documents share go from all of them but one.

A line's key is the line without white space at its ends, with A-Z in lower case. Keys of at least
``min_chars`` characters that stand in at least ``min_docs`` documents are repeated: their lines are dropped
from every document except the one with the largest id, which keeps all of its own. The other lines stay
as they are, in their order.

Only column expressions are used. Lines are exploded once, into 16-byte digests that are counted and joined in
place of the texts; a very frequent line shrinks to one row per document and then to one row per task before it
is counted. Texts move once at most, and only if the positions to drop are too many to broadcast.

A null or empty text is one empty line. Documents without an id count as one document, with the smallest id.
Repeated rows with the same id count as one document too, and each row loses its own lines. All other columns
pass through; a column named ``n_lines`` or ``n_dropped`` is replaced. An empty table gives an empty table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlab.llm.texts import read_table
from scentlab.session import materialize, remove_materialized

MIN_DOCS = 5
MIN_CHARS = 40
WHITE_SPACE = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def without_positions(lines: Column, dropped: Column) -> Column:
    """The lines joined again, without those at the given ascending positions (from 0)."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    stretches = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b")))
    # The lines are bound to a variable, so that the text is split once and not once per stretch.
    kept = F.transform(
        F.array(lines), lambda all_lines: F.flatten(F.transform(stretches, lambda s: F.slice(all_lines, s["a"] + 1, s["b"] - s["a"])))
    )
    return F.array_join(kept[0], "\n")


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Digests of (id, digest) rows that at least ``min_docs`` ids have, with the largest of those ids."""
    once_per_document = lines.select("digest", "id").distinct()
    return once_per_document.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last_id")).filter(F.col("n") >= min_docs)


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The documents without their repeated lines, with ``n_lines`` (before) and ``n_dropped``."""
    # Rows are told apart by id and text: rows equal in both lose the same lines.
    text_hash = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    lines = materialize(
        # The hash is taken below the explode, else every line would hash its whole text again.
        docs.select(F.col(id_column).alias("id"), text_hash.alias("text_hash"), split_lines(F.col(text_column)).alias("lines"))
        .select("id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .filter(F.char_length(trimmed) >= min_chars)
        .select(
            "id", "text_hash", "position",
            F.unhex(F.md5(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase).cast("binary"))).alias("digest"),
        ),
        "line-digests",
    )
    repeated = materialize(repeated_lines(lines, min_docs), "repeated-lines")
    dropped = materialize(
        lines.join(repeated, "digest")
        .filter(~F.col("id").eqNullSafe(F.col("last_id")))
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set("position")).alias("dropped")),
        "dropped-lines",
    )
    remove_materialized(lines)
    remove_materialized(repeated)

    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(id_column).alias("_id"), text_hash.alias("_text_hash"))
    same = rows["_id"].eqNullSafe(dropped["id"]) & (rows["_text_hash"] == dropped["text_hash"])
    found = rows.join(dropped, same, "left")
    text = F.col("doc")[text_column]
    cleaned = F.when(F.col("dropped").isNull(), text).otherwise(without_positions(split_lines(text), F.col("dropped")))
    return found.select(
        *[cleaned.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in others],
        F.size(split_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its number of lines, how many of them were dropped, and a digest of the rest."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
