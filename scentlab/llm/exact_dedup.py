"""Exact duplicates: frequent texts are settled on the map side, the rest by an ordinary shuffle.

Texts are equal when they are identical after every run of white space is replaced by one space; a
null text counts as empty. Misra-Gries summaries of the partitions name the texts that may be frequent.
Those are counted exactly, and their winners, at most ``counters`` rows, are broadcast, so the rows of a
very frequent text never meet in one task.

Of equal texts the row with the smallest id stays. Null ids come last, and of repeated rows with the same
id one stays. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlab.llm.texts import WHITE_SPACE, read_table
from scentlab.session import materialize

# Counters of a Misra-Gries summary. Every text on more than 1/(counters+1) of the rows is found.
COUNTERS = 256


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+", " ")


def merge_counts(summary: pd.Series, more: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries merge: add the counts, then lower all by the first count that finds no room."""
    total = summary.add(more, fill_value=0)
    if len(total) > counters:
        total = total - total.nlargest(counters + 1).iloc[-1]
        total = total[total > 0]
    return total


def frequent_values(rows: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of a column, among them all on more than 1/(counters+1) of the rows."""

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        for frame in frames:
            summary = merge_counts(summary, frame[column].value_counts(), counters)
        yield pd.DataFrame({column: summary.index.astype("object"), "lower_count": summary.to_numpy("float64")})

    kind = rows.schema[column].dataType.simpleString()
    parts = rows.select(column).mapInPandas(summarise, f"{column} {kind}, lower_count double")
    merged = parts.groupBy(column).agg(F.sum("lower_count").alias("lower_count"))
    return merged.orderBy(F.desc("lower_count"), column).limit(counters).select(column)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256."""
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.sha2(normalised(F.col(text_column)).cast("binary"), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )

    def winners(of: DataFrame) -> DataFrame:
        return of.groupBy("text_sha256").agg(
            F.min("id").alias("keep_id"),
            F.coalesce(F.min_by("row", "id"), F.min("row")).alias("keep_row"),
            F.count(F.lit(1)).alias("group_size"),
        )

    # Written once, so that both parts below split the rows alike. At most ``counters`` rows: safe to broadcast.
    frequent = materialize(winners(rows.join(F.broadcast(frequent_values(rows, "text_sha256", counters)), "text_sha256")), "frequent")
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    others = rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
    shuffled = others.join(winners(others), "text_sha256")
    return settled.unionByName(shuffled).select(
        F.col("id").alias(id_column), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
