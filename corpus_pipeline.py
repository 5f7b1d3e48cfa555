"""Prepare a training corpus: one stage after the other, each on what the one before it kept.

Every stage takes (spark, docs, data_dir) and returns documents with the columns it was given; the last adds
how much of each document the mixture takes. Further columns of the documents go through unchanged, whatever their
names. ``data_dir`` holds the benchmark whose items must not be
trained on. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlab.llm import decontamination, exact_dedup, language, mixing, near_duplicates
from scentlab.llm.texts import keep_once, read_table
from scentlab.session import materialize, remove_materialized


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that can have no language: null or empty texts, and those without letters."""
    model = language.fit_on_sample(docs)
    # The result's columns must not replace any of the documents, so those go by other names meanwhile.
    apart = docs.toDF(*[c if c == "text" else f"_column{n}" for n, c in enumerate(docs.columns)])
    found = language.identify(apart, model).filter("has_letters")
    return found.select(*[F.col(name).alias(c) for name, c in zip(apart.columns, docs.columns)])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, keep the one with the smallest id."""
    return keep_once(docs, exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id."""
    found = near_duplicates.near_duplicates(docs)
    return keep_once(docs, found.filter(F.col("class_id").eqNullSafe(F.col("doc_id"))).select("doc_id"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    cleaned = decontamination.remove_matches(docs, read_table(spark, data_dir, "benchmark"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mixture takes, with ``taken``, the number of their tokens in it, repeats counted.

    Documents that have a column of that name keep it; the new one then ends in an underscore.
    """
    name = "taken"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    taken = mixing.mix(docs).filter("taken > 0").select(F.col("doc_id").alias("_id"), F.col("taken").alias(name))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).drop("_id")


STAGES = [
    ("language_identification", identify_language),
    ("exact_deduplication", drop_exact_copies),
    ("near_deduplication", drop_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, data_dir), name)
        remove_materialized(docs)
        docs = kept
    return docs
