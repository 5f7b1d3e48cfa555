"""Mix sources to target weights: Sainte-Lague apportionment of equal-token blocks.

Sources in code-point order (null last) weigh 3, 1, 2, repeating. They share 150 % of all tokens by weight;
a target stops at twice its source's tokens and the excess is shared again among the others. The targets
are the votes by which blocks of ``block_tokens`` go to sources; each source's blocks then go to its shards
in the same way. A shard lays its documents end to end in a seeded order and takes whole blocks from the
front of that line, passing over it at most twice, so no document is taken more than twice.

Tokens are runs of non-white-space characters; a null or empty text has none and is never taken. A source
without tokens gets the target 0. Repeated rows are separate documents. Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scentlab.llm.texts import WHITE_SPACE, read_table
from scentlab.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE_OF_TOKENS = 1.5
MAX_REPEATS = 2
BLOCK_TOKENS = 50
# Tokens of a shard: one task orders a shard, so this bounds its work.
SHARD_TOKENS = 1_000_000
SEED = 17


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): one row per source."""
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    filled = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
    # In the order in which sources reach their limits, one is full if its fair part of what the fuller ones leave reaches its limit.
    filled = filled.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * SHARE_OF_TOKENS - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(later)
    filled = filled.withColumn("level", level).withColumn("full", F.col("level") >= F.col("full_at"))
    # The first source that is not full has the highest level of those; it holds for all of them.
    open_level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * open_level)
    return filled.select("source", "source_size", target.alias("target"))


def apportion(entries: DataFrame, group: Column, order: list[Column], votes: str, seats: str) -> DataFrame:
    """Add ``quota``: each group's ``seats`` go to its entries by the highest quotients votes / (2k - 1).

    Two divisors, one certainly too large and one certainly too small, settle all but about two seats per
    entry; only those few quotients are ranked. Ties go to the entry that comes first in ``order``.
    """
    whole = Window.partitionBy(group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(votes).over(whole)
    rows = entries.withColumns({"_n": n, "_total": total, "_group": group})
    per_vote = lambda wanted: F.when(F.col("_total") > 0, F.greatest(wanted, F.lit(0.0)) / F.col("_total")).otherwise(0.0)
    rows = rows.withColumn("_sure", F.floor(F.col(votes) * per_vote(F.col(seats) - F.col("_n") / 2 - 1e-6) + 0.5))
    rows = rows.withColumn("_most", F.floor(F.col(votes) * per_vote(F.col(seats) + F.col("_n") / 2 + 1e-6) + 0.5))
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    contested = rows.withColumn("_k", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
    best = Window.partitionBy("_group").orderBy((F.col(votes) / (2 * F.col("_k") - 1)).desc_nulls_last(), *order)
    contested = contested.withColumn("_won", (F.col("_k").isNotNull() & (F.row_number().over(best) <= F.col("_open"))).cast("long"))
    keys = [F.col(c) for c in entries.columns]
    return contested.groupBy(*keys).agg((F.first("_sure") + F.sum("_won")).cast("long").alias("quota"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = SEED) -> DataFrame:
    """One row per input row: id, size, source, source_size, target, taken."""
    sizes = materialize(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), token_count(F.col(text_column)).alias("size")), "sizes"
    )
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_TOKENS)
    quotas = apportion(targets.withColumn("blocks", blocks), F.lit(0), [F.col("source").asc_nulls_last()], "target", "blocks")
    quotas = materialize(quotas.withColumnRenamed("quota", "source_blocks").drop("blocks"), "source-quotas")

    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_TOKENS), F.lit(1))
    same_source = sizes["source"].eqNullSafe(quotas["source"])
    placed = sizes.join(quotas, same_source).drop(quotas["source"]).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), shards))
    per_shard = placed.groupBy("source", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    per_shard = apportion(per_shard, F.col("source"), [F.col("shard")], "shard_size", "source_blocks")
    per_shard = per_shard.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", F.col("quota"))

    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
    laid = laid.join(per_shard, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    wanted = F.least(F.col("quota") * BLOCK_TOKENS, F.col("shard_size") * MAX_REPEATS)
    covered = lambda end: F.greatest(F.least(F.col("start") + F.col("size"), end) - F.col("start"), F.lit(0))
    taken = sum((covered(wanted - F.col("shard_size") * turn) for turn in range(1, MAX_REPEATS)), covered(wanted))
    return laid.select(F.col("id").alias(id_column), "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its tokens the mixture takes."""
    return mix(read_table(spark, data_dir, "documents"))
