"""Approximate aggregates for very large fact tables.

Distinct counts use the DataSketches HyperLogLog sketch (``hll_sketch_agg``)
and quantiles the Greenwald-Khanna sketch (``percentile_approx``). Both are
mergeable sketches held as one binary buffer: every task aggregates its own
rows and only sketches are shuffled, so a key holding a large share of all
rows (one club, one search type) costs one sketch per task rather than a
skewed reducer. (``approx_count_distinct`` at 1% error keeps about 1,600 long
fields per column in its aggregation buffer, which makes the generated code
very large; the binary sketch avoids that.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets: 2**14 buckets give a relative
# standard error of about 0.8%, so a 5% tolerance is more than six errors away.
LG_K = 14
# Quantile sketch accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = LG_K):
    """Estimated number of distinct non-NULL values of ``col``.

    The sketch leaves out empty strings, so it is given hashes of the values.
    """
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_overview(participants: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact row count and estimated distinct breeds, handlers, organizers and dogs."""
    return participants.agg(
        F.count(F.lit(1)).alias("searches"),
        approx_distinct("dog_breed", lg_k).alias("breeds"),
        approx_distinct("handler", lg_k).alias("handlers"),
        approx_distinct("organizer", lg_k).alias("organizers"),
        approx_distinct("dog_full_name", lg_k).alias("dogs"),
    )


def approx_dogs_per_organizer(participants: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact rows and estimated distinct dogs per organizing club."""
    return participants.groupBy("organizer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct("dog_full_name", lg_k).alias("dogs"),
    )


def approx_time_quantiles(participants: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per search type: number of timed rows and approximate median and 90th percentile time."""
    timed = participants.filter(F.col("time_s").isNotNull())
    q = F.percentile_approx("time_s", [0.5, 0.9], accuracy)
    return timed.groupBy("search_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "search_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
