"""Per-run bookkeeping over the results and manifest archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_summary(manifests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per collector run: competitions attempted and failed, competitions kept, subpages.

    Both archives are aggregated per ``batch_id`` first (partial aggregation),
    so the full outer join only sees one row per run from each side.
    """
    attempted = manifests.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count("error").alias("failed"),
        F.sum(F.when(F.col("subpages").isNull(), 0).otherwise(F.size("subpages"))).cast("long").alias("total_subpages"),
    )
    kept = snapshots.groupBy("batch_id").agg(F.count(F.lit(1)).alias("kept"))
    joined = attempted.join(kept, "batch_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "batch_id",
        F.coalesce("attempted", zero).alias("attempted"),
        F.coalesce("failed", zero).alias("failed"),
        F.coalesce("kept", zero).alias("kept"),
        F.coalesce("total_subpages", zero).alias("total_subpages"),
        F.when(F.coalesce("attempted", zero) > 0, F.col("total_subpages") / F.col("attempted")).alias("avg_subpages"),
    )


RUN_SUMMARY_SQL = """
WITH m AS (SELECT batch_id, count(*) AS attempted, count(error) AS failed,
                  CAST(sum(len(subpages)) AS BIGINT) AS total_subpages FROM manifest_snapshots GROUP BY batch_id),
r AS (SELECT batch_id, count(*) AS kept FROM result_snapshots GROUP BY batch_id)
SELECT coalesce(m.batch_id, r.batch_id) AS batch_id, coalesce(attempted, 0) AS attempted, coalesce(failed, 0) AS failed,
       coalesce(kept, 0) AS kept, coalesce(total_subpages, 0) AS total_subpages,
       CASE WHEN coalesce(attempted, 0) > 0 THEN total_subpages / attempted END AS avg_subpages
FROM m FULL OUTER JOIN r ON m.batch_id = r.batch_id"""
