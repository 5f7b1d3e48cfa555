"""A restart-safe upsert sink for ``foreachBatch``, with compaction.

Each micro-batch writes its rows to ``<root>/epoch=<id>`` with overwrite, so a
batch replayed after a failure replaces its own earlier attempt and nothing is
written twice (Spark's file commit protocol leaves no partial output behind).
The current table is: for every key, the rows of the latest epoch that wrote
that key. Keys whose rows change are replaced as a whole - rows a newer
version no longer has are retracted.

Every ``COMPACT_EVERY`` epochs the current table up to that epoch is written
as a base snapshot ``<root>/_base/upto=<id>`` (hidden from the epoch listing
by its leading underscore). Readers take the newest complete base and only
the epochs after it (partition pruning on ``epoch``), so reading the table
costs its current size plus recent changes, not its whole history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"
BASE = "_base"
COMPACT_EVERY = 20


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as epoch ``epoch_id`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root}/{EPOCH}={int(epoch_id)}")


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], _with_epoch(schema))


def complete_bases(spark: SparkSession, root: str) -> list[int]:
    """Epochs up to which a complete base snapshot exists, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{BASE}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The log as rows with their ``epoch``: newest base (below ``before``) plus later committed epochs."""
    full = _with_epoch(schema)
    try:
        log = spark.read.schema(full).parquet(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return _empty(spark, schema)
        raise
    if before is not None:
        log = log.filter(F.col(EPOCH) < before)
    bases = [b for b in complete_bases(spark, root) if before is None or b < before]
    if not bases:
        return log
    newest = bases[-1]
    base = spark.read.schema(full).parquet(f"{root}/{BASE}/upto={newest}")
    return base.unionByName(log.filter(F.col(EPOCH) > newest))


def latest_per_key(log: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of the latest epoch per key, keeping the ``epoch`` column."""
    latest = log.groupBy(*key_cols).agg(F.max(EPOCH).alias(EPOCH))
    return log.join(latest, [*key_cols, EPOCH], "left_semi")


def read_current(spark: SparkSession, root: str, schema: T.StructType, key_cols: list[str]) -> DataFrame:
    """The current table; the result has ``schema``'s columns."""
    current = latest_per_key(read_epochs(spark, root, schema), key_cols)
    return current.select(*[f.name for f in schema.fields])


def write_base(current: DataFrame, root: str, upto: int) -> None:
    """Store ``current`` (with its ``epoch`` column) as the base snapshot up to epoch ``upto``."""
    current.write.mode("overwrite").parquet(f"{root}/{BASE}/upto={int(upto)}")


def compact(spark: SparkSession, root: str, schema: T.StructType, key_cols: list[str], upto: int) -> None:
    """Write the current table up to epoch ``upto`` as a base snapshot (idempotent)."""
    log = read_epochs(spark, root, schema, before=upto + 1)
    write_base(latest_per_key(log, key_cols), root, upto)


def due(epoch_id: int, every: int = COMPACT_EVERY) -> bool:
    return epoch_id > 0 and epoch_id % every == 0
