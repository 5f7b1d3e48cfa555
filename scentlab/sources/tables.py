"""Read the collector's tables from a folder of Parquet files.

Every table is ``<data_dir>/<name>.parquet`` (a file or a folder of part files).
Reads go through ``spark.read.parquet`` so column pruning and filter pushdown
reach the scan; the declared schema is applied by selecting and casting the
expected columns, never by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "listing_responses": schemas.LISTING_RESPONSE,
    "fetched_pages": schemas.FETCHED_PAGE,
    "result_snapshots": schemas.RESULT_SNAPSHOT,
    "manifest_snapshots": schemas.MANIFEST_SNAPSHOT,
    "participant_results": schemas.PARTICIPANT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table, with its columns in the declared order and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def listing_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_responses")


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_pages")


def result_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_snapshots")


def manifest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_snapshots")


def participant_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "participant_results")
