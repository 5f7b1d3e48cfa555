"""Streaming jobs: new competition links, running participant totals, page results.

All three read their source with the file stream source (new Parquet files in
a folder are new data), keep progress in a checkpoint location, and write
through the epoch-versioned upsert sink in ``sinks``. Re-starting a query with
the same checkpoint continues where it stopped: offsets and state are restored
and a replayed batch overwrites its own output, so nothing is counted or
emitted twice and nothing is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab import schemas
from scentlab.functions.html import page_elements
from scentlab.functions.text import arr_key
from scentlab.operators import listings, sections
from scentlab.operators.pages import SECTION_MARK, latest_page_fetches
from scentlab.session import scratch_path
from scentlab.sources import tables
from scentlab.streaming import sinks

NEW_LINK = T.StructType([
    T.StructField("dedupe_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("first_seen", T.TimestampType()),
])

TOTALS = T.StructType([
    T.StructField("comp_class", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("scored", T.LongType()),
    T.StructField("sum_points", T.LongType()),
])

PAGE_ROW = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("placement", T.IntegerType()),
    T.StructField("dog_call_name", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("faults", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("start_number", T.IntegerType()),
    T.StructField("handler", T.StringType()),
    T.StructField("dog_full_name", T.StringType()),
    T.StructField("dog_breed", T.StringType()),
])

PAGE_VERSION = T.StructType([T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType())])


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of part files, or one ``<name>.parquet`` file.

    The file source uses a non-glob path itself as the partition base path,
    which must be a folder. The path is therefore written as a glob that
    matches only itself (last character as a one-letter class) and the parent
    folder is given as ``basePath``.
    """
    path = path.rstrip("/")
    parent = path.rsplit("/", 1)[0]
    self_glob = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("basePath", parent)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(self_glob)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --------------------------------------------------------------------------- new links


def run_new_competitions(spark: SparkSession, source: str, archive: DataFrame, sink_root: str, checkpoint: str,
                         max_files: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> None:
    """Stream listing responses; keep, per competition key not archived, its earliest link.

    The earliest occurrence per key (least fetched_at, response_id, anchor_idx)
    is a streaming ``min`` aggregate held in the state store, so it does not
    depend on how the input is split into micro-batches. The archive is a
    static side of a left anti join.
    """
    stream = _source(spark, source, schemas.LISTING_RESPONSE, max_files).filter(F.col("list_type") == "alla")
    links = listings.listing_links(stream)
    key = arr_key(F.col("url"))
    keyed = links.withColumn("dedupe_key", F.coalesce(key, F.col("url"))).withColumn("_keyed", key.isNotNull())
    # Only links that carry a key can match the archive; a keyless URL never does.
    keys = listings.archived_keys(archive).select(F.col("comp_key").alias("dedupe_key"), F.lit(True).alias("_keyed"))
    fresh = keyed.join(keys, ["dedupe_key", "_keyed"], "left_anti")
    earliest = fresh.groupBy("dedupe_key").agg(
        F.min(F.struct("fetched_at", "response_id", "anchor_idx", "url", "text", "year")).alias("o")
    ).select("dedupe_key", "o.url", "o.text", "o.year", F.col("o.fetched_at").alias("first_seen"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch, sink_root, epoch_id)
        if sinks.due(epoch_id, compact_every):
            sinks.compact(spark, sink_root, NEW_LINK, ["dedupe_key"], epoch_id)

    _run(earliest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def stream_new_competitions(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    sink = sink_root or scratch_path(spark, "new-links")
    run_new_competitions(
        spark, tables.table_path(data_dir, "listing_responses"), tables.result_snapshots(spark, data_dir),
        sink, checkpoint or scratch_path(spark, "new-links-ckpt"),
    )
    return sinks.read_current(spark, sink, NEW_LINK, ["dedupe_key"])


# --------------------------------------------------------------------------- running totals


def run_participant_totals(spark: SparkSession, source: str, sink_root: str, checkpoint: str,
                           max_files: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> None:
    """Running searches, scored searches and point sums per (class, search type)."""
    stream = _source(spark, source, schemas.PARTICIPANT, max_files)
    totals = stream.groupBy("comp_class", "search_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("points").alias("scored"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("sum_points"),
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch, sink_root, epoch_id)
        if sinks.due(epoch_id, compact_every):
            sinks.compact(spark, sink_root, TOTALS, ["comp_class", "search_type"], epoch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_participant_totals(spark: SparkSession, sink_root: str) -> DataFrame:
    cur = sinks.read_current(spark, sink_root, TOTALS, ["comp_class", "search_type"])
    return cur.withColumn("avg_points", F.when(F.col("scored") > 0, F.col("sum_points") / F.col("scored")))


def stream_participant_totals(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    sink = sink_root or scratch_path(spark, "totals")
    run_participant_totals(spark, tables.table_path(data_dir, "participant_results"), sink,
                           checkpoint or scratch_path(spark, "totals-ckpt"))
    return read_participant_totals(spark, sink)


# --------------------------------------------------------------------------- page results


def run_page_results(spark: SparkSession, source: str, sink_root: str, checkpoint: str,
                     max_files: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> None:
    """Upsert result rows per section page as fetches arrive; a newer successful fetch replaces a page.

    Of each micro-batch only the latest successful fetch per URL is parsed. Its rows and its version (the time of the
    fetch) are written as this epoch; readers take, per URL, the rows of its newest version. So rows of a replaced
    page are retracted, a fetch that arrives late changes nothing, and no state is kept between micro-batches.
    """
    stream = _source(spark, source, schemas.FETCHED_PAGE, max_files)
    ok = stream.filter(F.col("html").isNotNull() & F.col("url").contains(SECTION_MARK)).select("url", "fetched_at", "html")
    rows_root, versions_root = f"{sink_root}/rows", f"{sink_root}/versions"

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        parsed = page_elements(latest_page_fetches(batch).select("url", "html"))
        sinks.write_epoch(sections.result_rows(parsed, ["url"]), rows_root, epoch_id)
        sinks.write_epoch(batch.groupBy("url").agg(F.max("fetched_at").alias("fetched_at")), versions_root, epoch_id)
        if sinks.due(epoch_id, compact_every):
            versions, rows = _page_state(spark, sink_root, before=epoch_id + 1)
            sinks.write_base(rows, rows_root, epoch_id)
            sinks.write_base(versions, versions_root, epoch_id)

    _run(ok.writeStream.foreachBatch(upsert), checkpoint)


def _page_state(spark: SparkSession, sink_root: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Latest version per URL and the rows of exactly those versions (both with ``epoch``)."""
    log = sinks.read_epochs(spark, f"{sink_root}/versions", PAGE_VERSION, before)
    # A fetch that comes again in a later epoch is no newer version.
    newest = F.max(F.struct("fetched_at", (-F.col(sinks.EPOCH)).alias("order"), sinks.EPOCH))
    versions = log.groupBy("url").agg(newest.alias("v")).select("url", "v.fetched_at", f"v.{sinks.EPOCH}")
    rows = sinks.read_epochs(spark, f"{sink_root}/rows", PAGE_ROW, before)
    current_rows = rows.join(versions.select("url", sinks.EPOCH), ["url", sinks.EPOCH], "left_semi")
    return versions, current_rows


def read_page_results(spark: SparkSession, sink_root: str) -> DataFrame:
    """Rows of each section page's latest stored version."""
    _, rows = _page_state(spark, sink_root)
    return rows.select(*[f.name for f in PAGE_ROW.fields])


def stream_page_results(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    sink = sink_root or scratch_path(spark, "page-results")
    run_page_results(spark, tables.table_path(data_dir, "fetched_pages"), sink,
                     checkpoint or scratch_path(spark, "page-results-ckpt"))
    return read_page_results(spark, sink)
