"""Jobs over fetched listings and pages in ``data_dir``: links, manifests, sections, results.

Every job starts from the fetch tables and the results archive and parses only
the pages it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlab.functions.html import page_elements as parse_pages
from scentlab.functions.text import arr_key
from scentlab.operators import collect, listings, pages, sections
from scentlab.operators.listings import BASE_URL, DEFAULT_LIST_TYPES, DEFAULT_YEARS
from scentlab.session import checkpoint_root
from scentlab.sources import tables


def listing_links(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    links = listings.listing_links(tables.listing_responses(spark, data_dir), base_url)
    return links.select("response_id", "year", "list_type", "anchor_idx", "url", "text")


def all_links(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, list_types=DEFAULT_LIST_TYPES,
              base_url: str = BASE_URL) -> DataFrame:
    return listings.all_links(tables.listing_responses(spark, data_dir), years, list_types, base_url)


def new_links(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, list_types=DEFAULT_LIST_TYPES,
              base_url: str = BASE_URL) -> DataFrame:
    links = listings.all_links(tables.listing_responses(spark, data_dir), years, list_types, base_url)
    return listings.new_competitions(links, tables.result_snapshots(spark, data_dir))


def new_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_links(spark, data_dir)


def listing_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.listing_payload_errors(tables.listing_responses(spark, data_dir))


def latest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.latest_page_fetches(tables.fetched_pages(spark, data_dir))


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful fetch parsed into anchors, buttons, heading, judge texts and list items."""
    fetched = tables.fetched_pages(spark, data_dir).filter(F.col("html").isNotNull())
    parsed = parse_pages(fetched.select("url", "fetched_at", "html"))
    return parsed.select("url", "fetched_at", "elements.*")


def subpage_manifests(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    return pages.subpage_manifests(tables.fetched_pages(spark, data_dir), base_url)


def failed_fetch_report(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    return pages.failed_fetch_report(tables.fetched_pages(spark, data_dir), base_url)


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect.attach_pages(new_links(spark, data_dir), tables.fetched_pages(spark, data_dir))


def _labelled_sections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Manifests of the new links (checkpointed: both the sections and the final filter read them) and their labelled sections."""
    checkpoint_root(spark)
    fetched = tables.fetched_pages(spark, data_dir)
    manifests = collect.attach_pages(new_links(spark, data_dir), fetched).checkpoint(eager=True)
    return manifests, collect.with_search_types(collect.competition_sections(manifests, fetched))


def complete_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    manifests, secs = _labelled_sections(spark, data_dir)
    kept = collect.complete_competitions(manifests, secs)
    return kept.select("comp_seq", "main_url", F.size("subpages").cast("int").alias("n_subpages"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing year: competitions listed, archived, ready to be archived, and still lacking pages."""
    key = lambda url: arr_key(url).alias("key")
    listed = all_links(spark, data_dir).select("year", key("url")).filter(F.col("key").isNotNull()).distinct()
    archived = listings.archived_keys(tables.result_snapshots(spark, data_dir)).select(F.col("comp_key").alias("key"), F.lit(True).alias("archived"))
    manifests, secs = _labelled_sections(spark, data_dir)
    ready = collect.complete_competitions(manifests, secs).select("year", key("main_url")).distinct().withColumn("ready", F.lit(True))
    is_archived, is_ready = F.col("archived").isNotNull(), F.col("ready").isNotNull()
    return listed.join(archived, "key", "left").join(ready, ["year", "key"], "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(is_archived).alias("archived"),
        F.count_if(~is_archived & is_ready).alias("ready"),
        F.count_if(~is_archived & ~is_ready).alias("missing"),
    )


def page_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_format_drift(tables.fetched_pages(spark, data_dir))


def carry_search_type(spark: SparkSession, data_dir: str) -> DataFrame:
    _, secs = _labelled_sections(spark, data_dir)
    return secs.filter(F.col("comp_type") == "TEM").select("comp_seq", "section_idx", "url", "search_type")


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect.fetch_plan(new_links(spark, data_dir), tables.fetched_pages(spark, data_dir))


def _parsed_section_pages(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    fetched = tables.fetched_pages(spark, data_dir)
    subs = pages.section_pages(pages.subpage_manifests(fetched, base_url))
    return parse_pages(pages.current_pages(fetched, subs))


def result_rows(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    return sections.result_rows(_parsed_section_pages(spark, data_dir, base_url), ["url"])


def total_judges(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    parsed = _parsed_section_pages(spark, data_dir, base_url)
    totals = parsed.filter(pages.is_total_button(F.col("button_text")))
    return totals.select("url", sections.total_judges(F.col("elements.domardiv")).alias("judges"))


def search_judges(spark: SparkSession, data_dir: str, base_url: str = BASE_URL) -> DataFrame:
    parsed = _parsed_section_pages(spark, data_dir, base_url)
    searches = parsed.filter(~pages.is_total_button(F.col("button_text")))
    return searches.select("url", sections.search_judges(F.col("elements.judge_p")).alias("judges"))
