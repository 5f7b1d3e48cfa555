"""Listing responses to competition links, and which links are new to the archive.

A listing response holds a JSON envelope ``{"body": HTML}`` with one anchor per
competition. Only the envelope check and anchor selection need the HTML stage;
filtering, URL resolution, ordering and the anti join with the archive are
native DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlab.functions.html import page_elements
from scentlab.functions.text import arr_key
from scentlab.operators.ranking import position_within

BASE_URL = "https://results.example"
DEFAULT_YEARS = (2025, 2024, 2023, 2022, 2021, 2020)
DEFAULT_LIST_TYPES = ("alla",)
# A link is competition-like when its lower-cased href contains one of these.
LINK_KEYWORDS = ("page=", "tavling")


def one_json_value(text: Column) -> Column:
    """The text as one JSON value; NULL for invalid JSON, and for text after the value, which the parser would ignore."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == "end") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def envelope_body(payload: Column) -> Column:
    """The string member ``body`` of a JSON object payload; NULL when unusable."""
    v = one_json_value(payload)
    body = F.try_variant_get(v, "$.body", "variant")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    is_string = F.schema_of_variant(body) == "STRING"
    return F.when(is_object & is_string, F.try_variant_get(v, "$.body", "string"))


def payload_problem(payload: Column) -> Column:
    """Why a payload cannot yield links: no_payload, bad_json, no_body; NULL when usable."""
    v = one_json_value(payload)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return (
        F.when(payload.isNull(), F.lit("no_payload"))
        .when(v.isNull() | ~is_object, F.lit("bad_json"))
        .when(envelope_body(payload).isNull(), F.lit("no_body"))
    )


def listing_payload_errors(listings: DataFrame) -> DataFrame:
    """Listing responses whose payload is unusable, with the reason and whether it is the latest fetch.

    ``latest`` compares with the greatest ``fetched_at`` of the same
    (year, list_type, page_no), computed as a grouped aggregate and joined
    back rather than as a window over all responses of a page.
    """
    latest_at = listings.groupBy("year", "list_type", "page_no").agg(F.max("fetched_at").alias("_max_at"))
    bad = listings.select("response_id", "year", "list_type", "page_no", "fetched_at",
                          payload_problem(F.col("payload")).alias("reason")).filter(F.col("reason").isNotNull())
    return bad.join(latest_at, ["year", "list_type", "page_no"]).select(
        "response_id", "year", "list_type", "page_no", "reason",
        (F.col("fetched_at") >= F.col("_max_at")).alias("latest"),
    )


def resolve_listing_href(href: Column, base_url: str = BASE_URL) -> Column:
    """Only an href starting with ``?`` is made absolute (``base/`` + href)."""
    return F.when(href.startswith("?"), F.concat(F.lit(base_url + "/"), href)).otherwise(href)


def is_competition_link(href: Column) -> Column:
    lowered = F.lower(href)
    cond = F.lit(False)
    for kw in LINK_KEYWORDS:
        cond = cond | lowered.contains(kw)
    return cond


def listing_links(listings: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Competition-like links of every listing response, in anchor order, repeats kept."""
    bodies = listings.select("response_id", "year", "list_type", "page_no", "fetched_at",
                             envelope_body(F.col("payload")).alias("body")).filter(F.col("body").isNotNull())
    parsed = page_elements(bodies, "body")
    anchors = parsed.select("response_id", "year", "list_type", "page_no", "fetched_at",
                            F.posexplode("elements.anchors").alias("anchor_idx", "a"))
    return anchors.filter(is_competition_link(F.col("a.href"))).select(
        "response_id", "year", "list_type", "page_no", "fetched_at",
        F.col("anchor_idx").cast("int").alias("anchor_idx"),
        resolve_listing_href(F.col("a.href"), base_url).alias("url"),
        F.col("a.text").alias("text"),
    )


def latest_listings(listings: DataFrame) -> DataFrame:
    """Per (year, list_type, page_no) the fetch with the greatest fetched_at, then response_id."""
    latest = listings.groupBy("year", "list_type", "page_no").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("_k")
    ).select(F.col("_k.response_id").alias("response_id"))
    return listings.join(latest, "response_id", "left_semi")


def all_links(
    listings: DataFrame,
    years=DEFAULT_YEARS,
    list_types=DEFAULT_LIST_TYPES,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Links of the chosen years and list types in collection order, numbered by ``comp_seq``.

    Order: position of the year in ``years``, of the type in ``list_types``,
    then page and anchor. Only the latest fetch of each listing page is parsed;
    the year and type filters reach the Parquet scan. ``comp_seq`` is a
    distributed zero-based rank.
    """
    years, list_types = list(years), list(list_types)
    chosen = listings.filter(F.col("year").isin(years) & F.col("list_type").isin(list_types))
    links = listing_links(latest_listings(chosen), base_url)
    year_pos = F.array_position(F.array(*[F.lit(y) for y in years]), F.col("year"))
    type_pos = F.array_position(F.array(*[F.lit(t) for t in list_types]), F.col("list_type"))
    keyed = links.select(
        year_pos.alias("_yp"), type_pos.alias("_tp"), "page_no", "anchor_idx",
        "url", "text", "year", F.col("list_type").alias("type"),
    )
    ranked = position_within(keyed, [], [F.col("_yp"), F.col("_tp"), F.col("page_no"), F.col("anchor_idx")])
    return ranked.select(F.col("position").cast("long").alias("comp_seq"), "url", "text", "year", "type")


def archived_keys(snapshots: DataFrame) -> DataFrame:
    """Distinct competition keys of archived URLs (URLs without a key contribute nothing)."""
    return (
        snapshots.filter(F.col("url").isNotNull())
        .select(arr_key(F.col("url")).alias("comp_key"))
        .filter(F.col("comp_key").isNotNull())
        .distinct()
    )


def new_competitions(links: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Links whose competition key is not archived; keyless links are always new.

    A left anti join on the key: a NULL key never matches, so those links stay.
    """
    keyed = links.withColumn("comp_key", arr_key(F.col("url")))
    return keyed.join(archived_keys(snapshots), "comp_key", "left_anti").drop("comp_key")
