"""The fetch log, competition main pages and their result subpages.

``fetched_pages`` is a log: a URL may be fetched many times, failures have
NULL markup. Jobs first reduce it to the current page per URL, then parse only
the pages they need (Catalyst cannot push filters through the HTML stage, so
every job narrows its pages with joins before parsing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlab.functions.html import page_elements
from scentlab.functions.text import is_blank, last_token
from scentlab.operators import sections
from scentlab.operators.listings import BASE_URL

SECTION_MARK = "sok="


def _fetch_summary(fetched: DataFrame, keys: list[str]) -> DataFrame:
    """Per URL its fetch counts and times, and which fetch has its current page. No markup leaves a task."""
    ok_at = F.when(F.col("html").isNotNull(), F.col("fetched_at"))
    return fetched.groupBy(*keys).agg(
        F.max(ok_at).alias("_ok_at"),
        F.max_by(F.xxhash64("html"), ok_at).alias("_page"),
        F.max("fetched_at").alias("_any_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("html").isNull()).alias("failures"),
    )


def _with_markup(chosen: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetch only the markup of the chosen fetches; copies of a fetch count once."""
    markup = fetched.filter(F.col("html").isNotNull()).select(
        "url", F.col("fetched_at").alias("_ok_at"), F.xxhash64("html").alias("_page"), "html"
    )
    return chosen.join(markup, ["url", "_ok_at", "_page"]).distinct()


def latest_page_fetches(fetched: DataFrame) -> DataFrame:
    """One row per URL: its latest successful fetch, or a failure marker.

    The winning fetch is chosen by URL and time first; the markup is joined to the winners afterwards, so pages
    that lost are never shuffled and no page is sorted by an aggregate.
    """
    summary = _fetch_summary(fetched, ["url"])
    ok = _with_markup(summary.filter(F.col("_ok_at").isNotNull()), fetched)
    failed = summary.filter(F.col("_ok_at").isNull())
    columns = ["attempts", "failures"]
    return ok.select("url", F.lit(True).alias("ok"), F.col("_ok_at").alias("fetched_at"), "html", *columns).unionByName(
        failed.select("url", F.lit(False).alias("ok"), F.col("_any_at").alias("fetched_at"), F.lit(None).cast("string").alias("html"), *columns)
    )


def fetched_ok(fetched: DataFrame) -> DataFrame:
    """(url, ok): whether some fetch of the URL has markup. The markup itself never enters the shuffle."""
    return fetched.groupBy("url").agg((F.count("html") > 0).alias("ok"))


def current_pages(fetched: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(url, html) of every URL with a successful fetch, from its latest such fetch.

    ``wanted`` narrows the result to its ``url`` values, each given once, and its other columns are added.
    """
    extra = [] if wanted is None else [c for c in wanted.columns if c != "url"]
    among = fetched if wanted is None else fetched.join(wanted, "url")
    chosen = _fetch_summary(among, ["url", *extra]).filter(F.col("_ok_at").isNotNull()).select("url", *extra, "_ok_at", "_page")
    return _with_markup(chosen, fetched).select("url", *extra, "html")


def resolve_target(target: Column, base_url: str = BASE_URL) -> Column:
    """Subpage targets: ``http...`` kept, ``/...`` gets the site, anything else ``site/``."""
    return (
        F.when(target.startswith("http"), target)
        .when(target.startswith("/"), F.concat(F.lit(base_url), target))
        .otherwise(F.concat(F.lit(base_url + "/"), target))
    )


def _target(button: Column) -> Column:
    """The first ``location='T'`` target of a button's onclick; '' when there is none."""
    return F.regexp_extract(button["onclick"], r"location='([^']+)'", 1)


def subpages_of(buttons: Column, base_url: str = BASE_URL) -> Column:
    """Result subpages from a page's buttons: text contains ``Visa`` and onclick holds ``location='T'``."""
    kept = F.filter(buttons, lambda b: b["text"].contains("Visa") & (_target(b) != ""))
    return F.transform(
        kept,
        lambda b: F.struct(
            resolve_target(_target(b), base_url).alias("url"),
            b["text"].alias("type"),
            b["id"].alias("button_id"),
            b["onclick"].alias("onclick"),
        ),
    )


def subpage_manifests(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """For each main page (url without ``sok=``) with a successful fetch, its subpages in button order."""
    mains = current_pages(pages).filter(~F.col("url").contains(SECTION_MARK))
    parsed = page_elements(mains.withColumnRenamed("url", "main_url"))
    return parsed.select(
        "main_url",
        subpages_of(F.col("elements.buttons"), base_url).alias("subpages"),
    ).withColumn("n_subpages", F.size("subpages"))


def section_pages(manifests: DataFrame) -> DataFrame:
    """Distinct subpage URLs with the button text that leads to them (one row per URL)."""
    return (
        manifests.select(F.explode("subpages").alias("sp"))
        .select(F.col("sp.url").alias("url"), F.col("sp.type").alias("button_text"))
        .groupBy("url")
        .agg(F.min("button_text").alias("button_text"))
    )


def failed_fetch_report(fetched: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Competitions whose pages could not all be fetched, with the missing subpages in order.

    Fetch status per URL is an aggregate without the markup; only main pages
    are reduced to their latest markup and parsed.
    """
    status_all = fetched_ok(fetched)
    mains = status_all.filter(~F.col("url").contains(SECTION_MARK))
    main_pages = current_pages(fetched.filter(~F.col("url").contains(SECTION_MARK)))
    parsed = page_elements(main_pages.select(F.col("url").alias("main_url"), "html"))
    subs = parsed.select("main_url", subpages_of(F.col("elements.buttons"), base_url).alias("subpages"))
    with_subs = mains.select(F.col("url").alias("main_url"), F.col("ok").alias("main_ok")).join(subs, "main_url", "left")
    # One pass: every subpage (or one empty row) with its fetch status, folded back per competition.
    exploded = with_subs.select("main_url", "main_ok", F.posexplode_outer("subpages").alias("pos", "sp"))
    status = status_all.select(F.col("url").alias("_u"), F.col("ok").alias("_ok"))
    joined = exploded.join(status, exploded["sp.url"] == status["_u"], "left")
    missing_item = F.when(F.col("sp").isNotNull() & ~F.coalesce(F.col("_ok"), F.lit(False)),
                          F.struct("pos", F.col("sp.url").alias("url")))
    report = joined.groupBy("main_url").agg(
        F.bool_or("main_ok").alias("main_ok"),
        F.count("sp").cast("int").alias("n_subpages"),
        F.array_sort(F.collect_list(missing_item)).alias("_m"),
    ).select("main_url", "main_ok", "n_subpages", F.transform("_m", lambda m: m["url"]).alias("missing"))
    return report.filter(~F.col("main_ok") | (F.col("n_subpages") == 0) | (F.size("missing") > 0))


def is_total_button(button_text: Column) -> Column:
    return F.coalesce(last_token(button_text) == "total", F.lit(False))


def heading_candidate(is_total: Column, last_h2: Column) -> Column:
    """Search type named by a total page's last heading (last token, unless ``total``)."""
    tok = last_token(last_h2)
    return F.when(is_total & tok.isNotNull() & (tok != "total"), tok)


def carry_search_types(sections: DataFrame) -> DataFrame:
    """Label sections of TEM competitions with the type named on an earlier total page.

    ``sections`` has comp_seq, section_idx, is_total and last_h2. The label is
    the first candidate among earlier sections of the same competition, else
    ``total`` for a total section. The window is partitioned by competition,
    which holds a handful of sections.
    """
    w = Window.partitionBy("comp_seq").orderBy("section_idx").rowsBetween(Window.unboundedPreceding, -1)
    cand = heading_candidate(F.col("is_total"), F.col("last_h2"))
    carried = F.first(cand, ignorenulls=True).over(w)
    consulted = F.col("is_total") & carried.isNull()
    return sections.withColumn("search_type", F.coalesce(carried, F.when(F.col("is_total"), F.lit("total")))).withColumn(
        "blank_heading_consulted", consulted & F.col("last_h2").isNotNull() & is_blank(F.col("last_h2"))
    )


def page_format_drift(fetched: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Per month of fetching and thing read from the pages: how many pages or items were checked, and in how many it was found.

    Every page is parsed once where it is read and reduced to a few counts; copies of a fetch are dropped after that.
    """
    pages = page_elements(fetched.filter(F.col("html").isNotNull()).select("url", "fetched_at", "html"))
    is_section = F.col("url").contains(SECTION_MARK)
    found = lambda name, checked, hits: F.struct(F.lit(name).alias("field"), checked.cast("long").alias("checked"), hits.cast("long").alias("found"))
    once = lambda name, hit: found(name, F.lit(1), F.coalesce(hit, F.lit(False)).cast("int"))
    judges = F.concat(sections.total_judges(F.col("elements.domardiv")), sections.search_judges(F.col("elements.judge_p")))
    items = F.transform(F.coalesce("elements.items", F.array().cast(pages.schema["elements"].dataType["items"].dataType)), lambda i: F.struct(*sections.item_fields(i)))
    read = pages.select(
        "url", "fetched_at",
        F.when(is_section, F.array(once("heading", F.col("elements.last_h2").isNotNull()), once("list", F.col("elements.items").isNotNull()),
                                   once("judges", F.exists(judges, lambda j: ~j.isin(sections.UNKNOWN_JUDGE, "")))))
        .otherwise(F.array(once("buttons", F.size(subpages_of(F.col("elements.buttons"), base_url)) > 0))).alias("page"),
        F.when(is_section, items).alias("items"),
    )
    filled = lambda c: F.size(F.filter("items", lambda i: F.coalesce(i[c].cast("string"), F.lit("")) != ""))
    per_item = F.array(*[found(c, F.size("items"), filled(c)) for c in sections.RESULT_ROW_COLUMNS])
    counts = read.select("url", "fetched_at", F.when(is_section, F.concat("page", per_item)).otherwise(F.col("page")).alias("counts"))
    month = F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM").alias("month")
    return (
        counts.dropDuplicates(["url", "fetched_at"])
        .select(month, F.explode("counts").alias("c"))
        .groupBy("month", "c.field")
        .agg(F.sum("c.checked").alias("checked"), F.sum("c.found").alias("found"))
        .filter(F.col("checked") > 0)
    )
