"""Main text of web pages by template deduction over the pages of a host.

A page's markup tokens are its container elements, told apart by the path of containers around them, and what
each of them says. Tokens that occur equally often on every page of a host form an equivalence class. A class
is valid if it has at least two containers and is on at least half of the host's pages; the valid classes nest into
the host's template, and what lies between their tokens fills its slots. The article is the innermost slot that
holds all running text of the template's containers. On a page with running text outside the slot, the slot is
widened to the container around both.

Running text is headings and text that is not mostly links. What a container outside <article> and <main> says
is in the container's own class if every page has the same words there. It then belongs to the template, not to the article.

Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out wherever they stand, with two exceptions.
An element that holds most of the article itself, such as a form around the whole page or a menu without an end
tag, is passed over. And a name such as "header" or "social" inside an article may tell its subject, so there only
links and what the template says are left out.

Occurrence vectors are compared by sums of hashes over the pages, so no host is gathered in one task. Pages stay in
the tasks that read them while the templates are small enough to be sent there; otherwise every host is dealt over
several tasks. A null or empty page gives an empty text, as does one without text. Pages with a null address are
treated as one host. Repeated pages get equal results.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.texts import add_columns, read_table
from scentlab.session import materialize

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])(?!(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table blockquote figure details dialog".split())
# Elements that end a block of text; all others stand inside one.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr figcaption address summary fieldset legend center".split())
# Elements, and words in class names, ids and roles, of what surrounds an article.
ASIDE_TAGS = frozenset("nav header footer aside form dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs header masthead footer "
    "sidebar aside widget related recommended comment comments disqus reply replies respond cookie cookies consent gdpr notice popup modal overlay "
    "newsletter subscribe signup login share sharing social search form pagination pager complementary contentinfo dialog".split()
)
# Those of the names that inside an article may belong to its heading or its subject.
SUBJECT_NAMES = frozenset("banner header masthead navigation promotion search social".split())
# Elements whose content is no text of the page. Without an end tag they hide nothing.
HIDDEN = frozenset("noscript template svg select button object".split())
SUPPORT = 0.5
# Pages of a host from which on equal words on all of them are taken for the template's.
FIXED_PAGES = 3
# Containers nested deeper count as part of the one at this depth.
MAX_DEPTH = 64
# Templates up to this size in all are sent to every task; larger ones are joined, each host dealt over this many keys.
BROADCAST_BYTES = 32 << 20
HOST_PARTS = 32


def visible_parts(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """The text outside hidden elements in pieces, each with the token that follows it."""
    tokens = list(TOKEN.finditer(markup))
    ends, opened = {}, defaultdict(list)
    for number, token in enumerate(tokens):
        tag = (token["tag"] or "").lower()
        if tag in HIDDEN:
            if not token["end"]:
                if not (tag == "svg" and token["attributes"].endswith("/")):
                    opened[tag].append(number)
            elif opened[tag]:
                ends[opened[tag].pop()] = number
    number = at = 0
    while number < len(tokens):
        yield markup[at : tokens[number].start()], tokens[number]
        number = ends.get(number, number)
        at = tokens[number].end()
        number += 1
    yield markup[at:], None


class Container(NamedTuple):
    """An open element; ``beside`` numbers the innermost element around it that is beside the article, -1 for none."""

    tag: str
    path: str
    depth: int
    beside: int
    in_article: bool
    by_subject: bool


@dataclass
class Beside:
    """An element beside the article, and how much running text it holds, inside <article> and <main> and in all."""

    around: int
    may_wrap: bool  # a form, or an element without an end tag
    article: int = 0
    total: int = 0


OUTSIDE = Container("", "", 0, -1, False, False)


class Page:
    """Blocks of text with the container each is in, and the container tokens, of one page."""

    def __init__(self, markup: str | None):
        self._blocks: list[tuple[Container, str, bool]] = []
        self._containers: list[Container] = []
        self._beside: list[Beside] = []
        self._stack: list[Container] = [OUTSIDE]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._heading = self._link = False
        self._linked = 0
        for text, token in visible_parts(markup or ""):
            self._add(text)
            if token is None:
                break
            tag = (token["tag"] or "").lower()
            if tag in BLOCKS:
                self._end_block()
                self._heading = tag == "h1" and not token["end"]
                if tag in CONTAINERS:
                    self._close(tag) if token["end"] else self._open(tag, token["attributes"])
            elif tag == "br":
                self._text.append(" ")
            elif tag == "a":
                self._link = not token["end"]
        self._end_block()

        passed = self._passed_over()
        # Container path, text, is running text; of what an article's subject may have named, only running text.
        self.blocks = [(c.path, text, runs) for c, text, runs in self._blocks if passed[c.beside] and (runs or not c.by_subject)]
        self.tokens = Counter(c.path for c in self._containers if passed[c.beside])
        self.by_subject = {c.path for c in self._containers if c.by_subject}

    def _add(self, text: str) -> None:
        self._text.append(text)
        if self._link:
            self._linked += len(text)

    def _open(self, tag: str, attributes: str) -> None:
        names = sorted({re.sub(r"[^a-z]+", "-", n).strip("-") for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()})
        around = self._stack[-1]
        is_main = tag in ("main", "article")
        by_tag = tag in ASIDE_TAGS and not (tag == "header" and around.in_article)
        by_name = [] if is_main or tag in ("html", "body") or (tag == "header" and around.in_article) else [
            parts for parts in (name.split("-") for name in names if name) if ASIDE_NAMES.issuperset(parts)
        ]
        by_subject = around.in_article and bool(by_name) and all(SUBJECT_NAMES.issuperset(parts) for parts in by_name)
        beside = around.beside
        if by_tag or (by_name and not by_subject):
            self._beside.append(Beside(beside, by_tag))
            beside = len(self._beside) - 1
        path = f"{around.path}/{'.'.join([tag, *names])}" if around.depth < MAX_DEPTH else around.path
        opened = Container(tag, path, around.depth + 1, beside, around.in_article or is_main, around.by_subject or by_subject)
        self._stack.append(opened)
        self._containers.append(opened)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                if closed.beside != self._stack[-1].beside and tag != "form":
                    self._beside[closed.beside].may_wrap = False
                return

    def _end_block(self) -> None:
        markup = "".join(self._text)
        text = " ".join(html.unescape(markup).split())
        if text:
            self._blocks.append((self._stack[-1], text, self._heading or 2 * self._linked <= len(markup)))
        self._text, self._link, self._linked = [], False, 0

    def _passed_over(self) -> list[bool]:
        """Of every element beside the article, whether it holds most of the article, so that its text counts; last, True for none."""
        article = total = 0
        for container, text, runs in self._blocks:
            if runs:
                inside = len(text) if container.in_article else 0
                article, total = article + inside, total + len(text)
                if container.beside >= 0:
                    self._beside[container.beside].article += inside
                    self._beside[container.beside].total += len(text)
        passed = [False] * len(self._beside) + [True]
        for element in reversed(self._beside):  # inner ones first
            if element.around >= 0:
                self._beside[element.around].article += element.article
                self._beside[element.around].total += element.total
        for number, element in enumerate(self._beside):
            most = 2 * element.article >= article and 2 * element.total > total
            passed[number] = element.may_wrap and most and passed[element.around]
        return passed

    def text(self, slot: str, fixed: frozenset[str] = frozenset()) -> str:
        """The text in the slot, widened until it holds all running text but that of the ``fixed`` containers."""
        own = [(path, text, running) for path, text, running in self.blocks if path not in fixed]
        wide = slot
        while wide and not all(within(path, wide) for path, _, running in own if running):
            wide = wide.rpartition("/")[0]
        inside = [text for path, text, _ in own if within(path, wide)]
        return "\n\n".join(inside or [text for _, text, _ in self.blocks])


def within(path: str, slot: str) -> bool:
    return not slot or path == slot or path.startswith(slot + "/")


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """(host, slot, fixed) of pages (host, page, html): the paths of the article slot and of containers with fixed text."""
    schema = "host string, page long, path string, n long, running boolean, said long, by_subject boolean"

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for of_host, number, markup in zip(frame["host"], frame["page"], frame["html"]):
                page = Page(markup)
                said, running = defaultdict(list), set()
                for path, text, runs in page.blocks:
                    said[path].append(text)
                    if runs:
                        running.add(path)
                rows += [
                    (of_host, number, p, n, p in running, zlib.crc32("\n".join(said[p]).encode("utf-8", "replace")), p in page.by_subject)
                    for p, n in page.tokens.items()
                ]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "n", "running", "said", "by_subject"])

    vector = F.sum(F.xxhash64("page", "n").cast("decimal(38,0)"))
    found = pages.mapInPandas(tokens, schema).groupBy("host", "path").agg(
        vector.alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"), F.max("running").alias("running"),
        (F.min("said") == F.max("said")).alias("same"), F.max("by_subject").alias("by_subject"),
    )
    # Tokens of one class share their vector and so their pages.
    whole = Window.partitionBy("host")
    found = found.withColumn("all_pages", F.max("pages").over(whole)).filter(F.col("pages") >= SUPPORT * F.col("all_pages"))
    fixed = F.col("running") & F.col("same") & (F.col("pages") >= FIXED_PAGES) & (F.col("by_subject") | ~F.col("path").rlike(r"/(article|main)(\.|/|$)"))
    inner = F.concat("path", F.lit("/"))
    found = found.withColumns({"fixed": fixed, "inner": inner, "class_size": F.count(F.lit(1)).over(Window.partitionBy("host", "vector"))})
    # What the first and the last path in order begin with, all paths between them begin with too.
    article = F.when(F.col("running") & ~F.col("fixed"), F.col("inner"))
    found = found.withColumns({"first": F.min(article).over(whole), "last": F.max(article).over(whole)})
    is_slot = (F.col("class_size") > 1) & (F.col("most") == 1) & F.col("first").startswith(F.col("inner")) & F.col("last").startswith(F.col("inner"))
    innermost = F.when(is_slot, F.struct(F.size(F.split("path", "/")), "path"))
    return found.groupBy("host").agg(
        F.max_by("path", innermost).alias("slot"), F.array_join(F.collect_list(F.when(F.col("fixed"), F.col("path"))), " ").alias("fixed")
    )


def with_templates(placed: DataFrame, found: DataFrame) -> DataFrame:
    """Pages with the template of their host, both having _host; no task gets all pages of a large host."""
    size = found.select(F.sum(F.octet_length("_host") + F.octet_length("_slot") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return placed.join(F.broadcast(found), "_host", "left")
    dealt = placed.withColumn("_part", F.pmod(F.xxhash64(*placed.columns), F.lit(HOST_PARTS)).cast("int"))
    parts = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return dealt.join(parts, ["_host", "_part"], "left").drop("_part")


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add text, the article's blocks separated by an empty line."""
    placed = pages.withColumn("_host", host(F.col(url_column)))
    tokens = placed.select(F.col("_host").alias("host"), F.xxhash64(url_column, html_column).alias("page"), F.col(html_column).alias("html"))
    template = F.concat_ws(" ", F.coalesce("slot", F.lit("")), "fixed")
    slots = materialize(templates(tokens).select(F.col("host").alias("_host"), template.alias("_slot")), "page-templates")
    joined = with_templates(placed, slots).withColumn("_page", F.concat(F.coalesce("_slot", F.lit("")), F.lit("\0"), F.coalesce(html_column, F.lit(""))))

    def text(column: pa.Array) -> list[list[str]]:
        found = []
        for value in column:
            template, _, markup = value.as_py().partition("\0")
            slot, *fixed = template.split(" ")
            found.append(Page(markup).text(slot, frozenset(fixed)))
        return [found]

    return add_columns(joined, "_page", text, T.StructType([T.StructField("text", T.StringType())])).drop("_host", "_slot", "_page")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
