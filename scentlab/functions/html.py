"""Select the few HTML elements the extraction rules read, as typed Spark columns.

Pages are markup strings in a table. Spark's ``xpath`` functions need
well-formed XML and regular expressions cannot follow nesting, so one
``mapInArrow`` stage parses each page with the standard library's
``html.parser`` and emits only what the rules need:

* ``anchors``  - every ``<a>`` with an ``href``: the href and its text nodes,
  each stripped, empty ones dropped, joined by one space;
* ``buttons``  - every ``<button>`` with an ``onclick``: stripped text, onclick, id;
* ``last_h2``  - descendant text of the last ``<h2>``;
* ``domardiv`` - descendant text of the first ``<div>`` of class ``domardiv``;
* ``judge_p``  - text of the first ``<p>`` whose only content is one text
  string containing ``Domare``;
* ``items``    - every descendant ``<li>`` of the first ``<ul>`` with its text
  and the texts of its ``<strong>`` elements; NULL when there is no ``<ul>``.

Texts are entity-decoded descendant text with nothing added between elements
(``<br>`` adds no newline). Unclosed elements end at the end of the page; an
end tag with no open element of that name is ignored. Everything after this
stage - the rules for links, subpages, judges and result rows - is native
column expressions, so only this stage runs in Python.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ANCHOR = T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])
BUTTON = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("onclick", T.StringType()),
    T.StructField("id", T.StringType()),
])
ITEM = T.StructType([T.StructField("text", T.StringType()), T.StructField("strongs", T.ArrayType(T.StringType()))])
ELEMENTS = T.StructType([
    T.StructField("anchors", T.ArrayType(ANCHOR)),
    T.StructField("buttons", T.ArrayType(BUTTON)),
    T.StructField("last_h2", T.StringType()),
    T.StructField("domardiv", T.StringType()),
    T.StructField("judge_p", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

# The parser travels to Python workers by value, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
SKIPPED_TEXT_TAGS = frozenset(["script", "style", "template"])
PAGES_AT_ONCE = 64


class _Capture:
    """The text nodes seen while an element is open: a stretch of the page's list of them, which holds each once."""

    __slots__ = ("page", "start", "end")

    def __init__(self, page: list[str]) -> None:
        self.page = page
        self.start = len(page)
        self.end: int | None = None

    @property
    def nodes(self) -> list[str]:
        return self.page[self.start : self.end]

    def text(self) -> str:
        return "".join(self.nodes)


class _Open:
    """An open element and the captures that end with it."""

    __slots__ = ("tag", "captures", "children", "only_text", "li_item", "ul_root")

    def __init__(self, tag: str) -> None:
        self.tag = tag
        self.captures: list[_Capture] = []
        self.children = 0
        self.only_text = True
        self.li_item = None
        self.ul_root = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Open] = []
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.anchors: list[tuple[str, _Capture]] = []
        self.buttons: list[tuple[_Capture, str, str]] = []
        self.h2s: list[_Capture] = []
        self.domardiv: _Capture | None = None
        self.paragraphs: list[tuple[_Capture, _Open]] = []
        self.first_ul_seen = False
        self.ul_depth = 0
        self.items: list[tuple[_Capture, list[_Capture]]] | None = None
        self.open_items: list[list[_Capture]] = []
        self.skip_text = 0
        self.pieces: list[str] = []  # of the text node being read

    # -- helpers
    def _start_capture(self, node: _Open) -> _Capture:
        cap = _Capture(self.texts)
        node.captures.append(cap)
        return cap

    def _close(self, node: _Open) -> None:
        self.open_tags[node.tag] -= 1
        for cap in node.captures:
            cap.end = len(self.texts)
        if node.li_item is not None:
            self.open_items.pop()  # items close last in, first out
        if node.ul_root:
            self.ul_depth = 0
        if node.tag in SKIPPED_TEXT_TAGS:
            self.skip_text -= 1

    # -- parser callbacks
    def handle_starttag(self, tag, attrs):
        self._end_text()
        if self.stack:
            parent = self.stack[-1]
            parent.children += 1
            parent.only_text = False
        if tag in VOID_TAGS:
            return
        node = _Open(tag)
        a = dict(attrs)
        if tag == "a" and "href" in a:
            self.anchors.append((a["href"] if a["href"] is not None else "", self._start_capture(node)))
        elif tag == "button" and "onclick" in a:
            self.buttons.append((self._start_capture(node), a["onclick"] or "", a.get("id") or ""))
        elif tag == "h2":
            self.h2s.append(self._start_capture(node))
        elif tag == "div" and self.domardiv is None and "domardiv" in (a.get("class") or "").split():
            self.domardiv = self._start_capture(node)
        elif tag == "p":
            self.paragraphs.append((self._start_capture(node), node))
        elif tag == "ul" and not self.first_ul_seen:
            self.first_ul_seen = True
            self.items = []
            node.ul_root = True
            self.ul_depth = 1
        if self.ul_depth and tag == "li":
            strongs: list[_Capture] = []
            self.items.append((self._start_capture(node), strongs))
            node.li_item = strongs
            self.open_items.append(strongs)
        elif self.ul_depth and tag == "strong" and self.open_items:
            cap = self._start_capture(node)
            for strongs in self.open_items:
                strongs.append(cap)
        if tag in SKIPPED_TEXT_TAGS:
            self.skip_text += 1
        self.stack.append(node)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._end_text()
        if not self.open_tags[tag]:
            return
        while self.stack[-1].tag != tag:
            self._close(self.stack.pop())
        self._close(self.stack.pop())

    def handle_comment(self, data):
        self._end_text()

    def handle_data(self, data):
        self.pieces.append(data)

    def _end_text(self) -> None:
        """The parser hands over text in pieces, for example around a bare ``<``; up to the next tag it is one node."""
        if not self.pieces:
            return
        data = "".join(self.pieces)
        self.pieces = []
        if self.stack:
            self.stack[-1].children += 1
        if self.skip_text:
            return
        self.texts.append(data)

    def finish(self) -> dict:
        self.close()
        self._end_text()
        while self.stack:
            self._close(self.stack.pop())
        judge_p = None
        for cap, node in self.paragraphs:
            if node.only_text and node.children == 1 and cap.end - cap.start == 1 and "Domare" in cap.nodes[0]:
                judge_p = cap.nodes[0]
                break
        return {
            "anchors": [
                {"href": href, "text": " ".join(s for s in (n.strip() for n in cap.nodes) if s)}
                for href, cap in self.anchors
            ],
            "buttons": [{"text": cap.text().strip(), "onclick": onclick, "id": bid} for cap, onclick, bid in self.buttons],
            "last_h2": self.h2s[-1].text() if self.h2s else None,
            "domardiv": self.domardiv.text() if self.domardiv is not None else None,
            "judge_p": judge_p,
            "items": None
            if self.items is None
            else [{"text": cap.text(), "strongs": [s.text() for s in strongs]} for cap, strongs in self.items],
        }


def parse_page(html: str | None) -> dict | None:
    """Elements of one page (see the module docstring); None for a missing page."""
    if html is None:
        return None
    parser = _PageParser()
    parser.feed(html)
    return parser.finish()


def in_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut to ``PAGES_AT_ONCE`` rows: a parsed page takes many times the memory of its markup."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def page_elements(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Parse ``html_col`` of every row into an ``elements`` struct column.

    ``keep`` lists the columns carried through (default: all but the markup).
    Filter the pages first: Catalyst cannot push predicates through this
    Python stage, so only the pages a job needs should reach it.
    """
    keep = [c for c in (keep or pages.columns) if c != html_col]
    src = pages.select(*keep, html_col)
    out_schema = T.StructType([src.schema[c] for c in keep] + [T.StructField("elements", ELEMENTS)])
    arrow_type = to_arrow_type(ELEMENTS)
    n_keep = len(keep)

    def parse_batches(batches):
        for batch in in_pieces(batches):
            parsed = pa.array([parse_page(h) for h in batch.column(n_keep).to_pylist()], type=arrow_type)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(n_keep)] + [parsed], names=keep + ["elements"]
            )

    return src.mapInArrow(parse_batches, out_schema)
