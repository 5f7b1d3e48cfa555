"""Page text where markup misleads. All pages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from scentlab.llm import html_extraction

MENU = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"
BODY = "<h1>Title</h1><p>the whole report</p>"


def extracted(spark, pages):
    rows = [(n, "https://a.example/", page) for n, page in enumerate(pages)]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


@pytest.mark.parametrize("page", [
    f"<body><form id='aspnetForm'>{MENU}<article>{BODY}</article><footer>&copy; the publisher</footer></form></body>",
    f"<body><form id='aspnetForm'>{MENU}<div class='x'>{BODY}</div></form></body>",
    f"<body><nav><ul><li><a href='/'>Home</a></li></ul><article>{BODY}</article></body>",
    f"<body>{MENU}<article>{BODY}</article><form><p>Write to us, we read every letter that reaches us</p></form></body>",
    f"<body>{MENU}<article>{BODY}</article><aside><article><p>A teaser much longer than the report of this page</p></article></aside></body>",
    f"<body>{MENU}<article>{BODY}<div class='comments'><article><p>A comment much longer than the report of this page</p></article></div></article></body>",
])
def test_elements_around_the_article_are_passed_over(spark, page):
    assert extracted(spark, [page]) == ["Title\n\nthe whole report"]


def test_names_inside_an_article_may_tell_its_subject(spark):
    def page(n):
        return (
            f"<html><body>{MENU}<article><div class='header'><h1>Title {n}</h1></div><p>report {n}</p>"
            f"<section class='social'><p>on social life {n}</p></section>"
            f"<div class='banner'><p>Now with more pages</p></div><div class='social'><a href='/s'>Post this</a></div></article></body></html>"
        )
    assert extracted(spark, [page(n) for n in range(4)]) == [f"Title {n}\n\nreport {n}\n\non social life {n}" for n in range(4)]


def test_words_on_every_page_belong_to_the_template(spark):
    def page(n, top="The Daily Example"):
        return f"<html><body><div class='top'><p>{top}</p></div><div class='a'><p>one {n}</p></div><div class='b'><p>two {n}</p></div></body></html>"
    assert extracted(spark, [page(n) for n in range(4)]) == [f"one {n}\n\ntwo {n}" for n in range(4)]
    assert extracted(spark, [page(0), page(1), page(2, "A headline")])[2] == "A headline\n\none 2\n\ntwo 2"
    assert extracted(spark, [page(0)] * 4) == ["The Daily Example\n\none 0\n\ntwo 0"] * 4


def test_large_hosts_are_dealt_over_tasks(spark, monkeypatch):
    rows = spark.range(300).select(
        F.col("id").alias("page_id"), F.lit("https://a.example/").alias("url"),
        F.format_string("<html><body><div class='top'><p>Daily</p></div><div class='x'><p>text %d</p></div></body></html>", "id").alias("html"),
    )
    monkeypatch.setattr(html_extraction, "BROADCAST_BYTES", 0)
    found = html_extraction.extract_text(rows)
    assert {r.page_id: r.text for r in found.collect()} == {n: f"text {n}" for n in range(300)}
    placed = rows.withColumn("_host", F.lit("h"))
    parts = html_extraction.with_templates(placed, spark.createDataFrame([("h", "s")], "_host string, _slot string"))
    assert parts.columns == ["_host", "page_id", "url", "html", "_slot"] and parts.filter("_slot = 's'").count() == 300


@pytest.mark.parametrize("markup", ["<ul>" * 50_000 + "end", "<p>x" * 100_000, "<div></ul>" * 50_000 + "end"])
def test_elements_without_an_end_take_time_in_proportion(markup):
    page = html_extraction.Page(markup)
    assert page.text("").endswith("end" if "end" in markup else "x") and sum(len(path) for path in page.tokens) < 100_000
