"""Collection flow on small tables built here: keys, carried search types, completeness, ingest.

All names, clubs and results below are made up for the tests.
"""

import datetime as dt
import json
import os

from scentlab import schemas
from scentlab.operators import flatten, listings
from scentlab.operators.pages import carry_search_types

BASE = "https://results.example"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def test_new_competitions_match_on_key(spark):
    links = spark.createDataFrame(
        [(0, "?page=showres&arr=7", "a", 2025, "alla"), (1, "?page=showres&arr=70", "b", 2025, "alla"),
         (2, "?page=showres&arr=70", "b", 2025, "alla"), (3, "/tavling/9", "c", 2025, "alla")],
        schemas.LINK,
    )
    archive = spark.createDataFrame([("x", f"{BASE}/?page=showres&arr=7&sok=0"), ("x", None)], "batch_id string, url string")
    got = sorted(r.comp_seq for r in listings.new_competitions(links, archive).collect())
    assert got == [1, 2, 3]


def test_carry_search_type_example(spark):
    rows = [(1, 0, False, "Resultat"), (1, 1, True, "Resultat total"), (1, 2, True, "Resultat Fordon"),
            (1, 3, False, "Sök"), (1, 4, True, "Resultat Inomhus")]
    df = spark.createDataFrame(rows, "comp_seq long, section_idx int, is_total boolean, last_h2 string")
    got = [r.search_type for r in carry_search_types(df).orderBy("section_idx").collect()]
    assert got == [None, "total", "total", "Fordon", "Fordon"]


# ----------------------------------------------------------------------------- rendered pages


def main_page(arr, sections):
    buttons = "\n".join(
        f"<button id=\"s{i}\" onclick=\"location='?page=showres&amp;arr={arr}&amp;sok={i}'\">Visa {label}</button>"
        for i, label in enumerate(sections)
    )
    return f"<html><body><ul class='meny'><li><a href='/'>Start</a></li></ul><div>{buttons}</div></body></html>"


def section_page(heading, judge_html, rows, total):
    p, f, t = ("Totalpoäng", "Totalfel", "Totaltid") if total else ("Poäng", "Fel", "Tid")
    items = "".join(
        f"<li><strong>Placering: {pl}</strong> <strong>{h} &amp; {call}</strong>\n"
        f"{p}: {pts} {f}: {flt} {t}: {tm} Startnr: {st}\nFörare: {h}\nHund: {dog}\nRas: {breed}\n</li>"
        for pl, h, call, pts, flt, tm, st, dog, breed in rows
    )
    return f"<html><body><h2>{heading}</h2>\n{judge_html}\n<ul class='resultat'>{items}</ul></body></html>"


ROWS_A = [(1, "Bo Ek", "Rex", 100, 0, "01:33,35", 2, "Ekens Rex", "Beagle"),
          (2, "Li Al", "Mira", 75, 3, "02:10,00", 1, "Alens Mira", "Pudel")]
ROWS_B = [(1, "Bo Ek", "Rex", 25, 0, "00:33,35", 2, "Ekens Rex", "Beagle"),
          (2, "Li Al", "Mira", 25, 1, "00:40,00", 1, "Alens Mira", "Pudel")]


def page_url(arr, sok=None):
    return f"{BASE}/?page=showres&arr={arr}" + ("" if sok is None else f"&sok={sok}")


def build_tables(spark):
    anchors = [
        ("?page=showres&amp;arr=1", "2025-02-01 Lund - TSM - NW2 Arrangör: Klubb A Anordnare: Klubb B"),
        ("?page=showres&amp;arr=2", "2025-02-02 Ås - TEM - NW1 Arrangör: Klubb C"),
        ("?page=showres&amp;arr=3", "2025-02-03 Bro TSM NW3"),
        ("?page=showres&amp;arr=4", "2025-02-04 Ed TSM NW3"),
        ("?page=showres&amp;arr=5", "2025-02-05 Ore TSM NW3"),
        ("/om", "Om"),
    ]
    body = "<table>" + "".join(f'<tr><td><a href="{h}">{t}</a></td></tr>' for h, t in anchors) + "</table>"
    listing = spark.createDataFrame(
        [(10, 2025, "alla", 0, T0, json.dumps({"body": body})), (11, 2025, "alla", 0, T0 - dt.timedelta(days=9), None)],
        schemas.LISTING_RESPONSE,
    )
    u = page_url
    pages = [
        (u(1), main_page(1, ["total", "Behållarsök"])),
        (u(1, 0), section_page("Resultat total", "<div class='domardiv'>Domare 1: Anna Berg</div>", ROWS_A, True)),
        (u(1, 1), section_page("Resultat Behållare", "<p>Domare: Cia Dahl</p>", ROWS_B, False)),
        (u(2), main_page(2, ["total", "Sök 1", "Sök 2"])),
        (u(2, 0), section_page("Resultat Inomhus", "<div class='domardiv'>Domare 1: Anna Berg Domare 2: Bo Ek</div>", ROWS_A, True)),
        (u(2, 1), section_page("Sök 1", "<p><b>Domare:</b> Cia Dahl</p>", ROWS_B, False)),
        (u(2, 2), section_page("Sök 2", "<p>Domare: Cia Dahl</p>", ROWS_B[:1], False)),
        (u(4), main_page(4, ["total", "Inomhussök"])),
        (u(4, 0), section_page("Resultat total", "", ROWS_A, True)),
    ]
    fetched = [(url, T0, 200, html) for url, html in pages]
    fetched += [(u(3), T0, 503, None), (u(4, 1), T0, 503, None), (u(1, 1), T0 - dt.timedelta(hours=5), 503, None)]
    fetched_df = spark.createDataFrame(fetched, schemas.FETCHED_PAGE)
    archive = spark.createDataFrame(
        [("20240101_000000", u(5, 0), "", "", "", "", "", "", [])], schemas.RESULT_SNAPSHOT
    )
    return listing, fetched_df, archive


def expected_rows():
    def rows(sec_idx, search_type, judges, data, meta):
        return [
            (*meta, search_type, judges, h, call, dog, breed, st, pl, pts, flt, sec_idx, i)
            for i, (pl, h, call, pts, flt, tm, st, dog, breed) in enumerate(data)
        ]

    m1 = ("NW2", "2025-02-01", "Lund", "TSM", "Klubb A", "Klubb B")
    m2 = ("NW1", "2025-02-02", "Ås", "TEM", "Klubb C", "")
    return sorted(
        rows(0, "total", "Anna Berg", ROWS_A, m1) + rows(1, "Behållare", "Cia Dahl", ROWS_B, m1)
        + rows(0, "total", "Anna Berg, Bo Ek", ROWS_A, m2) + rows(1, "Inomhus", "okänd", ROWS_B, m2)
        + rows(2, "Inomhus", "Cia Dahl", ROWS_B[:1], m2)
    )
