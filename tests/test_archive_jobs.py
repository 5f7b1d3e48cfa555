"""Archive jobs against DuckDB and plain Python; composite runs against the queries they combine."""

import json
import math
import re

import pytest
from scentlab.plans import composite, report_jobs
from tests.oracle import duck

FOLDERS = ["sf0.001", "odd"]

FLAT_SQL = """
WITH s AS (SELECT batch_id, datum, plats, typ, klass, arrangor, anordnare, unnest(resultat) AS sec,
                  generate_subscripts(resultat, 1) - 1 AS section_idx FROM result_snapshots),
r AS (SELECT *, unnest(sec.tabell) AS r, generate_subscripts(sec.tabell, 1) - 1 AS row_idx FROM s)
SELECT batch_id, CAST(section_idx AS INTEGER), CAST(row_idx AS INTEGER), coalesce(klass, ''), coalesce(datum, ''),
       coalesce(plats, ''), coalesce(typ, ''), coalesce(arrangor, ''), coalesce(anordnare, ''), coalesce(sec.sok, ''),
       coalesce(array_to_string(sec.domare, ', '), ''), coalesce(r.handler, ''), coalesce(r.dog_call_name, ''),
       coalesce(r.dog_full_name, ''), coalesce(r.dog_breed, ''), r.start_number, r.placement, r.points, r.faults, {last}
FROM r"""

NO_SEQ = ["batch_id", "section_idx", "row_idx", "comp_class", "comp_date", "location", "comp_type", "organizer",
          "coordinator", "search_type", "judges", "handler", "dog_call_name", "dog_full_name", "dog_breed",
          "start_number", "placement", "points", "faults"]


def _plain_decimal_parts(t):
    parts = t.replace(",", ".").split(":")
    return 1 <= len(parts) <= 3 and all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", p) for p in parts)


def blank(s):
    return s is None or s.strip() == ""


def snapshot_reasons(row):
    url, secs = row["url"], row["resultat"] or []
    reasons = []
    if blank(url):
        reasons.append("no_url")
    if url is None or "arr=" not in url:
        reasons.append("no_key")
    if not secs:
        reasons.append("no_sections")
    if any(s is None or not s["tabell"] for s in secs):
        reasons.append("empty_section")
    if any(s is None or blank(s["sok"]) for s in secs):
        reasons.append("no_search_type")
    times = [r["time"] for s in secs if s for r in (s["tabell"] or []) if r]
    if any(t is not None and t.strip() != "" and not _plain_decimal_parts(t) for t in times):
        reasons.append("bad_time")
    if all((row[c] or "") == "" for c in ("datum", "plats", "typ", "klass")):
        reasons.append("blank_metadata")
    return reasons


def test_dashboard_parts_equal_their_queries(spark, data_root):
    d = f"{data_root}/sf0.001"
    run = composite.dashboard_report(spark, d)
    for name, job in [("overview", report_jobs.overview), ("top_dogs", report_jobs.top_dogs),
                      ("time_bands", report_jobs.time_bands), ("placement_by_start", report_jobs.placement_by_start)]:
        part = sorted(json.dumps(json.loads(r.row), sort_keys=True) for r in run.filter(run.report == name).collect())
        alone = sorted(json.dumps(r.asDict(), sort_keys=True) for r in job(spark, d).collect())
        assert part == alone, name
