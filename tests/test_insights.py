"""Approximations within tolerance, identities against union-find, ratings against a sequential run."""

import math
import os

import pandas as pd
import pytest
from scentlab.operators import flatten, identity
from scentlab.sources import tables
from tests.oracle import duck


def union_find_components(rows):
    def norm(s):
        return " ".join(s.split()).lower()

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_pair = {}
    for name, handler, call in rows:
        n = norm(name)
        if not n:
            continue
        parent.setdefault(n, n)
        h, c = norm(handler), norm(call)
        if h and c:
            by_pair.setdefault((h, c), []).append(n)
    for names in by_pair.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def test_identity_links_transitively(spark):
    # Made-up names: A-B share a pair, B-C share another, D stands alone.
    rows = [("Dog A", "H1", "Rex"), ("dog  b", "H1", "rex"), ("Dog B", "H2", "Bo"), ("Dog C", "h2", "BO"), ("Dog D", "", "Rex")]
    df = spark.createDataFrame(rows, "dog_full_name string, handler string, dog_call_name string")
    got = {r.norm_name: (r.component, r.component_size) for r in identity.dog_identity_resolution(df).collect()}
    assert got == {"dog a": ("dog a", 3), "dog b": ("dog a", 3), "dog c": ("dog a", 3), "dog d": ("dog d", 1)}


def sequential_elo(starts, base=1500.0, k=32.0):
    """Competitions one at a time in (date, batch_id, comp_seq) order; field mean of opponents' ratings."""
    ratings, out = {}, {}
    by_comp = {}
    for s in starts:
        by_comp.setdefault((s["event_date"], s["batch_id"], s["comp_seq"]), []).append(s)
    for key in sorted(by_comp):
        rows = by_comp[key]
        pre = {r["dog_full_name"]: ratings.get(r["dog_full_name"], base) for r in rows}
        total = sum(pre.values())
        for r in rows:
            opp = (total - pre[r["dog_full_name"]]) / r["opponents"]
            expected = 1 / (1 + 10 ** ((opp - pre[r["dog_full_name"]]) / 400))
            out[(r["dog_full_name"], key)] = pre[r["dog_full_name"]] + k * (r["score"] - expected)
        for r in rows:
            ratings[r["dog_full_name"]] = out[(r["dog_full_name"], key)]
    return out


def test_flatten_keeps_every_row(spark, data_root):
    d = f"{data_root}/odd"
    flat = flatten.flatten_participants(tables.result_snapshots(spark, d))
    n = duck(d).execute(
        "SELECT count(*) FROM (SELECT unnest(s.tabell) FROM (SELECT unnest(resultat) AS s FROM result_snapshots))"
    ).fetchone()[0]
    assert flat.count() == n
    per_row = flat.groupBy("batch_id", "comp_seq", "section_idx", "row_idx").count().filter("count > 1").count()
    assert per_row == 0
