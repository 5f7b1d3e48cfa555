"""Learning curve, score check, strengths, cleaning and backfilling against plain Python versions of their rules."""

import collections
import re

import pytest

from scentlab import schemas
from scentlab.operators import cleaning, flatten, performance
from scentlab.sources import tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def mean(values):
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values) / len(values)) if values else None


def squash(text):
    return " ".join(text.split())


@FOLDERS
def test_total_score_check(spark, data_root, folder):
    p = tables.participant_results(spark, f"{data_root}/{folder}")
    rows = {tuple(r): r for r in p.collect()}.values()
    sections, dogs = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        if r.search_type != "total":
            sections[r.batch_id, r.comp_seq].add(r.section_idx)
        if squash(r.dog_full_name):
            dogs[r.batch_id, r.comp_seq, squash(r.dog_full_name).lower()].append(r)
    expected = {}
    for key, own in dogs.items():
        total, searches = [r for r in own if r.search_type == "total"], [r for r in own if r.search_type != "total"]
        if total:
            complete = searches and len(searches) == len(total) * len(sections[key[:2]])
            diffs = [None] * 3
            for n, c in enumerate(("points", "faults", "time_s")):
                if complete and all(r[c] is not None for r in own):
                    diffs[n] = sum(r[c] for r in total) - sum(r[c] for r in searches)
            expected[key] = (len(total), len(searches), *diffs[:2], diffs[2] if diffs[2] is None else pytest.approx(diffs[2], abs=0.006))
    found = {tuple(r[:3]): tuple(r[3:]) for r in performance.total_score_check(p).collect()}
    assert found == expected and any(e[2] == 0 for e in expected.values())


def participant(batch, points=None, faults=None, handler="Anna Ek", row=0):
    """A made-up total row of competition 1 in a batch."""
    return (batch, 1, 0, row, "NW1", "2024-05-01", "Lund", "TEM", "Klubben", "Klubben", "total", "Bo Alm", handler, "Rex", "Rex av Ek", "Tax", 1, 1, points, faults, 9.5)


def test_a_value_in_another_column_makes_another_competition(spark):
    rows = [participant("a", faults=5), participant("b", points=5), participant("c", points=5), participant("c", points=5)]
    kept = flatten.dedupe_participants(spark.createDataFrame(rows, schemas.PARTICIPANT))
    assert sorted(r.batch_id for r in kept.collect()) == ["a", "b"]


def test_whole_rows_are_shuffled_once(spark):
    kept = flatten.dedupe_participants(spark.createDataFrame([participant("a"), participant("a"), participant("a", row=1)], schemas.PARTICIPANT))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(") == 1 and "hashpartitioning(" not in plan
    assert sorted(r.row_idx for r in kept.collect()) == [0, 1]


def test_repeats_are_told_apart_by_columns_that_are_not_asked_for(spark):
    rows = [participant("a"), participant("a"), participant("a", handler="Bo Ek")]
    kept = flatten.dedupe_participants(spark.createDataFrame(rows, schemas.PARTICIPANT), ["batch_id", "points"])
    assert [tuple(r) for r in kept.collect()] == [("a", None)] * 2


def test_score_check_shuffles_few_columns(spark):
    rows = spark.createDataFrame([participant("a", points=5), participant("a", points=5)], schemas.PARTICIPANT)
    checked = performance.total_score_check(rows)
    shuffles = [line for line in checked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert len(shuffles) == 1 and "norm_name" in shuffles[0]
    assert [r.total_rows for r in checked.collect()] == [1]
