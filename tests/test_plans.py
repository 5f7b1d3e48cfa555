"""Physical-plan properties: filters reach the scan, Python only where pages are parsed, no pair joins."""

import pytest

from scentlab.operators import filters, reports
from scentlab.plans import collect_jobs, report_jobs
from scentlab.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["overview", "cardinalities", "points_histogram", "time_bands", "points_by_time", "placement_by_start",
           "top_dogs", "top_dogs_by_class", "judge_report", "organizer_report", "competition_summary",
           "recent_searches_per_dog", "season_summary", "handler_report", "breed_report", "dog_points_matrix",
           "points_by_time_per_type", "placement_by_start_per_type", "judge_leniency", "handler_dog_pairs"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, data_root, name):
    plan = plan_of(getattr(report_jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


def test_search_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(report_jobs.top_dogs(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(search_type), EqualTo(search_type,total)]" in plan
    assert "ReadSchema: struct<search_type:string,dog_full_name:string,points:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_dog_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = plan_of(report_jobs.recent_searches_per_dog(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_page_parsing_uses_python(spark, data_root):
    plan = plan_of(collect_jobs.result_rows(spark, f"{data_root}/sf0.001"))
    assert plan.count("MapInArrow") == 2  # main pages, then section pages
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pages_are_chosen_before_their_markup_is_moved(spark, data_root):
    plan = plan_of(collect_jobs.latest_page_fetches(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan and "max_by(html" not in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_results_ignore_partitioning(spark, data_root, parts):
    p = tables.participant_results(spark, f"{data_root}/odd")
    base = sorted(reports.top_dogs(filters.filter_searches(p)).collect())
    again = sorted(reports.top_dogs(filters.filter_searches(p.repartition(parts))).collect())
    assert base == again
    base = sorted(map(tuple, reports.placement_by_start(filters.filter_searches(p)).collect()))
    again = sorted(map(tuple, reports.placement_by_start(filters.filter_searches(p.repartition(parts))).collect()))
    assert base == again
