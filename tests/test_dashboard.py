"""The dashboard's shared aggregate gives what each chart gives on its own."""

import json

import pytest
from pyspark.sql import functions as F

from scentlab.operators import dashboard, filters, reports
from scentlab.plans import composite
from scentlab.sources import tables


@pytest.mark.parametrize("folder,chosen", [("sf0.01", {"comp_class": "NW2"}), ("odd", {}), ("odd", {"comp_type": "no such type"})])
def test_charts_equal_those_of_the_rows(spark, data_root, folder, chosen):
    rows = filters.filter_searches(tables.participant_results(spark, f"{data_root}/{folder}"), **chosen)
    found = {}
    for r in sorted(dashboard.filtered_dashboard(rows).collect(), key=lambda r: r.position):
        found.setdefault(r.chart, []).append((r.x, r.label, r.value, r.n))
        assert r.position == len(found[r.chart]) - 1
    number = lambda x: None if x is None else float(x)

    def chart(df, order, x=None, label=None, value=None):
        return [(number(x and r[x]), label and r[label], number(value and r[value]), r.n) for r in sorted(df.collect(), key=lambda r: r[order])]

    expected = {
        "points_histogram": chart(reports.histogram(rows, "points"), "bin_start", x="bin_start"),
        "faults_histogram": chart(reports.histogram(rows, "faults"), "bin_start", x="bin_start"),
        "time_bands": chart(reports.time_bands(rows), "band_idx", label="band"),
        "points_by_time": chart(reports.points_by_time(rows), "bin_idx", x="lo", value="avg_points"),
        "placement_by_start": chart(reports.placement_by_start(rows), "start_bin", x="start_bin", value="avg_placement"),
        "top_dogs": chart(reports.top_dogs(rows), "rank", label="dog_full_name", value="avg_points"),
        "searches": [(None, None, None, rows.count())],
    }
    dogs = {}
    for r in rows.orderBy("batch_id", "comp_seq", "section_idx", "row_idx").select("dog_full_name").collect():
        dogs[r[0]] = dogs.get(r[0], 0) + 1
    expected["dog_choices"] = [(None, dog, None, n) for dog, n in dogs.items()]
    assert found == {name: rows for name, rows in expected.items() if rows}


def test_the_whole_run_reads_the_table_a_few_times(spark, data_root):
    run = composite.dashboard_report(spark, f"{data_root}/sf0.001")
    plan = run._jdf.queryExecution().executedPlan().toString()
    assert plan.count("participant_results.parquet") <= 5


def test_one_dog(spark, data_root):
    p = tables.participant_results(spark, f"{data_root}/sf0.001")
    dog = p.filter("dog_full_name <> ''").groupBy("dog_full_name").count().orderBy(F.desc("count"), "dog_full_name").first()[0]
    rows = p.filter(F.col("dog_full_name") == dog).collect()
    found = composite.dog_drilldown(spark, f"{data_root}/sf0.001", dog=dog).collect()
    assert [r.row for r in found if r.report == "dog_searches"] == ['{"searches":%d}' % len(rows)]
    assert sum(r.report == "dog_points_by_search" for r in found) == len({r.search_type for r in rows})
    assert sum(r.report == "recent_searches" for r in found) == min(10, len(rows))
