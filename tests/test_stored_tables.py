"""Stored tables: empty input, column types, reruns, and files that are cut off. All names are made up."""

import json
import os

from pyspark.sql import functions as F
from scentlab.operators import approx, flatten
from scentlab.operators.components import connected_components
from scentlab.operators.reports import histogram
from scentlab.plans import composite, report_jobs
from scentlab.sources import tables


def test_clean_rows_give_no_defects(spark, data_root, tmp_dir):
    checked = flatten.participant_defects(tables.participant_results(spark, f"{data_root}/sf0.001"))
    clean = checked.filter(F.size("reasons") == 0)
    assert flatten.split_by_reasons(clean, f"{tmp_dir}/clean").filter("status = 'quarantine'").count() == 0


def test_each_status_is_written_by_itself(spark, tmp_dir):
    rows = spark.createDataFrame([(1, []), (2, ["blank_dog"]), (3, [])], "id int, reasons array<string>")
    for kept, flagged in ((rows, [2]), (rows.filter("id = 1"), [])):
        stored = flatten.split_by_reasons(kept, f"{tmp_dir}/checked")
        assert [r.id for r in stored.filter("status = 'quarantine'").collect()] == flagged
        assert stored.filter("status = 'clean'").count() == kept.count() - len(flagged)
        assert {f for f in os.listdir(f"{tmp_dir}/checked") if "=" in f} == {"status=clean", "status=quarantine"}


def test_filters_narrow_the_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = tables.participant_results(spark, folder).filter("search_type = 'total' and comp_class = 'NW2'")
    assert sorted(report_jobs.points_histogram(spark, folder, comp_class="NW2").collect()) == sorted(histogram(rows, "points").collect())
    breed = rows.filter("dog_breed != ''").first().dog_breed
    n = rows.filter((F.col("dog_breed") == breed) & (F.col("time_s") > 0)).count()
    assert sum(r.n for r in report_jobs.time_bands(spark, folder, comp_class="NW2", dog_breed=breed).collect()) == n
    listed = composite.dashboard_report(spark, folder, comp_class="NW2").filter("report = 'dog_choices'").count()
    assert listed == rows.filter("dog_full_name != ''").select("dog_full_name").distinct().count()


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(5000, 5001), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(1, 1001)}, 5001: 5000}
