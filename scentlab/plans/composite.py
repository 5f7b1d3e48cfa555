"""Whole runs of the dashboard and the notebook, and the dog drill-down, as one table each.

Each run evaluates several reports over the same rows. The result is one long
table ``(report, row)`` where ``row`` is the report row as JSON, so a caller
gets every figure of the run from a single DataFrame. The dashboard's charts
share one aggregate over the chosen rows; the notebook run first stores the
flattened archive once and reads it back for all of its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlab.operators import dashboard, filters, flatten, reports
from scentlab.plans.archive_jobs import write_participants
from scentlab.session import materialize, scratch_path
from scentlab.sources import tables


def as_report(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def _union(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in parts:
        rep = as_report(name, df)
        out = rep if out is None else out.unionByName(rep)
    return out


def drilldown_parts(rows: DataFrame) -> list[tuple[str, DataFrame]]:
    """What is shown of one dog, from its rows."""
    return [
        ("dog_searches", rows.agg(F.count(F.lit(1)).alias("searches"))),
        ("dog_points_by_search", reports.dog_points_by_search(rows)),
        ("recent_searches", reports.recent_searches(rows)),
    ]


def dog_drilldown(spark: SparkSession, data_dir: str, dog=None, comp_type=None, comp_class=None) -> DataFrame:
    """One dog under type and class filters: searches, mean points per search type, latest ten."""
    p = tables.participant_results(spark, data_dir)
    return _union(drilldown_parts(filters.dog_searches(p, reports.busiest_dog(p) if dog is None else dog, comp_type, comp_class)))


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    search_type: str = "total",
    comp_type=None,
    comp_class=None,
    judges=None,
    dog_breed=None,
    dog=None,
) -> DataFrame:
    """The dashboard's run: overview, choice lists, filtered distributions and bins, top dogs, one dog."""
    p = tables.participant_results(spark, data_dir)
    charts = dashboard.Summary(filters.filter_searches(p, search_type, comp_type, comp_class, judges, dog_breed))
    # One dog's rows are read by several parts, so they are stored first.
    chosen = materialize(filters.dog_searches(p, reports.busiest_dog(p) if dog is None else dog, comp_type, comp_class), "one-dog")
    parts = [
        ("overview", reports.overview(p)),
        ("facet_values", reports.facet_values(p)),
        ("dog_choices", charts.dog_choices().select("dog_full_name").filter(F.col("dog_full_name") != "")),
        ("filtered_rows", charts.searches),
        ("points_histogram", charts.points_histogram),
        ("faults_histogram", charts.faults_histogram),
        ("time_bands", charts.time_bands),
        ("points_by_time", charts.points_by_time),
        ("placement_by_start", charts.placement_by_start),
        ("top_dogs", charts.top_dogs),
        *drilldown_parts(chosen),
    ]
    return _union(parts)


def filtered_dashboard(
    spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None, comp_class="NW2", judges=None, dog_breed=None
) -> DataFrame:
    """Every chart of the dashboard and the dog choice list under the viewer's filters."""
    p = tables.participant_results(spark, data_dir)
    return dashboard.filtered_dashboard(filters.filter_searches(p, search_type, comp_type, comp_class, judges, dog_breed))


def notebook_profile(spark: SparkSession, data_dir: str, dog=None, out_path: str | None = None) -> DataFrame:
    """The notebook's run over the archive: flatten, preview, domains, cardinalities, one dog's report."""
    snapshots = tables.result_snapshots(spark, data_dir)
    p = write_participants(flatten.participants_from_snapshots(snapshots), out_path or scratch_path(spark, "notebook"))
    chosen = reports.busiest_dog(p) if dog is None else dog
    parts = [
        ("dataset", snapshots.agg(F.count(F.lit(1)).alias("competitions")).select(
            "competitions", p.select(F.count(F.lit(1))).scalar().alias("fact_rows"))),
        ("preview_first_competition", flatten.preview_first_competition(snapshots)),
        ("preview_rows", reports.preview_rows(p)),
        ("category_domains", reports.category_domains(p)),
        ("cardinalities", reports.cardinalities(p)),
        ("dog_search_report", reports.dog_search_report(p, chosen)),
    ]
    return _union(parts)
