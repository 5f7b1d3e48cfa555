"""Report jobs over the flat participants table in ``data_dir``.

Each job is ``job(spark, data_dir, ...) -> DataFrame``; parameters default to
the dashboard's defaults. Jobs that concern "one dog" take ``dog``; when it is
not given they use the dog with the most total-section rows, derived by Spark
from the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scentlab.operators import filters, reports
from scentlab.sources import tables


def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.participant_results(spark, data_dir)


def _chosen(spark: SparkSession, data_dir: str, *choice) -> DataFrame:
    """Rows under the viewer's choice of search type, competition type, class, judge string and breed."""
    return filters.filter_searches(_p(spark, data_dir), *choice)


def _dog(p: DataFrame, dog):
    return reports.busiest_dog(p) if dog is None else dog


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview(_p(spark, data_dir))


def cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cardinalities(_p(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.facet_values(_p(spark, data_dir))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_domains(_p(spark, data_dir))


def filter_searches(spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None,
                    comp_class=None, judges=None, dog_breed=None) -> DataFrame:
    return filters.filter_searches(_p(spark, data_dir), search_type, comp_type, comp_class, judges, dog_breed)


def dog_searches(spark: SparkSession, data_dir: str, dog=None, comp_type=None, comp_class=None) -> DataFrame:
    p = _p(spark, data_dir)
    return filters.dog_searches(p, _dog(p, dog), comp_type, comp_class)


def numeric_rows(spark: SparkSession, data_dir: str, columns=("start_number", "placement")) -> DataFrame:
    return filters.numeric_rows(filters.filter_searches(_p(spark, data_dir)), columns)


def points_histogram(spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None, comp_class=None, judges=None,
                     dog_breed=None) -> DataFrame:
    return reports.histogram(_chosen(spark, data_dir, search_type, comp_type, comp_class, judges, dog_breed), "points")


def faults_histogram(spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None, comp_class=None, judges=None,
                     dog_breed=None) -> DataFrame:
    return reports.histogram(_chosen(spark, data_dir, search_type, comp_type, comp_class, judges, dog_breed), "faults")


def time_bands(spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None, comp_class=None, judges=None,
               dog_breed=None) -> DataFrame:
    return reports.time_bands(_chosen(spark, data_dir, search_type, comp_type, comp_class, judges, dog_breed))


def points_by_time(spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None, comp_class=None, judges=None,
                   dog_breed=None) -> DataFrame:
    return reports.points_by_time(_chosen(spark, data_dir, search_type, comp_type, comp_class, judges, dog_breed))


def points_by_time_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.points_by_time_per_type(_p(spark, data_dir))


def placement_by_start(spark: SparkSession, data_dir: str, search_type: str = "total", comp_type=None, comp_class=None, judges=None,
                       dog_breed=None) -> DataFrame:
    return reports.placement_by_start(_chosen(spark, data_dir, search_type, comp_type, comp_class, judges, dog_breed))


def placement_by_start_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.placement_by_start_per_type(_p(spark, data_dir))


def top_dogs(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 10, search_type: str = "total",
             comp_type=None, comp_class=None, judges=None, dog_breed=None) -> DataFrame:
    return reports.top_dogs(_chosen(spark, data_dir, search_type, comp_type, comp_class, judges, dog_breed), k, min_count)


def top_dogs_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dogs_by_class(_p(spark, data_dir))


def dog_points_by_search(spark: SparkSession, data_dir: str, dog=None, comp_type=None, comp_class=None) -> DataFrame:
    p = _p(spark, data_dir)
    return reports.dog_points_by_search(filters.dog_searches(p, _dog(p, dog), comp_type, comp_class))


def dog_search_report(spark: SparkSession, data_dir: str, dog=None,
                      search_types=reports.DEFAULT_REPORT_TYPES) -> DataFrame:
    p = _p(spark, data_dir)
    return reports.dog_search_report(p, _dog(p, dog), search_types)


def recent_searches(spark: SparkSession, data_dir: str, dog=None, comp_type=None, comp_class=None) -> DataFrame:
    p = _p(spark, data_dir)
    return reports.recent_searches(filters.dog_searches(p, _dog(p, dog), comp_type, comp_class))


def recent_searches_per_dog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_searches_per_dog(_p(spark, data_dir))


def dog_points_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dog_points_matrix(_p(spark, data_dir))


def dataset_counts(spark: SparkSession, data_dir: str, dog=None) -> DataFrame:
    p = _p(spark, data_dir)
    return reports.dataset_counts(tables.result_snapshots(spark, data_dir), p, _dog(p, dog))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return reports.preview_rows(_p(spark, data_dir), n)


def class_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_progression(_p(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_summary(_p(spark, data_dir))


def judge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.judge_report(_p(spark, data_dir))


def breed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.breed_report(_p(spark, data_dir))


def organizer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organizer_report(_p(spark, data_dir))


def handler_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.handler_report(_p(spark, data_dir))


def competition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.competition_summary(_p(spark, data_dir))


def judge_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.judge_leniency(_p(spark, data_dir))


def handler_dog_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.handler_dog_pairs(_p(spark, data_dir))
