"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scentlab.plans import archive_jobs, collect_jobs, composite, ingest, insight_jobs, report_jobs
from scentlab.streaming import jobs as streaming_jobs

_MODULES = [report_jobs, archive_jobs, collect_jobs, insight_jobs, composite, streaming_jobs]
_EXTRA = {"ingest_new_competitions": ingest.ingest_new_competitions}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public ``job(spark, data_dir, ...)`` functions of the plan modules, by name."""
    found: dict[str, Callable[..., DataFrame]] = dict(_EXTRA)
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            helper = name.startswith(("_", "write_", "new_links", "clean_rows", "as_report", "drilldown_parts"))
            runner = module is streaming_jobs and name.startswith(("run_", "read_"))
            if helper or runner or not callable(fn):
                continue
            if getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    return jobs()[name](spark, data_dir, **params)
