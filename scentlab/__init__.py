"""scentlab: Spark jobs over dog scent-search competition results.

The package turns tables of fetched listing and result pages into nested
competition records, keeps an append-only archive of them, flattens the
archive into one row per dog per section, and answers the reporting
questions asked of that fact table (distributions, leaderboards, drill-downs,
per-judge/breed/club reports, rating and regression models).

Layout:

* ``sources``   - table readers and snapshot writers (Parquet / JSON).
* ``functions`` - reusable column expressions and the HTML element parser.
* ``operators`` - DataFrame -> DataFrame transformations, one concern each.
* ``plans``     - end-to-end jobs that read tables by path and compose operators.
* ``streaming`` - Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"
