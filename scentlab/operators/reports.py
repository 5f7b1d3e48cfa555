"""Reports over the flat participants table.

Every report is a lazy DataFrame plan: hash aggregates with partial (map-side)
aggregation, filters pushed to the scan, and global statistics (minimum,
maximum, the busiest dog) computed once as scalar subqueries rather than
collected to the Spark driver. Nothing here needs a Python worker.

Conventions shared by all reports:

* ``''`` is a value like any other; strings compare exactly (case and white
  space matter) and sort in code-point order.
* Means skip NULLs; a mean over no values is NULL.
* Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlab.functions.text import is_blank, iso_date_number, iso_date_text, ustrip
from scentlab.operators.filters import filter_searches
from scentlab.operators.ranking import position_within
from scentlab.schemas import ROW_KEY

CLASSES = ["NW1", "NW2", "NW3", "ELIT"]


# --------------------------------------------------------------------------- helpers


def busiest_dog(participants: DataFrame) -> Column:
    """The registered name with the most total-section rows (ties: least name).

    Returned as a scalar-subquery column, so jobs that need "one dog" derive it
    from the data without a round trip through the Spark driver.
    """
    return (
        participants.filter((F.col("search_type") == "total") & ~is_blank("dog_full_name"))
        .groupBy("dog_full_name")
        .count()
        .orderBy(F.col("count").desc(), F.col("dog_full_name"))
        .limit(1)
        .select("dog_full_name")
        .scalar()
    )


BUSIEST_DOG_SQL = """(
  SELECT dog_full_name FROM participant_results
  WHERE search_type = 'total'
    AND regexp_replace(dog_full_name, '[\\s\\x{a0}\\x{85}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]', '', 'g') <> ''
  GROUP BY dog_full_name ORDER BY count(*) DESC, dog_full_name LIMIT 1)"""


def _date_or_null(col: str) -> Column:
    return F.when(F.col(col).isNotNull(), iso_date_text(F.col(col)))


def _round1(col: Column) -> Column:
    """Round to one decimal, ties to even on the value times ten (2.25 -> 2.2)."""
    return F.rint(col * 10) / 10


# --------------------------------------------------------------------------- headline numbers


def overview(participants: DataFrame) -> DataFrame:
    """Row count and exact distinct breeds, handlers and organizers, unfiltered."""
    return participants.agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("dog_breed").alias("breeds"),
        F.count_distinct("handler").alias("handlers"),
        F.count_distinct("organizer").alias("organizers"),
    )


OVERVIEW_SQL = """
SELECT count(*) AS searches, count(DISTINCT dog_breed) AS breeds,
       count(DISTINCT handler) AS handlers, count(DISTINCT organizer) AS organizers
FROM participant_results"""


def cardinalities(participants: DataFrame) -> DataFrame:
    """Exact distinct dogs, handlers, locations and organizers."""
    return participants.agg(
        F.count_distinct("dog_full_name").alias("dogs"),
        F.count_distinct("handler").alias("handlers"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("organizer").alias("organizers"),
    )


CARDINALITIES_SQL = """
SELECT count(DISTINCT dog_full_name) AS dogs, count(DISTINCT handler) AS handlers,
       count(DISTINCT location) AS locations, count(DISTINCT organizer) AS organizers
FROM participant_results"""


def dataset_counts(snapshots: DataFrame, participants: DataFrame, dog) -> DataFrame:
    """Archived competitions, fact rows, rows of the default filter and one dog's rows.

    One pass over the fact table; the archive count is a scalar subquery.
    """
    dog_col = dog if isinstance(dog, Column) else F.lit(dog)
    n_comp = snapshots.select(F.count(F.lit(1))).scalar()
    return participants.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("search_type") == "total").alias("filtered_rows"),
        F.count_if(F.col("dog_full_name") == dog_col).alias("dog_rows"),
    ).select(n_comp.alias("competitions"), "fact_rows", "filtered_rows", "dog_rows")


DATASET_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM result_snapshots) AS competitions,
       count(*) AS fact_rows,
       CAST(count_if(search_type = 'total') AS BIGINT) AS filtered_rows,
       CAST(count_if(dog_full_name = {BUSIEST_DOG_SQL}) AS BIGINT) AS dog_rows
FROM participant_results"""


# --------------------------------------------------------------------------- choice lists


FACETS = ["comp_type", "search_type", "comp_class", "judges", "dog_breed"]


def position_code(section_idx: Column, row_idx: Column) -> Column:
    """(section_idx, row_idx) as one long with the same order (for any two ints)."""
    return section_idx.cast("long") * F.lit(2**32) + (row_idx.cast("long") + F.lit(2**31))


def by_first_appearance(per_competition: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Values with their ``position`` by first appearance within each group, and their total ``n``.

    ``per_competition`` has one row per group, value and competition, with the least position ``code`` there.
    """
    firsts = per_competition.groupBy(*groups, value).agg(
        F.min(F.struct("batch_id", "comp_seq", "code")).alias("first_key"), F.sum("n").alias("n")
    )
    order = [F.col("first_key.batch_id"), F.col("first_key.comp_seq"), F.col("first_key.code"), F.col(value)]
    return position_within(firsts, groups, order)


def facet_values(participants: DataFrame) -> DataFrame:
    """Distinct values of each filter column in order of first appearance.

    First appearance is the least row key. The exploded (facet, value) rows are
    reduced in two steps: a hash aggregate per (facet, value, competition)
    keeps the least position inside the competition as one long, then the
    least (batch_id, comp_seq, position) per (facet, value) is taken over that
    much smaller table. The ranking itself is distributed (``position_within``),
    so a facet with millions of values (dog names) is never sorted in one task.
    """
    code = position_code(F.col("section_idx"), F.col("row_idx")).alias("code")
    facet = lambda c: F.struct(F.lit(c).alias("facet"), F.col(c).alias("value"))
    filters = F.array(*[facet(c) for c in FACETS])
    # Dogs are offered for the default search type only.
    offered = F.when(F.col("search_type") == "total", F.concat(filters, F.array(facet("dog_full_name")))).otherwise(filters)
    values = participants.select("batch_id", "comp_seq", code, F.explode(offered).alias("fv")).select(
        "batch_id", "comp_seq", "code", "fv.facet", "fv.value"
    )
    per_competition = values.groupBy("facet", "value", "batch_id", "comp_seq").agg(F.min("code").alias("code"), F.count(F.lit(1)).alias("n"))
    ranked = by_first_appearance(per_competition, ["facet"], "value")
    return ranked.select("facet", "value", F.col("position").cast("int").alias("position"))


FACET_VALUES_SQL = """
WITH rows AS (
  SELECT 'comp_type' AS facet, comp_type AS value, batch_id, comp_seq, section_idx, row_idx FROM participant_results
  UNION ALL SELECT 'search_type', search_type, batch_id, comp_seq, section_idx, row_idx FROM participant_results
  UNION ALL SELECT 'comp_class', comp_class, batch_id, comp_seq, section_idx, row_idx FROM participant_results
  UNION ALL SELECT 'judges', judges, batch_id, comp_seq, section_idx, row_idx FROM participant_results
  UNION ALL SELECT 'dog_breed', dog_breed, batch_id, comp_seq, section_idx, row_idx FROM participant_results
  UNION ALL SELECT 'dog_full_name', dog_full_name, batch_id, comp_seq, section_idx, row_idx FROM participant_results
            WHERE search_type = 'total'),
firsts AS (
  SELECT facet, value, min((batch_id, comp_seq, section_idx, row_idx)) AS k FROM rows GROUP BY facet, value)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY k, value) - 1 AS INTEGER) AS position
FROM firsts"""


DOMAIN_FACETS = ["search_type", "comp_type", "comp_class"]


def category_domains(participants: DataFrame) -> DataFrame:
    """Distinct search types, competition types and classes in code-point order."""
    values = participants.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in DOMAIN_FACETS])).alias("fv")
    ).select("fv.facet", "fv.value").distinct()
    ranked = position_within(values, ["facet"], [F.col("value")])
    return ranked.select("facet", "value", F.col("position").cast("int").alias("position"))


CATEGORY_DOMAINS_SQL = """
WITH v AS (
  SELECT DISTINCT 'search_type' AS facet, search_type AS value FROM participant_results
  UNION SELECT DISTINCT 'comp_type', comp_type FROM participant_results
  UNION SELECT DISTINCT 'comp_class', comp_class FROM participant_results)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) - 1 AS INTEGER) AS position FROM v"""


# --------------------------------------------------------------------------- distributions

# Candidate bin widths 1, 2, 5, 10, 20, 50, ... up to 5e15.
_NICE_WIDTHS = [m * 10**e for e in range(16) for m in (1, 2, 5)]


def histogram(rows: DataFrame, col: str, nbins: int = 10) -> DataFrame:
    """Counts in about ``nbins`` equal left-closed bins with round edges.

    The width is the smallest of 1, 2, 5 times a power of ten with
    ``width * nbins >= max - min``; a value lies in the bin starting at
    ``floor(x / width) * width``. Empty bins and NULLs are omitted.
    """
    return histogram_of_counts(rows.groupBy(col).agg(F.count(F.lit(1)).alias("n")), col, nbins)


def histogram_of_counts(counts: DataFrame, col: str, nbins: int = 10) -> DataFrame:
    """``histogram`` of rows already counted per value, in ``n``."""
    kept = counts.filter(F.col(col).isNotNull())
    width = (
        kept.agg((F.max(col) - F.min(col)).cast("long").alias("spread"))
        .select(F.array_min(F.filter(F.array(*[F.lit(w).cast("long") for w in _NICE_WIDTHS]),
                                     lambda w: w * nbins >= F.col("spread"))))
        .scalar()
    )
    start = (F.floor(F.col(col) / F.col("w")) * F.col("w")).cast("int")
    return (
        kept.select(F.col(col), "n", width.alias("w"))
        .select(start.alias("bin_start"), F.col("w").cast("int").alias("w"), "n")
        .groupBy("bin_start", "w")
        .agg(F.sum("n").alias("n"))
        .select("bin_start", (F.col("bin_start") + F.col("w")).cast("int").alias("bin_end"), "n")
    )


def _histogram_sql(col: str) -> str:
    widths = ", ".join(str(w) for w in _NICE_WIDTHS)
    return f"""
WITH kept AS (SELECT {col} AS x FROM participant_results WHERE search_type = 'total' AND {col} IS NOT NULL),
w AS (SELECT list_min(list_filter([{widths}]::BIGINT[], lambda w: w * 10 >= r)) AS w FROM (SELECT max(x) - min(x) AS r FROM kept))
SELECT CAST(floor(x / w) * w AS INTEGER) AS bin_start, CAST(floor(x / w) * w + w AS INTEGER) AS bin_end, count(*) AS n
FROM kept, w GROUP BY ALL"""


def points_histogram(participants: DataFrame) -> DataFrame:
    return histogram(filter_searches(participants), "points")


POINTS_HISTOGRAM_SQL = _histogram_sql("points")


def faults_histogram(participants: DataFrame) -> DataFrame:
    return histogram(filter_searches(participants), "faults")


FAULTS_HISTOGRAM_SQL = _histogram_sql("faults")


# Five right-closed search-time bands: (0,30], (30,60], (60,120], (120,300], above 300 seconds.
TIME_BANDS = [(0, "<30s", 0.0, 30.0), (1, "30-60s", 30.0, 60.0), (2, "1-2min", 60.0, 120.0), (3, "2-5min", 120.0, 300.0)]
TIME_BAND_OVER = (4, ">5min", 300.0)


def time_bands(rows: DataFrame) -> DataFrame:
    """Counts per fixed time band; zero, negative and NaN times are in no band."""
    return time_bands_of_counts(rows.select("time_s", F.lit(1).alias("n")))


def time_bands_of_counts(counts: DataFrame) -> DataFrame:
    """``time_bands`` of rows already counted per time, in ``n``."""
    t = F.col("time_s")
    idx = F.when(t <= 0, None)
    label = F.when(t <= 0, None)
    for i, name, lo, hi in TIME_BANDS:
        idx = idx.when((t > lo) & (t <= hi), F.lit(i))
        label = label.when((t > lo) & (t <= hi), F.lit(name))
    idx = idx.when(t > TIME_BAND_OVER[2], F.lit(TIME_BAND_OVER[0]))
    label = label.when(t > TIME_BAND_OVER[2], F.lit(TIME_BAND_OVER[1]))
    return (
        counts.filter(t.isNotNull() & ~F.isnan(t) & (t > 0))
        .select(idx.alias("band_idx"), label.alias("band"), "n")
        .groupBy("band_idx", "band")
        .agg(F.sum("n").alias("n"))
    )


TIME_BANDS_SQL = """
SELECT CASE WHEN time_s <= 30 THEN 0 WHEN time_s <= 60 THEN 1 WHEN time_s <= 120 THEN 2 WHEN time_s <= 300 THEN 3 ELSE 4 END AS band_idx,
       CASE WHEN time_s <= 30 THEN '<30s' WHEN time_s <= 60 THEN '30-60s' WHEN time_s <= 120 THEN '1-2min' WHEN time_s <= 300 THEN '2-5min' ELSE '>5min' END AS band,
       count(*) AS n
FROM participant_results WHERE search_type = 'total' AND time_s > 0 AND NOT isnan(time_s) GROUP BY ALL"""


def _cut_edges(mn: Column, mx: Column, bins: int) -> Column:
    """Edges of ``bins`` equal right-closed bins over [mn, mx], as pandas ``cut`` builds them.

    ``e_i = i * ((mx - mn) / bins) + mn`` with the last edge exactly ``mx`` and
    the first lowered by 0.1% of the range. When ``mn == mx`` both ends are first
    widened by 0.1% of their magnitude (0.001 at zero) and not lowered again.
    """
    same = mn == mx
    lo = F.when(same, mn - F.when(mn == 0, F.lit(0.001)).otherwise(F.abs(mn) * 0.001)).otherwise(mn)
    hi = F.when(same, mx + F.when(mx == 0, F.lit(0.001)).otherwise(F.abs(mx) * 0.001)).otherwise(mx)
    step = (hi - lo) / bins
    inner = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: i.cast("double") * step + lo)
    first = F.when(same, lo).otherwise(lo - (hi - lo) * 0.001)
    return F.concat(F.array(first), inner, F.array(hi))


def binned_means(
    rows: DataFrame,
    x: str,
    y: str,
    group_cols: list[str],
    bins: int = 10,
    min_count: int = 5,
) -> DataFrame:
    """Mean ``y`` per equal-width right-closed bin of ``x``, per group, keeping bins with >= min_count rows.

    Rows are first reduced to one per value of ``x`` (count and sum of ``y``). The
    edges, from each group's own minimum and maximum, and the bins are worked out on
    that small table, so the fact table is hashed once and never joined.
    """
    kept = rows.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(F.col(x)))
    by_value = kept.groupBy(*group_cols, x).agg(F.sum(y).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return binned_means_of_sums(by_value, x, group_cols, bins, min_count)


def binned_means_of_sums(by_value: DataFrame, x: str, group_cols: list[str], bins: int = 10, min_count: int = 5) -> DataFrame:
    """``binned_means`` of rows already reduced to one per value of ``x``, with their number ``_n`` and sum ``_sum``."""
    spread = [F.min(x).alias("_mn"), F.max(x).alias("_mx")]
    limits = by_value.groupBy(*group_cols).agg(*spread) if group_cols else by_value.agg(*spread)
    limits = limits.select(*group_cols, _cut_edges(F.col("_mn"), F.col("_mx"), bins).alias("_edges"))
    same_group = lambda df: df.join(limits, group_cols) if group_cols else df.withColumn("_edges", limits.select("_edges").scalar())
    bin_idx = F.size(F.filter(F.slice("_edges", 2, bins - 1), lambda e: e < F.col(x))).cast("int")
    binned = (
        same_group(by_value)
        .select(*group_cols, bin_idx.alias("bin_idx"), "_sum", "_n")
        .groupBy(*group_cols, "bin_idx")
        .agg((F.sum("_sum") / F.sum("_n")).alias("avg_y"), F.sum("_n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return same_group(binned).select(
        *group_cols, "bin_idx", F.get("_edges", F.col("bin_idx")).alias("lo"), F.get("_edges", F.col("bin_idx") + 1).alias("hi"), "avg_y", "n"
    )


def points_by_time(rows: DataFrame, bins: int = 10, min_count: int = 5) -> DataFrame:
    """Mean points per equal-width time bin (pandas ``cut`` edges), bins with >= min_count rows."""
    return binned_means(rows, "time_s", "points", [], bins, min_count).withColumnRenamed("avg_y", "avg_points")


def points_by_time_per_type(participants: DataFrame, bins: int = 10, min_count: int = 5) -> DataFrame:
    """``points_by_time`` for every search type in one job, edges from each type's own rows."""
    return binned_means(participants, "time_s", "points", ["search_type"], bins, min_count).withColumnRenamed("avg_y", "avg_points")


def _points_by_time_sql(where: str, group: list[str]) -> str:
    g = ", ".join(group)
    gsel = (g + ", ") if group else ""
    gjoin = " AND ".join(f"k.{c} = s.{c}" for c in group) or "TRUE"
    gby = f"GROUP BY {g}" if group else ""
    return f"""
WITH k AS (SELECT * FROM participant_results WHERE {where} AND time_s IS NOT NULL AND points IS NOT NULL AND NOT isnan(time_s)),
s0 AS (SELECT {gsel} min(time_s) AS mn, max(time_s) AS mx FROM k {gby}),
s1 AS (SELECT {gsel} mn = mx AS same,
         CASE WHEN mn = mx THEN mn - (CASE WHEN mn = 0 THEN 0.001 ELSE abs(mn) * 0.001 END) ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + (CASE WHEN mx = 0 THEN 0.001 ELSE abs(mx) * 0.001 END) ELSE mx END AS hi FROM s0),
s AS (SELECT {gsel} list_concat([CASE WHEN same THEN lo ELSE lo - (hi - lo) * 0.001 END],
         list_transform(range(1, 10), lambda i: CAST(i AS DOUBLE) * ((hi - lo) / 10) + lo), [hi]) AS e FROM s1),
b AS (SELECT {"".join(f"k.{c}, " for c in group)}len(list_filter(e[2:10], lambda v: v < k.time_s)) AS bin_idx, e, k.points
      FROM k JOIN s ON {gjoin})
SELECT {gsel}CAST(bin_idx AS INTEGER) AS bin_idx, any_value(e)[bin_idx + 1] AS lo, any_value(e)[bin_idx + 2] AS hi,
       avg(points) AS avg_points, count(*) AS n
FROM b GROUP BY {gsel}bin_idx HAVING count(*) >= 5"""


POINTS_BY_TIME_SQL = _points_by_time_sql("search_type = 'total'", [])
POINTS_BY_TIME_PER_TYPE_SQL = _points_by_time_sql("TRUE", ["search_type"])


def start_bins(rows: DataFrame, group_cols: list[str], min_count: int = 5) -> DataFrame:
    """Mean placement per start-number bin, per group, keeping bins with >= min_count rows.

    ``size = max(1, floor(max_start / 10))`` from the group's greatest start
    number; ``start_bin = floor((start - 1) / size) * size + 1``. Both means are
    rounded to one decimal, ties to even.
    """
    kept = rows.filter(F.col("start_number").isNotNull() & F.col("placement").isNotNull())
    by_start = kept.groupBy(*group_cols, "start_number").agg(F.sum("placement").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return start_bins_of_sums(by_start, group_cols, min_count)


def start_bins_of_sums(by_start: DataFrame, group_cols: list[str], min_count: int = 5) -> DataFrame:
    """``start_bins`` of rows already reduced to one per start number, with their number ``_n`` and sum ``_sum``."""
    size = F.greatest(F.lit(1), F.floor(F.max("start_number") / 10)).cast("long").alias("_size")
    if group_cols:
        by_start = by_start.join(by_start.groupBy(*group_cols).agg(size), group_cols)
    else:
        by_start = by_start.withColumn("_size", by_start.select(size).scalar())
    start_bin = (F.floor((F.col("start_number") - 1) / F.col("_size")) * F.col("_size") + 1).cast("int")
    return (
        by_start.withColumn("start_bin", start_bin)
        .groupBy(*group_cols, "start_bin")
        .agg(
            (F.sum("_sum") / F.sum("_n")).alias("_ap"),
            F.sum("_n").alias("n"),
            (F.sum(F.col("start_number") * F.col("_n")) / F.sum("_n")).alias("_as"),
        )
        .filter(F.col("n") >= min_count)
        .select(*group_cols, "start_bin", _round1(F.col("_ap")).alias("avg_placement"), "n", _round1(F.col("_as")).alias("avg_start"))
    )


def placement_by_start(rows: DataFrame, min_count: int = 5) -> DataFrame:
    return start_bins(rows, [], min_count)


def placement_by_start_per_type(participants: DataFrame, min_count: int = 5) -> DataFrame:
    """``placement_by_start`` per (search_type, comp_class), bin size from each pair's own rows."""
    return start_bins(participants, ["search_type", "comp_class"], min_count)


def _placement_by_start_sql(where: str, group: list[str]) -> str:
    g = ", ".join(group)
    gsel = (g + ", ") if group else ""
    gjoin = " AND ".join(f"k.{c} = s.{c}" for c in group) or "TRUE"
    gby = f"GROUP BY {g}" if group else ""
    return f"""
WITH k AS (SELECT * FROM participant_results WHERE {where} AND start_number IS NOT NULL AND placement IS NOT NULL),
s AS (SELECT {gsel} greatest(1, CAST(floor(max(start_number) / 10) AS BIGINT)) AS size FROM k {gby}),
b AS (SELECT {"".join(f"k.{c}, " for c in group)}CAST(floor((start_number - 1) / size) * size + 1 AS INTEGER) AS start_bin, placement, start_number
      FROM k JOIN s ON {gjoin})
SELECT {gsel}start_bin, round_even(avg(placement) * 10, 0) / 10 AS avg_placement, count(*) AS n,
       round_even(avg(start_number) * 10, 0) / 10 AS avg_start
FROM b GROUP BY {gsel}start_bin HAVING count(*) >= 5"""


PLACEMENT_BY_START_SQL = _placement_by_start_sql("search_type = 'total'", [])
PLACEMENT_BY_START_PER_TYPE_SQL = _placement_by_start_sql("TRUE", ["search_type", "comp_class"])


# --------------------------------------------------------------------------- leaderboards


def _dog_means(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    return rows.groupBy(*group_cols, "dog_full_name").agg(
        F.avg("points").alias("avg_points"), F.count("points").alias("n")
    )


def top_dogs(rows: DataFrame, k: int = 10, min_count: int = 10) -> DataFrame:
    """The ``k`` dogs with the best mean points among dogs with >= min_count scored rows.

    Ties on the mean go to the name in code-point order. The ordering is a
    distributed top-k (each task keeps its own best k before the final merge).
    """
    return best_dogs(_dog_means(rows, []), k, min_count)


def best_dogs(means: DataFrame, k: int = 10, min_count: int = 10) -> DataFrame:
    """``top_dogs`` of dogs with their mean ``avg_points`` over ``n`` scored rows."""
    best = means.filter(F.col("n") >= min_count).orderBy(F.col("avg_points").desc(), F.col("dog_full_name")).limit(k)
    w = Window.orderBy(F.col("avg_points").desc(), F.col("dog_full_name"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "dog_full_name", "avg_points", "n")


TOP_DOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(points) DESC, dog_full_name) AS INTEGER) AS rank,
       dog_full_name, avg(points) AS avg_points, count(points) AS n
FROM participant_results WHERE search_type = 'total'
GROUP BY dog_full_name HAVING count(points) >= 10
ORDER BY avg_points DESC, dog_full_name LIMIT 10"""


def top_dogs_by_class(participants: DataFrame, k: int = 10, min_count: int = 10) -> DataFrame:
    """The ``k`` best dogs by mean total points within each class.

    The rank filter sits right above the window, so Spark plans a partial
    per-class top-k before the shuffle (``WindowGroupLimit``).
    """
    means = _dog_means(filter_searches(participants), ["comp_class"]).filter(F.col("n") >= min_count)
    w = Window.partitionBy("comp_class").orderBy(F.col("avg_points").desc(), F.col("dog_full_name"))
    return (
        means.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("comp_class", F.col("rank").cast("int").alias("rank"), "dog_full_name", "avg_points", "n")
    )


TOP_DOGS_BY_CLASS_SQL = """
WITH m AS (SELECT comp_class, dog_full_name, avg(points) AS avg_points, count(points) AS n
           FROM participant_results WHERE search_type = 'total' GROUP BY ALL HAVING count(points) >= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY comp_class ORDER BY avg_points DESC, dog_full_name) AS rank FROM m)
SELECT comp_class, CAST(rank AS INTEGER) AS rank, dog_full_name, avg_points, n FROM r WHERE rank <= 10"""


# --------------------------------------------------------------------------- one dog


def dog_points_by_search(dog_rows: DataFrame) -> DataFrame:
    """One dog's mean points per search type, ``total`` and ``''`` included."""
    return dog_rows.groupBy("search_type").agg(F.avg("points").alias("avg_points"))


DOG_POINTS_BY_SEARCH_SQL = f"""
SELECT search_type, avg(points) AS avg_points FROM participant_results
WHERE dog_full_name = {BUSIEST_DOG_SQL} GROUP BY search_type"""


DEFAULT_REPORT_TYPES = ("Inomhus", "Fordon", "Behållare")


def dog_search_report(participants: DataFrame, dog, search_types=DEFAULT_REPORT_TYPES) -> DataFrame:
    """Mean points and row count of one dog for the requested search types.

    A requested type the dog never ran reports n = 0 and a NULL mean; an
    unknown dog gives no rows at all.
    """
    dog_col = dog if isinstance(dog, Column) else F.lit(dog)
    rows = participants.filter(F.col("dog_full_name") == dog_col)
    per_type = rows.groupBy("search_type").agg(F.avg("points").alias("avg_points"), F.count(F.lit(1)).alias("n"))
    wanted = participants.sparkSession.createDataFrame([(t,) for t in search_types], "search_type string")
    has_rows = rows.select(F.count(F.lit(1))).scalar() > 0
    return (
        wanted.join(per_type, "search_type", "left")
        .filter(has_rows)
        .select("search_type", "avg_points", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


DOG_SEARCH_REPORT_SQL = f"""
WITH d AS (SELECT * FROM participant_results WHERE dog_full_name = {BUSIEST_DOG_SQL}),
t(search_type) AS (VALUES ('Inomhus'), ('Fordon'), ('Behållare'))
SELECT t.search_type, avg(d.points) AS avg_points, count(d.search_type) AS n
FROM t LEFT JOIN d ON d.search_type = t.search_type
WHERE (SELECT count(*) FROM d) > 0 GROUP BY t.search_type"""


def recent_searches(dog_rows: DataFrame, k: int = 10) -> DataFrame:
    """A dog's ``k`` latest rows by date string (code-point order, descending), ties by row key."""
    order = [F.col("comp_date").desc(), *[F.col(c) for c in ROW_KEY]]
    top = dog_rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "comp_date", "location", "search_type", "points", "placement",
    )


RECENT_SEARCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY comp_date DESC, batch_id, comp_seq, section_idx, row_idx) AS INTEGER) AS rank,
       comp_date, location, search_type, points, placement
FROM participant_results WHERE dog_full_name = {BUSIEST_DOG_SQL}
ORDER BY rank LIMIT 10"""


def recent_searches_per_dog(participants: DataFrame, k: int = 10) -> DataFrame:
    """Every dog's ``k`` latest rows; the rank filter lets Spark keep a partial top-k per dog map-side."""
    w = Window.partitionBy("dog_full_name").orderBy(F.col("comp_date").desc(), *[F.col(c) for c in ROW_KEY])
    return (
        participants.filter(~is_blank("dog_full_name"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dog_full_name", F.col("rank").cast("int").alias("rank"), "comp_date", "location", "search_type", "points", "placement")
    )


_DUCK_BLANK = "regexp_replace({c}, '[\\s\\x{{a0}}\\x{{85}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}]', '', 'g') = ''"

RECENT_SEARCHES_PER_DOG_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dog_full_name ORDER BY comp_date DESC, batch_id, comp_seq, section_idx, row_idx) AS rank
           FROM participant_results WHERE NOT ({_DUCK_BLANK.format(c='dog_full_name')}))
SELECT dog_full_name, CAST(rank AS INTEGER) AS rank, comp_date, location, search_type, points, placement FROM r WHERE rank <= 10"""


def dog_points_matrix(participants: DataFrame) -> DataFrame:
    """Searches, scored searches and mean points for every (dog, search type)."""
    return participants.groupBy("dog_full_name", "search_type").agg(
        F.count(F.lit(1)).alias("n"), F.count("points").alias("scored"), F.avg("points").alias("avg_points")
    )


DOG_POINTS_MATRIX_SQL = """
SELECT dog_full_name, search_type, count(*) AS n, count(points) AS scored, avg(points) AS avg_points
FROM participant_results GROUP BY ALL"""


# --------------------------------------------------------------------------- previews


def preview_rows(participants: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by row key (a distributed top-k, not a full sort)."""
    return participants.orderBy(*ROW_KEY).limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM participant_results ORDER BY batch_id, comp_seq, section_idx, row_idx LIMIT 5"


# --------------------------------------------------------------------------- per-entity reports


def class_progression(participants: DataFrame) -> DataFrame:
    """First ISO date and number of total-section starts of each dog in each class."""
    rows = participants.filter(
        (F.col("search_type") == "total") & F.col("comp_class").isin(CLASSES) & ~is_blank("dog_full_name")
    )
    return rows.groupBy("dog_full_name", "comp_class").agg(
        F.min(iso_date_number("comp_date")).alias("_first"), F.count(F.lit(1)).alias("starts")
    ).select("dog_full_name", "comp_class", _date_or_null("_first").alias("first_date"), "starts")


_DUCK_ISO = "CASE WHEN regexp_matches(comp_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(comp_date, 1, 10) END"

CLASS_PROGRESSION_SQL = f"""
SELECT dog_full_name, comp_class, min({_DUCK_ISO}) AS first_date, count(*) AS starts
FROM participant_results
WHERE search_type = 'total' AND comp_class IN ('NW1', 'NW2', 'NW3', 'ELIT') AND NOT ({_DUCK_BLANK.format(c='dog_full_name')})
GROUP BY ALL"""


def season_summary(participants: DataFrame) -> DataFrame:
    """Per year and class: competitions, total starts, distinct dogs and mean total points."""
    rows = participants.filter((F.col("search_type") == "total") & iso_date_number("comp_date").isNotNull())
    return rows.groupBy(F.substring("comp_date", 1, 4).cast("int").alias("year"), "comp_class").agg(
        F.count_distinct("batch_id", "comp_seq").alias("competitions"),
        F.count(F.lit(1)).alias("starts"),
        F.count_distinct("dog_full_name").alias("dogs"),
        F.avg("points").alias("avg_points"),
    )


SEASON_SUMMARY_SQL = """
SELECT CAST(substr(comp_date, 1, 4) AS INTEGER) AS year, comp_class,
       count(DISTINCT (batch_id, comp_seq)) AS competitions, count(*) AS starts,
       count(DISTINCT dog_full_name) AS dogs, avg(points) AS avg_points
FROM participant_results
WHERE search_type = 'total' AND regexp_matches(comp_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY ALL"""


def judge_names(judges: Column) -> Column:
    """Distinct judges named in a joined judge string: parts split on ``', '``, trimmed, empty parts dropped."""
    return F.array_distinct(F.filter(F.transform(F.split(judges, ", ", -1), lambda s: ustrip(s)), lambda s: s != ""))


def judge_report(participants: DataFrame) -> DataFrame:
    """Per judge: sections and searches judged, mean points and faults in single searches.

    A row names each of its distinct judges once (parts of ``judges`` split on
    ``', '`` and trimmed). The distinct-section count is a two-phase aggregate,
    so a judge named on a large share of rows (``okänd``) does not funnel its
    sections through one task before partial aggregation.
    """
    rows = participants.filter(~F.col("search_type").isin("total", ""))
    names = judge_names(F.col("judges"))
    exploded = rows.select(
        F.explode(names).alias("judge"), "batch_id", "comp_seq", "section_idx", "points", "faults"
    )
    return exploded.groupBy("judge").agg(
        F.count_distinct("batch_id", "comp_seq", "section_idx").alias("sections"),
        F.count(F.lit(1)).alias("searches"),
        F.avg("points").alias("avg_points"),
        F.avg("faults").alias("avg_faults"),
    )


_DUCK_WS = "[\\s\\x{a0}\\x{85}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]"

JUDGE_REPORT_SQL = f"""
WITH r AS (SELECT *, list_distinct(list_filter(list_transform(string_split(judges, ', '),
              lambda s: regexp_replace(s, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')), lambda s: s <> '')) AS js
           FROM participant_results WHERE search_type NOT IN ('total', '')),
e AS (SELECT unnest(js) AS judge, batch_id, comp_seq, section_idx, points, faults FROM r)
SELECT judge, count(DISTINCT (batch_id, comp_seq, section_idx)) AS sections, count(*) AS searches,
       avg(points) AS avg_points, avg(faults) AS avg_faults
FROM e GROUP BY judge"""


def breed_report(participants: DataFrame) -> DataFrame:
    """Per breed over total sections: distinct dogs, starts, mean points, faults and time."""
    return filter_searches(participants).groupBy("dog_breed").agg(
        F.count_distinct("dog_full_name").alias("dogs"),
        F.count(F.lit(1)).alias("starts"),
        F.avg("points").alias("avg_points"),
        F.avg("faults").alias("avg_faults"),
        F.avg("time_s").alias("avg_time_s"),
    )


BREED_REPORT_SQL = """
SELECT dog_breed, count(DISTINCT dog_full_name) AS dogs, count(*) AS starts,
       avg(points) AS avg_points, avg(faults) AS avg_faults, avg(time_s) AS avg_time_s
FROM participant_results WHERE search_type = 'total' GROUP BY dog_breed"""


def organizer_report(participants: DataFrame) -> DataFrame:
    """Per organizing club: competitions, rows, distinct dogs and the span of ISO dates.

    One club may hold a large share of all rows; both distinct counts are
    rewritten by Catalyst into an expand plus two aggregation phases keyed by
    (club, distinct value), so the hot club is spread over many tasks.
    """
    iso = iso_date_number("comp_date")
    return participants.groupBy("organizer").agg(
        F.count_distinct("batch_id", "comp_seq").alias("competitions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("dog_full_name").alias("dogs"),
        F.min(iso).alias("_first"),
        F.max(iso).alias("_last"),
    ).select("organizer", "competitions", "n_rows", "dogs",
             _date_or_null("_first").alias("first_date"), _date_or_null("_last").alias("last_date"))


ORGANIZER_REPORT_SQL = f"""
SELECT organizer, count(DISTINCT (batch_id, comp_seq)) AS competitions, count(*) AS n_rows,
       count(DISTINCT dog_full_name) AS dogs, min({_DUCK_ISO}) AS first_date, max({_DUCK_ISO}) AS last_date
FROM participant_results GROUP BY organizer"""


def handler_report(participants: DataFrame) -> DataFrame:
    """Per handler over total sections: dogs, starts, mean points, best placement and wins."""
    return filter_searches(participants).groupBy("handler").agg(
        F.count_distinct("dog_full_name").alias("dogs"),
        F.count(F.lit(1)).alias("starts"),
        F.avg("points").alias("avg_points"),
        F.min("placement").alias("best_placement"),
        F.count_if(F.col("placement") == 1).alias("wins"),
    )


HANDLER_REPORT_SQL = """
SELECT handler, count(DISTINCT dog_full_name) AS dogs, count(*) AS starts, avg(points) AS avg_points,
       min(placement) AS best_placement, count(*) FILTER (WHERE placement = 1) AS wins
FROM participant_results WHERE search_type = 'total' GROUP BY handler"""


def competition_summary(participants: DataFrame) -> DataFrame:
    """One line per loaded competition: metadata, sections, starters, mean total points, winner.

    The fact table is reduced by one hash aggregate (numeric buffers only) per
    (competition, metadata, section); string minimums and the section count
    are then taken over that much smaller table, and the winner's name - the
    first section's row placed first with the least row position - is joined
    back from the few such rows.
    """
    occ = ["batch_id", "comp_seq"]
    meta = ["comp_date", "location", "comp_type", "comp_class", "organizer"]
    first = F.col("section_idx") == 0
    winner_row = F.when(first & (F.col("placement") == 1), F.col("row_idx"))
    per_section = participants.groupBy(*occ, *meta, "section_idx").agg(
        F.count_if(first).alias("_starters"),
        F.sum(F.when(first, F.col("points"))).alias("_sum_points"),
        F.count(F.when(first, F.col("points"))).alias("_n_points"),
        F.min(winner_row).alias("_win_row"),
    )
    summary = per_section.groupBy(*occ).agg(
        *[F.min(c).alias(c) for c in meta],
        F.count_distinct("section_idx").cast("int").alias("sections"),
        F.sum("_starters").cast("long").alias("starters"),
        (F.sum("_sum_points") / F.sum("_n_points")).alias("avg_total_points"),
        F.min("_win_row").alias("_win_row"),
    )
    winners = (
        participants.filter(first & (F.col("placement") == 1))
        .select(*occ, F.col("row_idx").alias("_win_row"), F.col("dog_full_name").alias("winner"))
        .dropDuplicates([*occ, "_win_row"])
    )
    return summary.join(winners, [*occ, "_win_row"], "left").select(
        *occ, *meta, "sections", "starters", "avg_total_points", "winner"
    )


COMPETITION_SUMMARY_SQL = """
SELECT batch_id, comp_seq, min(comp_date) AS comp_date, min(location) AS location, min(comp_type) AS comp_type,
       min(comp_class) AS comp_class, min(organizer) AS organizer,
       CAST(count(DISTINCT section_idx) AS INTEGER) AS sections,
       CAST(count_if(section_idx = 0) AS BIGINT) AS starters,
       avg(CASE WHEN section_idx = 0 THEN points END) AS avg_total_points,
       arg_min(dog_full_name, row_idx) FILTER (WHERE section_idx = 0 AND placement = 1) AS winner
FROM participant_results GROUP BY batch_id, comp_seq"""


# --------------------------------------------------------------------------- filters as SQL

FILTER_SEARCHES_SQL = "SELECT * FROM participant_results WHERE search_type = 'total'"

DOG_SEARCHES_SQL = f"SELECT * FROM participant_results WHERE dog_full_name = {BUSIEST_DOG_SQL}"

NUMERIC_ROWS_SQL = """
SELECT batch_id, comp_seq, section_idx, row_idx, start_number, placement FROM participant_results
WHERE search_type = 'total' AND start_number IS NOT NULL AND placement IS NOT NULL"""


# --------------------------------------------------------------------------- judges and teams


def judge_leniency(participants: DataFrame) -> DataFrame:
    """How generous each judge is: mean points given versus all judges of the same search type and class.

    Over single searches (search type neither ``total`` nor ``''``), a row
    counts once per distinct judge it names. ``leniency`` is the judge's mean
    points minus the mean of every judged row of the same (search_type,
    comp_class); both sides are grouped aggregates joined on the small
    (search_type, comp_class) key.
    """
    rows = participants.filter(~F.col("search_type").isin("total", "") & F.col("points").isNotNull())
    names = judge_names(F.col("judges"))
    judged = rows.select(F.explode(names).alias("judge"), "search_type", "comp_class", "points")
    per_judge = judged.groupBy("judge", "search_type", "comp_class").agg(
        F.count(F.lit(1)).alias("searches"), F.avg("points").alias("avg_points")
    )
    per_group = judged.groupBy("search_type", "comp_class").agg(F.avg("points").alias("group_avg_points"))
    return per_judge.join(per_group, ["search_type", "comp_class"]).select(
        "judge", "search_type", "comp_class", "searches", "avg_points", "group_avg_points",
        (F.col("avg_points") - F.col("group_avg_points")).alias("leniency"),
    )


JUDGE_LENIENCY_SQL = f"""
WITH r AS (SELECT *, list_distinct(list_filter(list_transform(string_split(judges, ', '),
              lambda s: regexp_replace(s, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')), lambda s: s <> '')) AS js
           FROM participant_results WHERE search_type NOT IN ('total', '') AND points IS NOT NULL),
e AS (SELECT unnest(js) AS judge, search_type, comp_class, points FROM r),
j AS (SELECT judge, search_type, comp_class, count(*) AS searches, avg(points) AS avg_points FROM e GROUP BY ALL),
g AS (SELECT search_type, comp_class, avg(points) AS group_avg_points FROM e GROUP BY ALL)
SELECT judge, j.search_type, j.comp_class, searches, avg_points, group_avg_points, avg_points - group_avg_points AS leniency
FROM j JOIN g ON j.search_type = g.search_type AND j.comp_class = g.comp_class"""


def handler_dog_pairs(participants: DataFrame) -> DataFrame:
    """Team histories: per (handler, registered dog name) over total sections, both non-blank.

    Starts, mean total points, best placement and the first and last ISO
    competition dates of the team.
    """
    rows = filter_searches(participants).filter(~is_blank("handler") & ~is_blank("dog_full_name"))
    iso = iso_date_number("comp_date")
    return rows.groupBy("handler", "dog_full_name").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg("points").alias("avg_points"),
        F.min("placement").alias("best_placement"),
        F.min(iso).alias("_first"),
        F.max(iso).alias("_last"),
    ).select("handler", "dog_full_name", "starts", "avg_points", "best_placement",
             _date_or_null("_first").alias("first_date"), _date_or_null("_last").alias("last_date"))


HANDLER_DOG_PAIRS_SQL = f"""
SELECT handler, dog_full_name, count(*) AS starts, avg(points) AS avg_points, min(placement) AS best_placement,
       min({_DUCK_ISO}) AS first_date, max({_DUCK_ISO}) AS last_date
FROM participant_results
WHERE search_type = 'total' AND NOT ({_DUCK_BLANK.format(c='handler')}) AND NOT ({_DUCK_BLANK.format(c='dog_full_name')})
GROUP BY handler, dog_full_name"""
