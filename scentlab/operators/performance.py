"""How dogs perform: over their starts in a class, against their rivals, and in total against the single searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlab.functions.text import is_blank, normal_name
from scentlab.operators.flatten import CLASSES, without_repeats
from scentlab.operators.rating import COMP, competition_date

SEARCH = [*COMP, "section_idx"]
# What ``learning_curve`` reads.
CURVE_COLUMNS = [*COMP, "search_type", "comp_class", "dog_full_name", "comp_date", "points"]
# What ``dog_strengths`` reads.
STRENGTH_COLUMNS = [*SEARCH, "search_type", "dog_full_name", "points", "time_s"]


def learning_curve(participants: DataFrame) -> DataFrame:
    """Per class and number of the start: dogs that got there, their mean total points, and the mean gain since start 1.

    A dog's competitions in a class are numbered by date; those without a readable date are left out. A start without
    points takes a number but enters no mean.
    """
    rows = participants.filter((F.col("search_type") == "total") & F.col("comp_class").isin(CLASSES) & ~is_blank("dog_full_name"))
    starts = rows.groupBy(*COMP, "comp_class", "dog_full_name").agg(
        F.max("points").alias("points"), F.min(competition_date(F.col("comp_date"))).alias("day")
    )
    dates = starts.groupBy(*COMP).agg(F.min("day").alias("day")).filter(F.col("day").isNotNull())
    in_order = Window.partitionBy("dog_full_name", "comp_class").orderBy("day", *COMP)
    numbered = starts.drop("day").join(dates, COMP).select(
        "comp_class", "points", F.row_number().over(in_order).alias("start_no"), F.first("points").over(in_order).alias("first_points")
    )
    return numbered.groupBy("comp_class", "start_no").agg(
        F.count(F.lit(1)).alias("dogs"), F.avg("points").alias("avg_points"), F.avg(F.col("points") - F.col("first_points")).alias("avg_gain")
    )


def total_score_check(participants: DataFrame) -> DataFrame:
    """Every dog's total result minus the sum of its searches; anything but 0 hints at a page that was read wrongly.

    A difference is NULL unless the dog has one row in every search of the competition for each of its total rows, all
    with a value. Repeated rows count once.
    """
    is_total = F.col("search_type") == "total"
    named = participants.withColumn("norm_name", normal_name("dog_full_name"))
    dog = [*COMP, "norm_name"]
    rows = without_repeats(named.filter(F.col("norm_name") != ""), [*dog, "search_type", "points", "faults", "time_s"], by=dog)
    sections = participants.filter(~is_total).select(*SEARCH).distinct().groupBy(*COMP).agg(F.count("section_idx").alias("sections"))
    signed = lambda c: F.sum(F.when(is_total, F.col(c)).otherwise(-F.col(c)))
    dogs = (
        rows.groupBy(*dog)
        .agg(
            F.count_if(is_total).alias("total_rows"),
            F.count_if(~is_total).alias("search_rows"),
            *[F.when(F.count(c) == F.count(F.lit(1)), signed(c)).alias(c) for c in ("points", "faults", "time_s")],
        )
        .filter(F.col("total_rows") > 0)
    )
    complete = (F.col("search_rows") > 0) & (F.col("search_rows") == F.col("total_rows") * F.col("sections"))
    return dogs.join(sections, COMP, "left").select(
        *COMP, "norm_name", "total_rows", "search_rows",
        F.when(complete, F.col("points")).alias("points_diff"),
        F.when(complete, F.col("faults")).alias("faults_diff"),
        # Adding 0 turns a negative zero into zero.
        F.when(complete, F.round("time_s", 2) + F.lit(0.0)).alias("time_diff"),
    )


def dog_strengths(participants: DataFrame) -> DataFrame:
    """Per dog and search type its mean points and time, and the means of its rivals in the very same searches.

    What the rivals reached comes from the sums of the whole search minus the dog's own row, so no pairs of dogs are
    formed and a search of any size is an ordinary aggregate.
    """
    rows = participants.filter(~F.col("search_type").isin("total", "") & (F.col("dog_full_name") != ""))
    measures = {"points": "points", "time_s": "time_s"}
    sums = rows.groupBy(*SEARCH).agg(*[f(c).alias(f"{n}_{c}") for c in measures for n, f in (("sum", F.sum), ("n", F.count))])
    joined = rows.select(*SEARCH, "dog_full_name", "search_type", *measures).join(sums, SEARCH)
    compared = lambda c: F.col(c).isNotNull() & (F.col(f"n_{c}") > 1)
    own = lambda c: F.avg(F.when(compared(c), F.col(c)))
    rivals = lambda c: F.avg(F.when(compared(c), (F.col(f"sum_{c}") - F.col(c)) / (F.col(f"n_{c}") - 1)))
    return joined.groupBy("dog_full_name", "search_type").agg(
        F.count(F.lit(1)).alias("searches"), own("points").alias("avg_points"), rivals("points").alias("rival_points"),
        own("time_s").alias("avg_time_s"), rivals("time_s").alias("rival_time_s"),
    )
