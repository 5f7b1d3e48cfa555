"""The dashboard's charts over the rows that the viewer chose, from one reading of the table.

Every chart needs the rows only by the value it is drawn over: points, faults, time, start number or dog. One
aggregate with a grouping set for each reduces the chosen rows to their distinct values, and all charts, their bin
bounds included, are worked out on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlab.operators import reports
from scentlab.session import materialize

DOG = ["dog_full_name", "batch_id", "comp_seq"]


class Summary:
    """The chosen rows, counted per value of each charted column; the attributes are the charts."""

    def __init__(self, rows: DataFrame) -> None:
        values = ["points", "faults", "time_s", "start_number"]
        sets = [*[[F.col(v)] for v in values], [F.col(c) for c in DOG]]
        code = reports.position_code(F.col("section_idx"), F.col("row_idx"))
        # Values may be NULL themselves, so the grouping id tells the sets apart, not the NULLs.
        summed = rows.select(*values, *DOG, code.alias("code"), F.col("points").alias("p"), F.col("placement").alias("place")).groupingSets(
            sets, *[F.col(c) for c in [*values, *DOG]]
        )
        self.table = materialize(
            summed.agg(
                F.grouping_id().alias("grouping"), F.count(F.lit(1)).alias("n"), F.count("p").alias("scored"), F.sum("p").alias("points_sum"),
                F.count("place").alias("placed"), F.sum("place").alias("place_sum"), F.min("code").alias("code"),
            ),
            "dashboard",
        )
        # In the grouping id, a column's bit is 0 where it is grouped by; the first column has the highest bit.
        width = len(values) + len(DOG)
        everything = (1 << width) - 1
        per = {v: self.table.filter(F.col("grouping") == everything - (1 << (width - 1 - n))) for n, v in enumerate(values)}
        dogs = self.table.filter(F.col("grouping") == everything - ((1 << len(DOG)) - 1))

        self.searches = dogs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        self.points_histogram = reports.histogram_of_counts(per["points"], "points")
        self.faults_histogram = reports.histogram_of_counts(per["faults"], "faults")
        self.time_bands = reports.time_bands_of_counts(per["time_s"])
        timed = per["time_s"].filter((F.col("scored") > 0) & F.col("time_s").isNotNull() & ~F.isnan("time_s"))
        by_time = timed.select("time_s", F.col("points_sum").alias("_sum"), F.col("scored").alias("_n"))
        self.points_by_time = reports.binned_means_of_sums(by_time, "time_s", []).withColumnRenamed("avg_y", "avg_points")
        started = per["start_number"].filter((F.col("placed") > 0) & F.col("start_number").isNotNull())
        self.placement_by_start = reports.start_bins_of_sums(
            started.select("start_number", F.col("place_sum").alias("_sum"), F.col("placed").alias("_n")), []
        )
        means = dogs.groupBy("dog_full_name").agg((F.sum("points_sum") / F.sum("scored")).alias("avg_points"), F.sum("scored").alias("n"))
        self.top_dogs = reports.best_dogs(means)
        self._dogs = dogs.select(*DOG, "code", "n")

    def dog_choices(self) -> DataFrame:
        """Every dog with its number of rows, and its ``position`` by first appearance."""
        return reports.by_first_appearance(self._dogs, [], "dog_full_name").select("position", "dog_full_name", "n")


def filtered_dashboard(rows: DataFrame) -> DataFrame:
    """All charts as one table: chart, position in the chart, x, label, value and n."""
    found = Summary(rows)
    charts = [
        ("points_histogram", found.points_histogram, "bin_start", "bin_start", None, None),
        ("faults_histogram", found.faults_histogram, "bin_start", "bin_start", None, None),
        ("time_bands", found.time_bands, "band_idx", None, "band", None),
        ("points_by_time", found.points_by_time, "bin_idx", "lo", None, "avg_points"),
        ("placement_by_start", found.placement_by_start, "start_bin", "start_bin", None, "avg_placement"),
        ("top_dogs", found.top_dogs, "rank", None, "dog_full_name", "avg_points"),
        ("searches", found.searches, None, None, None, None),
    ]
    named = lambda name, kind: (F.col(name) if name else F.lit(None)).cast(kind)
    out = found.dog_choices().select(
        F.lit("dog_choices").alias("chart"), F.col("position").cast("int").alias("position"), F.lit(None).cast("double").alias("x"),
        F.col("dog_full_name").alias("label"), F.lit(None).cast("double").alias("value"), "n",
    )
    for chart, df, order, x, label, value in charts:
        # These charts have a bounded number of rows each.
        position = F.row_number().over(Window.orderBy(order)) - 1 if order else F.lit(0)
        out = out.unionByName(df.select(
            F.lit(chart).alias("chart"), position.alias("position"), named(x, "double").alias("x"), named(label, "string").alias("label"),
            named(value, "double").alias("value"), "n",
        ))
    return out
