"""One spelling per dog, person, breed, place and club.

Values of a column that differ only in case and white space are one value, written the way most rows write it. The
spellings are chosen on the distinct values, and only values that change are joined back to the rows, so the table itself is
not shuffled for it unless very many values change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlab.functions.text import normal_name, squash_ws
from scentlab.operators.rating import competition_date
from scentlab.session import materialize

NAME_COLUMNS = ["handler", "dog_call_name", "dog_full_name", "dog_breed", "location", "organizer", "coordinator"]


def _spellings(participants: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """How often each value occurs, white space already evened out, and the best spelling of those that are the ``same``."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), squash_ws(c).alias("value")) for c in columns])
    counts = participants.select(F.explode(values).alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    # The most frequent spelling; of equally frequent ones the least.
    best = counts.groupBy("column", F.lower("value").alias("same")).agg(F.min(F.struct((-F.col("n")).alias("order"), "value")).alias("best"))
    return counts, best.select("column", "same", F.col("best.value").alias("spelling"))


def changed_spellings(participants: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, spelling) for values, white space already evened out, that are better written another way."""
    counts, best = _spellings(participants, columns)
    return (
        counts.withColumn("same", F.lower("value"))
        .join(best, ["column", "same"])
        .filter(F.col("value") != F.col("spelling"))
        .select("column", "value", "spelling")
    )


def without_spelling(participants: DataFrame, columns: list[str] = NAME_COLUMNS) -> DataFrame:
    """The rows with these columns in normal form. Rows are equal here exactly when they are equal in one spelling."""
    return participants.withColumns({c: normal_name(c) for c in columns})


def with_spelling(rows: DataFrame, participants: DataFrame) -> DataFrame:
    """Rows from ``without_spelling`` with their names and places as ``participants`` writes them most often."""
    columns = rows.columns
    for c in [c for c in NAME_COLUMNS if c in columns]:
        best = _spellings(participants, [c])[1].select(F.col("same").alias(c), "spelling")
        rows = rows.join(best, c, "left").withColumn(c, F.col("spelling")).drop("spelling")
    return rows.select(columns)


def one_spelling(participants: DataFrame, columns: list[str] = NAME_COLUMNS) -> DataFrame:
    """The rows with one spelling per value of each of the columns; NULL stays NULL."""
    changed = materialize(changed_spellings(participants, columns), "spellings")
    rows = participants.withColumns({c: squash_ws(c) for c in columns})
    for c in columns:
        spelled = changed.filter(F.col("column") == c).select(F.col("value").alias(c), F.col("spelling").alias("_spelling"))
        rows = rows.join(spelled, c, "left").withColumn(c, F.coalesce("_spelling", c)).drop("_spelling")
    return rows.select(participants.columns)


def with_day(participants: DataFrame) -> DataFrame:
    """Adds ``comp_day``, the competition's date as a date; NULL where ``comp_date`` holds none."""
    return participants.withColumn("comp_day", competition_date(F.col("comp_date")))
