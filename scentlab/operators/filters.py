"""Row filters of the dashboard: search filter, one dog's rows, complete numeric rows.

Each filter is a plain equality predicate, so Catalyst pushes it into the
Parquet scan (``PushedFilters``) and row groups whose statistics exclude the
value are skipped. A filter that is not given is simply not added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlab.schemas import ROW_KEY


def filter_searches(
    participants: DataFrame,
    search_type: str = "total",
    comp_type: str | None = None,
    comp_class: str | None = None,
    judges: str | None = None,
    dog_breed: str | None = None,
) -> DataFrame:
    """Rows of one search type, optionally narrowed by type, class, judge string and breed.

    Comparison is exact on the whole string: the judge filter ``'A'`` does not
    match a row whose judges are ``'A, B'``.
    """
    if search_type is None:
        raise ValueError("search_type is mandatory")
    cond = F.col("search_type") == F.lit(search_type)
    for name, value in (
        ("comp_type", comp_type),
        ("comp_class", comp_class),
        ("judges", judges),
        ("dog_breed", dog_breed),
    ):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return participants.filter(cond)


def dog_searches(
    participants: DataFrame,
    dog: str,
    comp_type: str | None = None,
    comp_class: str | None = None,
) -> DataFrame:
    """All rows of one dog (exact registered name) under the type and class filters.

    Search type, judge and breed filters do not apply here. A blank name selects nothing.
    """
    if dog is None or (isinstance(dog, str) and dog.strip() == ""):
        return participants.filter(F.lit(False))
    cond = F.col("dog_full_name") == (dog if isinstance(dog, Column) else F.lit(dog))
    if comp_type is not None:
        cond = cond & (F.col("comp_type") == F.lit(comp_type))
    if comp_class is not None:
        cond = cond & (F.col("comp_class") == F.lit(comp_class))
    return participants.filter(cond)


def numeric_rows(df: DataFrame, columns: list[str] | tuple[str, ...] = ("start_number", "placement")) -> DataFrame:
    """Row key plus the requested columns, for rows where all of them are present.

    A float column counts as missing when NULL or NaN.
    """
    cols = list(columns)
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        present = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.filter(cond).select(*ROW_KEY, *cols)
