"""No rows in, no rows out (and one row of zeros for whole-table counts)."""

import pytest
from pyspark.sql import functions as F

from scentlab.operators import approx, flatten, reports
from scentlab.sources import tables


@pytest.fixture(scope="module")
def empty(spark, data_root):
    return tables.participant_results(spark, f"{data_root}/sf0.001").filter(F.lit(False))


def test_whole_table_counts_of_nothing(empty):
    assert tuple(reports.overview(empty).first()) == (0, 0, 0, 0)
    assert tuple(approx.approx_overview(empty).first()) == (0, 0.0, 0.0, 0.0, 0.0)
