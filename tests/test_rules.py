"""Edge cases of the column rules: durations, link-text metadata, labels, judges, result items, keys.

All names and texts below are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F
from scentlab.functions.text import arr_key, normal_name, tokens, ustrip


def evaluate(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {schema}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


METADATA_CASES = [
    ("2025-01-15 Lund - TEM - NW2 Arrangör: Klubb A Anordnare: Klubb B", ("2025-01-15", "Lund", "TEM", "NW2", "Klubb A", "Klubb B")),
    ("2025-01-15 Upplands Väsby TSM NW1", ("2025-01-15", "Upplands", "TSM", "NW1", "", "")),
    ("15/1/25 TEM NW3", ("15/1/25", "", "TEM", "NW3", "", "")),
    ("2024-05-01 Lund - Inomhus - ELIT", ("2024-05-01", "Lund", "Inomhus", "ELIT", "", "")),
    ("2024-05-01 Lund Arrangör: a b c d e f", ("2024-05-01", "Lund", "", "", "a b c d e", "")),
    ("2024-05-01 Lund Anordnare: X Arrangör: Y", ("2024-05-01", "Lund", "", "", "", "X Arrangör: Y")),
    ("2021-01-22  Västerlunda – TSM – NW1 Arrangör: Sökhundarna Åsåsen Anordnare: Myrberga",
     ("2021-01-22", "Västerlunda", "TSM", "NW1", "Sökhundarna Åsåsen", "Myrberga")),
    ("Kalender", ("", "", "", "", "", "")),
    (None, ("", "", "", "", "", "")),
    ("2024-05-01 Lund Arrangör: Anordnare:", ("2024-05-01", "Lund", "", "", "", "")),
]


def test_arr_key(spark):
    values = ["https://x/?page=showres&arr=7&sok=0", "?page=showres&narr=5&arr=7", "/tavling/5", "?arr=", "?arr=5arr=6&x"]
    assert evaluate(spark, values, arr_key) == ["7", "5", None, "", "5"]


def test_white_space_helpers(spark):
    values = ["  a\tb  ", "\x1fx\x1c"]
    assert evaluate(spark, values, tokens) == [["a", "b"], ["x"]]
    assert evaluate(spark, values, ustrip) == ["a\tb", "x"]
    assert evaluate(spark, [" Albys  GLADA\tZelda "], normal_name) == ["albys glada zelda"]


@pytest.mark.parametrize("text", ["Visa total", " Visa  total ", "total"])
def test_total_button(spark, text):
    from scentlab.operators.pages import is_total_button

    assert evaluate(spark, [text], is_total_button) == [True]
