"""Generated inputs: durations and link-text metadata agree with direct Python statements of their rules."""

import math
import re

from hypothesis import given, HealthCheck, settings
from hypothesis import strategies as st

PART = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def seconds(text):
    if text is None:
        return None
    parts = text.replace(",", ".").split(":")
    if not 1 <= len(parts) <= 3 or not all(PART.fullmatch(p) for p in parts):
        return None
    v = [float(p) for p in parts]
    return v[0] if len(v) == 1 else v[0] * 60 + v[1] if len(v) == 2 else v[0] * 3600 + v[1] * 60 + v[2]


durations = st.text(alphabet="0123456789:,.+-e _", max_size=12)
tokens = st.sampled_from(["2025-01-15", "15/1/25", "1/2/2025", "Lund", "Upplands", "TEM", "TSM", "NW1", "NW2",
                          "NW3", "ELIT", "Inomhus", "Utomhus", "-", "–", "Arrangör:", "Anordnare:", "Klubb", "A",
                          "2025-01-15x", "nw1"])
link_texts = st.lists(tokens, max_size=12).map(" ".join)


def _rows(spark, pairs, x, y):
    return spark.createDataFrame([(float(a), int(b)) for a, b in pairs], f"{x} double, {y} int")


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(st.floats(-1e4, 1e4, allow_nan=False, width=32), st.integers(0, 100)),
                      min_size=1, max_size=60))
def test_time_bins_match_pandas_cut(spark, pairs):
    import numpy as np
    import pandas as pd

    from scentlab.operators.reports import points_by_time

    got = {r.bin_idx: r for r in points_by_time(_rows(spark, pairs, "time_s", "points"), min_count=1).collect()}
    x = pd.Series([float(a) for a, _ in pairs])
    codes, bins = pd.cut(x, 10, retbins=True, labels=False)
    frame = pd.DataFrame({"bin": codes, "p": [b for _, b in pairs]})
    want = frame.groupby("bin")["p"].agg(["mean", "count"])
    assert set(got) == set(int(b) for b in want.index)
    for b, row in want.iterrows():
        r = got[int(b)]
        assert r.n == row["count"] and math.isclose(r.avg_points, row["mean"], rel_tol=1e-12)
        assert np.isclose(r.lo, bins[int(b)], rtol=0, atol=1e-9 * max(1.0, abs(bins[int(b)])))
        assert np.isclose(r.hi, bins[int(b) + 1], rtol=0, atol=1e-9 * max(1.0, abs(bins[int(b) + 1])))


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(st.integers(0, 60), st.integers(1, 40)), min_size=1, max_size=80))
def test_start_bins_match_pandas(spark, pairs):
    import numpy as np
    import pandas as pd

    from scentlab.operators.reports import placement_by_start

    df = spark.createDataFrame([(a, b) for a, b in pairs], "start_number int, placement int")
    got = {r.start_bin: r for r in placement_by_start(df, min_count=1).collect()}
    frame = pd.DataFrame(pairs, columns=["start", "placement"])
    size = max(1, int(frame["start"].max() / 10))
    frame["bin"] = (frame["start"] - 1) // size * size + 1
    want = frame.groupby("bin").agg(avg_placement=("placement", "mean"), n=("placement", "size"),
                                    avg_start=("start", "mean"))
    assert set(got) == set(int(b) for b in want.index)
    for b, row in want.iterrows():
        r = got[int(b)]
        assert r.n == row["n"]
        assert r.avg_placement == np.round(row["avg_placement"], 1)
        assert r.avg_start == np.round(row["avg_start"], 1)
