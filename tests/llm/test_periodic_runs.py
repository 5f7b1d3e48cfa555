"""Periodic runs against a direct search of every start and period. All texts are made up for the tests."""

import hashlib
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa

from scentlab.llm import periodic_runs


def brute_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q):
                stretch = words[start : start + length]
                if not any(all(stretch[i] == stretch[i + p] for i in range(length - p)) for p in range(1, q)):
                    found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of(texts):
    return [[(r["start"], r["length"], r["period"]) for r in runs] for runs in periodic_runs._runs_of_texts(pa.array(texts, pa.string()))[1]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=12), st.integers(1, 9)), max_size=6))
def test_runs_of_short_periods(parts):
    words = [w for unit, times in parts for w in unit * times]
    assert runs_of([" ".join(words)]) == [brute_runs(words)]


def test_runs_of_long_periods_in_several_texts():
    rng = random.Random(7)
    texts = []
    for n in range(120):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(1, 3)):
            unit = [rng.choice("ab" if n % 2 else "abcdefgh") for _ in range(rng.randint(1, 45))]
            words += (unit * 6)[: rng.randint(1, 6 * len(unit))]
        texts.append(words)
    assert runs_of([" ".join(w) for w in texts]) == [brute_runs(w) for w in texts]


def test_documents(spark):
    rows = [(1, "go\tgo go \n go go go home"), (2, None), (3, ""), (4, " one  two\x0b"), (None, "é " * 7), (1, "go go"), (5, "a b " * 4 + "c")]
    docs = spark.createDataFrame([(d, t, "kept", "gone") for d, t in rows], "doc_id long, text string, lang string, runs string").repartition(3)
    found = {(r.doc_id, r.text): r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(rows) and all(r.lang == "kept" for r in found.values())
    got = {d: (found[d, t].n_words, [tuple(r) for r in found[d, t].runs], found[d, t].collapsed) for d, t in rows[:5] + rows[6:]}
    assert got == {
        1: (7, [(0, 6, 1)], "go home"), 2: (0, [], ""), 3: (0, [], ""), 4: (2, [], "one two"), None: (7, [(0, 7, 1)], "é"), 5: (9, [(0, 8, 2)], "a b c"),
    }
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "x y " * 5 + "z " * 10), (2, None)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect())) == [
        (1, 2, 0, 10, 2, 5000, sha("0,10,2\n10,10,1\n"), sha("x y z")), (2, 0, None, None, None, None, sha(""), sha("")),
    ]


def test_one_word_half_a_million_times():
    begin = time.time()
    words = np.zeros(500_000, np.int64)
    assert periodic_runs.find_runs(words, words, np.arange(len(words))) == [(0, 500_000, 1)]
    assert time.time() - begin < 60
