"""Line deduplication against a plain version of its rule. All texts are made up for the tests."""

import collections
import hashlib
import random

import pytest

from scentlab.llm import line_dedup


def key(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def brute(rows, min_docs, min_chars):
    """Per row the number of lines, of dropped lines and the remaining text."""
    holders = collections.defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    last = {k: max(ids, key=lambda d: -1 if d is None else d) for k, ids in holders.items() if len(ids) >= min_docs}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(key(x), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_rows():
    rng = random.Random(1)
    common = ["a shared line of the site, É and all", "Menu | About | Contact us today", "ß" * 12, "short", ""]
    rows = []
    for n in range(60):
        lines = [rng.choice(common) if rng.random() < 0.5 else f"own line {n} {rng.random()}" for _ in range(rng.randint(1, 9))]
        lines = [rng.choice(["", "  ", "\t"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) + rng.choice(["", "\r", "\x0b "]) for x in lines]
        rows.append((n, "\n".join(lines)))
    return rows + [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join([common[0]] * 30)), (5, common[0]), (5, common[0]), (None, common[0] + "\n"), (None, "x")]


@pytest.mark.parametrize("min_docs,min_chars", [(5, 10), (2, 1), (1, 0), (1000, 10)])
def test_equals_the_plain_rule(spark, min_docs, min_chars):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = line_dedup.drop_repeated_lines(docs, min_docs=min_docs, min_chars=min_chars).collect()
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found]
    assert sorted(got, key=repr) == sorted(brute(rows, min_docs, min_chars), key=repr)


def test_other_columns_stay_and_counts_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a\nb", 7, "x", "y")], "doc_id long, text string, n_lines int, digest string, id string")
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "digest", "id", "n_lines", "n_dropped"]
    assert found.collect() == [(1, "a\nb", "x", "y", 2, 0)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_text_of_very_many_lines(spark):
    shared = "this line stands in both of the two documents"
    texts = ["\n".join(shared if n % 2 else f"{k} {n}" for n in range(200_000)) for k in range(2)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_docs=2).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped) for r in found) == [(0, 200_000, 100_000), (1, 200_000, 0)]


def test_report(spark, tmp_dir):
    rows = [(n, "One line that is long enough to count as repeated\nown %d" % n) for n in range(6)] + [(9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = line_dedup.line_report(spark, tmp_dir)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    expected = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in brute(rows, 5, 40)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
