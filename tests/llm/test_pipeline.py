"""Every stage of the corpus pipeline, and the whole run, on a small made-up corpus."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scentlab.llm import decontamination, language
from scentlab.llm.texts import smallest_by_hash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, size string, taken int, lang_pred string, id int"
PASSAGE = "seven quiet otters built a small wooden bridge across the frozen northern river"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    texts += [texts[0].replace(" ", "\n", 3), texts[1] + " end", "123 !", None, "", f"{texts[2][:200]} {PASSAGE} {texts[3][:200]}"]
    rows = [(n, t, "en" if n % 2 else None, f"s{n % 2}", len(t or ""), n / 7, f"size {n}", n, "mine", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus.write.parquet(f"{path}/documents.parquet")
    corpus.sparkSession.createDataFrame([("a", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_all_columns(spark, corpus, folder):
    before = {r.doc_id: r for r in corpus.collect()}
    dropped = {"language_identification": {42, 43, 44}, "exact_deduplication": {40, 44}, "near_deduplication": {40, 41}, "benchmark_decontamination": set()}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, corpus, folder)
        rows = kept.collect()
        assert kept.columns == corpus.columns + (["taken_"] if name == "source_mixing" else [])
        if name in dropped:
            assert {r.doc_id for r in rows} == before.keys() - dropped[name]
        for r in rows:
            unchanged = [c for c in corpus.columns if c not in ("text", "n_chars") or PASSAGE not in (before[r.doc_id].text or "")]
            assert [r[c] for c in unchanged] == [before[r.doc_id][c] for c in unchanged]
        if name == "benchmark_decontamination":
            assert not any(PASSAGE in (r.text or "") for r in rows)
        assert stage(spark, corpus.limit(0), folder).count() == 0


def test_run(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert len(ids) == len(found) > 30 and not ids & {40, 41, 42, 43, 44}
    assert all(r.taken == r.doc_id == r.id and r.taken_ > 0 for r in found)


def test_cutting_one_part_can_join_a_passage_of_another(spark):
    items = spark.createDataFrame([("a", "one two three"), ("b", "left half right half")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x left half one two three right half y"), (2, "left half right"), (3, "left one two three half right half")], "doc_id long, text string")
    for part_words in (500_000, 1):
        found = decontamination.remove_matches(docs, items, part_words=part_words).collect()
        assert sorted((r.doc_id, " ".join(r.text.split())) for r in found) == [(1, "x y"), (2, "left half right")]


def test_more_languages_than_a_byte_holds():
    scores = np.full((3, 300), -9.0, np.float32)
    scores[[0, 1, 2], [280, 280, 7]] = 0
    assert language.decode(scores, np.array([2, 1])).tolist() == [280, 280, 7]


def test_sample_of_large_and_small_groups(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") < 7, "few").when(F.col("id") % 2 == 0, "many").alias("lang"))
    rows = rows.union(spark.createDataFrame([(None, "few")] * 3, "id long, lang string"))
    found = smallest_by_hash(rows, "lang", "id", 100).collect()
    expected = rows.filter("lang = 'many'").orderBy(F.xxhash64("id")).limit(100).collect()
    assert {r.id for r in found if r.lang == "many"} == {r.id for r in expected}
    assert sorted(sum(r.lang == k for r in found) for k in ("few", "many", None)) == [10, 100, 100]
