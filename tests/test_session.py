"""Scratch folders live under the checkpoint directory; only folders made by ``materialize`` are removed."""

import os

from scentlab.session import checkpoint_root, materialize, remove_materialized, scratch_path


def test_scratch_paths_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_round_trip_and_removal(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    stored = materialize(df, "unit")
    folder = stored.scratch_folder.replace("file:", "")
    assert sorted(r.n for r in stored.collect()) == list(range(10))
    assert os.path.isdir(folder)
    remove_materialized(stored)
    assert not os.path.exists(folder)
    remove_materialized(df)  # not made by materialize: nothing happens
    assert sorted(r.n for r in df.collect()) == list(range(10))
