"""The command-line runner lists every job and writes a job's result."""

from scentlab.__main__ import main


def test_run_a_job_to_parquet(spark, data_root, tmp_dir):
    out = f"{tmp_dir}/top"
    assert main(["top_dogs", f"{data_root}/sf0.001", "--format", "parquet", "--out", out, "--param", "k=3"]) == 0
    assert spark.read.parquet(out).count() == 3
