"""Streaming jobs: the final result does not depend on micro-batching, and a restart repeats nothing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from scentlab.streaming import jobs
from tests.oracle import duck


def split_table(src_file, out_dir, parts, order_by=None, reverse=False):
    """Write the rows of one Parquet table as ``parts`` files (optionally reordered)."""
    table = pq.read_table(src_file)
    if order_by:
        table = table.sort_by([(order_by, "descending" if reverse else "ascending")])
    os.makedirs(out_dir, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_participant_totals_any_batching_and_restart(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.001"
    src = f"{tmp_dir}/src"
    split_table(f"{d}/participant_results.parquet", f"{tmp_dir}/all", 4)
    os.makedirs(src)
    sink, ckpt = f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    for i in range(2):
        os.rename(f"{tmp_dir}/all/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    jobs.run_participant_totals(spark, src, sink, ckpt, max_files=1, compact_every=2)
    # Stop, new files arrive, restart from the same checkpoint.
    for i in range(2, 4):
        os.rename(f"{tmp_dir}/all/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    jobs.run_participant_totals(spark, src, sink, ckpt, max_files=1, compact_every=2)
    jobs.run_participant_totals(spark, src, sink, ckpt, max_files=1, compact_every=2)
    assert jobs.sinks.complete_bases(spark, sink) == [2]
    got = sorted(tuple(r) for r in jobs.read_participant_totals(spark, sink).collect())
    want = duck(d).execute(
        """SELECT comp_class, search_type, count(*), count(points), CAST(coalesce(sum(points), 0) AS BIGINT),
                  CASE WHEN count(points) > 0 THEN sum(points) / count(points) END
           FROM participant_results GROUP BY ALL"""
    ).fetchall()
    assert got == sorted(want)


def test_page_results_keep_no_state_and_ignore_late_older_fetches(spark, tmp_dir):
    url = "https://results.example/?arr=1&sok=0"
    day = lambda d: dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc)
    page = lambda *places: "<ul>" + "".join(f"<li>Placering: {p}</li>" for p in places) + "</ul>"
    arrivals = [[(2, page(1, 2)), (3, page(7)), (3, page(7))], [(1, page(4, 5, 6)), (4, None)], [(3, page(7))]]
    os.makedirs(f"{tmp_dir}/src")
    for n, fetches in enumerate(arrivals):
        rows = [{"url": url, "fetched_at": day(d), "http_status": 200, "html": html} for d, html in fetches]
        types = pa.schema([("url", pa.string()), ("fetched_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("html", pa.string())])
        pq.write_table(pa.Table.from_pylist(rows, types), f"{tmp_dir}/src/part-{n}.parquet")
        jobs.run_page_results(spark, f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt", compact_every=1)
        assert [(r.url, r.row_idx, r.placement) for r in jobs.read_page_results(spark, f"{tmp_dir}/sink").collect()] == [(url, 0, 7)]
    assert not os.path.exists(f"{tmp_dir}/ckpt/state")
