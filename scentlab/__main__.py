"""Command line: ``python -m scentlab JOB DATA_DIR [--out PATH] [--format parquet|json|show] [--param k=v ...]``.

Runs one job over the tables in DATA_DIR and writes the result (or prints
its first rows). ``python -m scentlab --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import json
import sys

from scentlab.plans import catalog
from scentlab.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scentlab", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="output folder (required unless --format show)")
    parser.add_argument("--format", default="show", choices=["parquet", "json", "show"])
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value (value may be JSON)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(sorted(catalog.jobs())))
        return 0
    if not args.job or not args.data_dir:
        parser.error("job and data_dir are required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"scentlab-{args.job}")
    df = catalog.run(spark, args.job, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.format == "show":
        df.show(20, truncate=80)
    else:
        if not args.out:
            parser.error("--out is required for parquet and json output")
        getattr(df.write.mode("errorifexists"), args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
