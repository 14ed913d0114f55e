"""Command line: ``python -m shardmerge <job> <location> [--show N] [--out PATH] [--target PATH]``.

Runs one named job on the tables at ``location`` and prints its rows, or
writes them as Parquet to a new folder with ``--out``. Jobs that write tables of
their own (merges, rankings, streams) put them under ``--target``.
"""

from __future__ import annotations

import argparse
import inspect

from shardmerge.jobs import JOBS
from shardmerge.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shardmerge")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("location", help="folder holding the shard tables and merge_plan")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    parser.add_argument("--target", default=None, help="folder for the tables that the job itself writes")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes no tables; use --out")
    spark = build_session(args.master)
    df = job(spark, args.location, **({"target": args.target} if args.target else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
