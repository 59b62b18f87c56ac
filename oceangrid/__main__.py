"""Run one job from the command line.

    python -m oceangrid --list
    python -m oceangrid <job> <tables_dir> [--out DIR] [--show N]

A job is any `<name>_job` function of the plans and streaming modules. Its
result is written as Parquet to --out, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from oceangrid.plans import (archive_jobs, audit_jobs, catalog_jobs, ensemble_jobs, io_jobs,
                             pipelines, selection_jobs, spatial_jobs, status_jobs, temporal_jobs, transport_jobs)
from oceangrid.session import get_session
from oceangrid.streaming import jobs as streaming_jobs

MODULES = [temporal_jobs, spatial_jobs, catalog_jobs, ensemble_jobs, archive_jobs, audit_jobs,
           pipelines, io_jobs, selection_jobs, status_jobs, transport_jobs, streaming_jobs]


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_job") and not name.startswith("_") and callable(getattr(mod, name)):
                jobs[name[:-4]] = getattr(mod, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m oceangrid", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, such as local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error("give a job from --list and the folder of input tables")
    spark = get_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
