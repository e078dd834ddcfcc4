"""Run one job from the command line.

    python -m cohortcast round1_recipients /data/campaign --out /data/results/r1
    python -m cohortcast campaign_day_run /data/campaign --as-of 2024-06-02 --state-dir /data/campaign_state
    python -m cohortcast --list

The job's result is written as Parquet to --out (a new folder; the write fails
if it exists) or, without --out, counted and a few rows shown. Jobs that write
keep their registry, exports and stream progress in --state-dir between runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import pkgutil

import cohortcast.jobs as jobs_pkg
from cohortcast.session import local_session, tune
from cohortcast.sources.tables import tables_size


def available_jobs() -> dict:
    found = {}
    for mod in pkgutil.iter_modules(jobs_pkg.__path__):
        if mod.name.startswith("_"):
            continue
        m = importlib.import_module(f"cohortcast.jobs.{mod.name}")
        for name in dir(m):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(m, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortcast")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--local-cores", type=int, default=0, help="run on a local session with N cores")
    for day in ("as-of", "start", "end", "first-day"):
        parser.add_argument(f"--{day}", type=dt.date.fromisoformat, help="a day, for jobs that take one")
    parser.add_argument("--state-dir", help="folder that a writing job continues from")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    given = {k: v for k in ("as_of", "start", "end", "first_day", "state_dir") if (v := getattr(args, k)) is not None}
    unknown = given.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.local_cores:
        spark = local_session(args.local_cores)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
        tune(spark, input_bytes=tables_size(spark, args.tables_dir))
    df = jobs[args.job](spark, args.tables_dir, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        print(df.count(), "rows")
        df.show(10, truncate=False)


if __name__ == "__main__":
    main()
