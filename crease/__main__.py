"""Run one job from the command line and write its result as Parquet.

    python -m crease season_batting_stats /data/league /data/reports/season_batting_stats
    python -m crease --list

The job reads the table folder and its result is written to the output
folder, which must not exist yet. Spark settings come from the usual places
(``spark-submit --conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from crease import jobs
from crease.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crease", description="Run a crease job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, for example season_batting_stats")
    parser.add_argument("tables", nargs="?", help="folder holding the five source tables")
    parser.add_argument("out", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("job, tables and out are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"crease-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables)
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
