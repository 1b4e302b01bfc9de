"""Run one job from the command line.

    python -m nightledger <job> <source_dir> [--output PATH] [--show N]
                          [--target PATH] [--full-refresh]

With ``--output`` the result is written as Parquet (replacing the folder);
otherwise the first rows are shown.  Jobs that store tables write them under
the session's ``spark.checkpoint.dir``, or to ``--target``, where a later run
merges into them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from nightledger import jobs


def available_jobs() -> dict:
    """Public job functions of ``nightledger.jobs`` that take (spark, source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="nightledger", description="Run one nightledger job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding one <source>.parquet per source")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--target", help="folder of the stored table, for jobs that keep one")
    parser.add_argument("--full-refresh", action="store_true", help="replace the stored table")
    args = parser.parse_args(argv)
    given = {"target": args.target, "full_refresh": args.full_refresh}
    options = {name: value for name, value in given.items() if value}
    if refused := set(options) - set(inspect.signature(known[args.job]).parameters):
        parser.error(f"{args.job} does not take {', '.join(sorted(refused))}")
    spark = SparkSession.builder.appName(f"nightledger-{args.job}").getOrCreate()
    result = known[args.job](spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
