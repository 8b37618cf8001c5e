"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m isobar <job> --data <landed tables folder> --out <result folder> [--param name=value ...]
    python -m isobar --list

``<job>`` is a function name of :mod:`isobar.plans.jobs`; ``--param`` passes
keyword arguments (station keys stay text, lists are split on commas).  The result is written with
overwrite mode to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _value(text: str, kind: str):
    """The text as the job's parameter declares it: list (split on commas), text, or else a number where it is one."""
    if "list" in kind:
        return text.split(",")
    if "str" in kind:
        return text
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def available_jobs() -> dict:
    from isobar.plans import jobs

    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m isobar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data or not args.out:
        parser.print_usage(sys.stderr)
        print("unknown job or missing --data/--out; try --list", file=sys.stderr)
        return 2
    params = dict(p.split("=", 1) for p in args.param)
    kinds = {k: str(p.annotation) for k, p in inspect.signature(jobs[args.job]).parameters.items()}
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"isobar-{args.job}").getOrCreate()
    try:
        result = jobs[args.job](spark, args.data, **{k: _value(v, kinds.get(k, "")) for k, v in params.items()})
        result.write.mode("overwrite").parquet(args.out)
    except Exception as err:  # a failed job fails the process
        print(f"{args.job} failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
