"""Run a ferry job from the command line and print its result.

    python -m ferry replicate_direct /data/src --target /data/target
    python -m ferry check_foreign_keys /data/src
    python -m ferry --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ferry import jobs
from ferry.session import get_session


def available() -> dict:
    """Jobs taking ``(spark, source_dir, ...)`` and returning a DataFrame."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ferry", description="Run a table copy or verification job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet and source_columns")
    parser.add_argument("--target", help="target folder, for jobs that write one")
    parser.add_argument("--master", help="Spark master, for example local[*]; default: from the environment")
    parser.add_argument("--rows", type=int, default=50, help="rows of the result to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    fn = table[args.job]
    kwargs = {}
    if args.target:
        if "target_dir" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} does not write a target")
        kwargs["target_dir"] = args.target
    spark = get_session(args.master)
    fn(spark, args.source_dir, **kwargs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
