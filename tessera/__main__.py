"""Command-line runner: ``python -m tessera list`` or
``python -m tessera run JOB --root FOLDER [--out PATH | --show N]``.

Under ``spark-submit`` the submitted configuration (master, memory, checkpoint
folder) is used; run with plain ``python`` it starts a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tessera.jobs import JOBS, run
from tessera.session import local_session


def session() -> SparkSession:
    """The submitted session when a master is configured, else a local one."""
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.getOrCreate()
    return local_session()


def parse_options(pairs: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs as keyword arguments; integers and decimals become numbers."""
    options: dict[str, object] = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"expected NAME=VALUE, got {pair!r}")
        for convert in (int, float):
            try:
                options[name] = convert(value)
                break
            except ValueError:
                continue
        else:
            options[name] = value
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Run a named analytics job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs with their one-line descriptions")
    go = sub.add_parser("run", help="run one job")
    go.add_argument("job", choices=sorted(JOBS))
    go.add_argument("--root", required=True, help="folder holding the input tables as <name>.parquet")
    go.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                    help="a job parameter, e.g. --option user_id=42 (numbers are converted)")
    where = go.add_mutually_exclusive_group()
    where.add_argument("--out", help="write the result as Parquet to this new folder")
    where.add_argument("--show", type=int, default=20, help="print this many result rows (default 20)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0

    spark = session()
    result = run(spark, args.job, args.root, **parse_options(args.option))
    if args.out:
        result.write.mode("error").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
