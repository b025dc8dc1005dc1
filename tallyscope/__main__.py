"""Command line: run one job over a table folder and write its result.

    python -m tallyscope run word_counts /data/tables /data/out/word_counts
    python -m tallyscope list
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyscope.plans import batches, health, jobs, lifecycle, metrics, models, progress, streams, words

PLAN_MODULES = [words, batches, lifecycle, progress, metrics, health, jobs, streams, models]


def jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, folder)`` job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a table folder and write its result")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)
    registry = jobs_by_name()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tallyscope list'")
    spark = SparkSession.builder.appName(f"tallyscope {args.job}").getOrCreate()
    registry[args.job](spark, args.folder).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
