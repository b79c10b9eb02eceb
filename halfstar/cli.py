"""Command line: list the jobs, or run one over a data folder and show or write it.

    python -m halfstar list
    python -m halfstar run evaluate_stages /data/ratings --show 20
    python -m halfstar run predictions /data/ratings --write /out/predictions

The session takes the settings in ``halfstar.session.RECOMMENDED_CONF``;
``spark.checkpoint.dir`` must name a folder every executor can reach (pass it
with ``--conf spark.checkpoint.dir=...`` or in the cluster's defaults).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from halfstar.plans import approx, archives, backtest, files, holdout, ingest, model_jobs, profiling
from halfstar.streaming import jobs as streaming

MODULES = [holdout, model_jobs, backtest, profiling, ingest, archives, files, approx, streaming]


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules taking ``(spark, data_dir)``."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--write", help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--conf", action="append", default=[], help="extra key=value Spark setting")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from halfstar.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"halfstar {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").format(args.format).save(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0
