"""Command line: run one job over a folder of tables and save its result.

    python -m keyloom --list
    python -m keyloom unique_locations_per_product /data/tables /data/out/locations
    python -m keyloom top_n_by_sum /data/tables /data/out/top --set n=25
    spark-submit --master yarn keyloom/__main__.py relative_frequency /data/tables /data/out/rf

The result is written as Parquet (``--format`` also accepts ``json`` and
``csv``; ``csv`` suits only results without list columns). The Spark session
comes from the environment (``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import keyloom.plans


def jobs() -> dict[str, Callable]:
    """Every table-bound job: functions of ``(spark, folder)`` in ``keyloom.plans``."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(keyloom.plans.__path__):
        module = importlib.import_module(f"keyloom.plans.{info.name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "folder"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyloom", description="Run a keyed-data job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may repeat")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")

    kinds = {n: type(p.default) for n, p in inspect.signature(registry[args.job]).parameters.items() if p.default is not p.empty}
    options = dict(pair.partition("=")[::2] for pair in args.set)
    if unknown := sorted(options.keys() - kinds):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}; it takes {sorted(kinds) or 'none'}")
    read = {int: int, float: float, bool: lambda v: v.lower() == "true"}
    try:
        options = {n: read.get(kinds[n], str)(v) for n, v in options.items()}
    except ValueError as problem:
        parser.error(str(problem))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keyloom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder, **options)
    result.write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
