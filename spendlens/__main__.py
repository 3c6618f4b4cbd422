"""Run one job over a folder of tables: ``python -m spendlens JOB DATA_DIR``.

The result is written under ``spark.checkpoint.dir`` (Parquet, one folder per
run) and its location printed; ``--show N`` also prints the first N rows.
``--layout folder`` reads each table from a ``<name>/`` folder of part files.
``--format csv`` reads headed CSV exports and a text click log. ``--set min_loan=500``
sets a parameter of the job. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
from decimal import Decimal

from pyspark.sql import SparkSession

from spendlens import jobs
from spendlens.runtime import run_folder
from spendlens.sources import DataFolder


def available() -> dict:
    """Every job of :mod:`spendlens.jobs` that takes a session and a data folder, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def parameters(job, settings: list[str]) -> dict:
    """``name=value`` texts as arguments of ``job``, each of its default's type; tuples are comma-separated."""

    def typed(text: str, default):
        if isinstance(default, tuple):
            return tuple(typed(piece, default[0]) for piece in text.split(","))
        if isinstance(default, float):
            return float(text)
        if isinstance(default, int):
            return int(text) if text.lstrip("-").isdigit() else Decimal(text)
        return text

    known = inspect.signature(job).parameters
    given = dict(setting.split("=", 1) for setting in settings)
    for name in given:
        if name not in list(known)[2:]:
            raise SystemExit(f"{job.__name__} has no parameter {name}")
    return {name: typed(text, known[name].default) for name, text in given.items()}


def main() -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="spendlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument(
        "--layout", choices=("file", "folder"), default="file",
        help="tables as <name>.parquet files (default) or <name>/ folders of part files",
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"spendlens-{args.job}").getOrCreate()
    data = DataFolder(spark, args.data_dir, fmt=args.format, layout=args.layout)
    result = table[args.job](spark, data, **parameters(table[args.job], args.set))
    out = f"{run_folder(spark, args.job)}/output"
    result.write.parquet(out)
    print(out)
    if args.show:
        spark.read.parquet(out).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
