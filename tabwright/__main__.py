"""Run one job from the command line.

    python -m tabwright JOB FOLDER [--out PATH] [--show N]
    spark-submit --py-files tabwright.zip -m tabwright JOB FOLDER --out PATH

``JOB`` is the name of a function of ``tabwright.plans`` (``python -m tabwright --list``
prints them); ``FOLDER`` holds the Parquet tables.  With ``--out`` the result is written
as Parquet; otherwise its first rows are shown.  The session comes from the environment
(``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tabwright.plans import evaluation, keyed, labels, lines, manifest, modeling, retraining, survival

MODULES = (manifest, labels, keyed, lines, modeling, survival, evaluation, retraining)


def jobs() -> dict[str, object]:
    """Every public function of the plans that takes ``(spark, folder)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name in modeling.INPUT_SETS:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabwright", description="Run one tabwright job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabwright-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
