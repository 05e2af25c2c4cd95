"""Run one named job over a data folder and write its result as Parquet.

    python -m tabsift table_jobs.clean_table /data/folder /out/clean_table
    python -m tabsift study_jobs.compare_preprocessing /data/folder --show

The job is ``<module>.<function>`` under ``tabsift.plans``; it takes
``(spark, folder)``. Without an output folder the result is shown instead.
The session comes from ``spark-submit``/the environment when one is active,
otherwise a local one is started. Tables written on the way are removed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tabsift.session import local_session, temporary_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabsift", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function> under tabsift.plans, e.g. table_jobs.clean_table")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--show", action="store_true", help="print the result")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tabsift.plans.{module_name}"), function_name)
    spark = SparkSession.getActiveSession() or local_session()
    with temporary_tables(spark):
        result = job(spark, args.folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        if args.show or not args.output:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
