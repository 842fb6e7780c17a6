"""Command line for spark-submit: run one job and write its result as Parquet.

    spark-submit -m blotter JOB TABLES_FOLDER OUTPUT_FOLDER

``arrest_model_comparison`` writes its leaderboard, stage counts and best
model under OUTPUT_FOLDER; every other job writes its result table there.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from blotter.plans import analytics, approximate, evaluation, ingest, prediction, quality, streams

MODULES = [analytics, approximate, evaluation, ingest, prediction, quality, streams]


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. arrest_rate_by_category")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="output folder")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    if args.job == "arrest_model_comparison":
        prediction.run_comparison_job(spark, args.tables, args.output)
        return
    for module in MODULES:
        job = getattr(module, args.job, None)
        if callable(job):
            job(spark, args.tables).write.parquet(args.output)
            return
    parser.error(f"unknown job {args.job!r}; known jobs: {', '.join(job_names())}")


if __name__ == "__main__":
    main()
