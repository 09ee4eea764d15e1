"""Run one job and write its result as Parquet.

    python -m marketlens.cli <job> <tables_dir> <out_path> [--mode errorifexists|overwrite]
                             [--run NAME] [--every "2 seconds"]
    python -m marketlens.cli --list
    PYTHONPATH=<repository> spark-submit marketlens/cli.py <job> <tables_dir> <out_path>

Jobs are the ``*_job`` functions of the ``plans`` modules, named without the suffix.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import behavior_jobs, mining_jobs, purchase_jobs, stream_jobs, text_jobs, training_jobs
from marketlens.streaming.queries import EVERY_CONF


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for module in (behavior_jobs, training_jobs, purchase_jobs, text_jobs, mining_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn):
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run a marketlens job over a folder of Parquet tables.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--run", help="name of a stream job's run, to go on where its last run stopped")
    parser.add_argument("--every", help="keep a stream job running, with a batch per interval")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs):
            print(name)
        return
    if not (args.job and args.tables_dir and args.out_path):
        parser.error("job, tables_dir and out_path are required")
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    for setting, value in ((stream_jobs.RUN_CONF, args.run), (EVERY_CONF, args.every)):
        if value:
            spark.conf.set(setting, value)
    jobs[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.out_path)


if __name__ == "__main__":
    main()
