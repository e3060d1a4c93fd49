"""Run end-to-end jobs on a dataset directory and inspect source files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbside.cli.options import get_job, deliver
from curbside.plans.catalog import all_plans
from curbside.sources.text_files import read_csv, read_json


def plans(spark: SparkSession) -> None:
    """List the jobs available to the 'run' command."""
    for name, plan in all_plans().items():
        print(f"{name:30}{plan.__doc__.splitlines()[0]}")


def run(
    spark: SparkSession, plan: str, data_dir: str, output: str | None = None
) -> None:
    """Run a job on a dataset directory."""
    deliver(get_job(plan, all_plans())(spark, data_dir), output)


def inspect(
    spark: SparkSession, source: str, kind: str = "csv", output: str | None = None
) -> None:
    """Read CSV or JSON files with schema inference and show the schema and first rows."""
    deliver((read_csv if kind == "csv" else read_json)(spark, source), output)


COMMANDS = (plans, run, inspect)
