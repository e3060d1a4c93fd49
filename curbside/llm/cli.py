"""Run a corpus job over a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.cli.options import deliver
from curbside.llm import plans
from curbside.session import create_session

JOBS = (
    plans.page_articles,
    plans.document_languages,
    plans.toxicity_scores,
    plans.personal_data_spans,
    plans.document_digests,
    plans.simhash_groups,
    plans.embedding_neighbours,
    plans.source_mix,
    plans.packed_sequences,
    plans.shard_manifest,
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]] = JOBS,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="a folder with each table as <name>.parquet",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; if left out, the first rows are printed",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = create_session(f"curbside {args.job.__name__}", args.master)
    deliver(args.job(spark, args.data_dir), args.output)
