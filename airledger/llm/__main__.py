"""Runs one training-data job on a corpus folder, and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airledger.llm import (
    decontamination,
    grid_join,
    language,
    licenses,
    main_text,
    mixing,
    quality,
    secret_scan,
    simhash,
    warc,
)
from airledger.session import start_session

JOBS = (
    warc.archived_pages,
    main_text.page_texts,
    language.document_languages,
    quality.document_quality,
    simhash.simhash_components,
    grid_join.embedding_components,
    decontamination.benchmark_leaks,
    secret_scan.document_secrets,
    licenses.file_licenses,
    mixing.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m airledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.add_argument(
            "corpus", help="the folder with the job's tables, as <table>.parquet"
        )
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
