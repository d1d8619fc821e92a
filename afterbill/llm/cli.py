"""Command-line interface for corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from afterbill.llm.jobs import JOBS
from afterbill.session import build_session
from afterbill.storage.journal import Journal


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and publish its result as Parquet under the job name, with any files it writes under ``files``."""
    parser = argparse.ArgumentParser(
        prog="afterbill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("input", help="folder of NAME.parquet")
        subparser.add_argument("output_dir", help="folder to publish in")
    options = parser.parse_args(argv)

    spark = spark or build_session()
    job = JOBS[options.job]
    with Journal(spark, options.output_dir).new_version() as version:
        output_args = (
            [version.add("files")]
            if "output_dir" in inspect.signature(job).parameters
            else []
        )
        job(spark, options.input, *output_args).write.parquet(version.add(options.job))
    for name in version.outputs:
        print(f"Published {version.path(name)}")
