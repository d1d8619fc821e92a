"""Command-line interface: ``python -m afterbill JOB INPUT_DIR OUTPUT_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbill.jobs import JOBS
from afterbill.plans.audit.rules import LatenessRule
from afterbill.plans.loads.files import load_allow_list, load_report_archive
from afterbill.session import build_session
from afterbill.sources.schemas import SchemaError
from afterbill.sources.tables import Source, Tables
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import write_table

Job = Callable[..., DataFrame]

_FILE_LOADS = {
    loader.__name__: loader for loader in (load_allow_list, load_report_archive)
}

# argparse settings for a job's keyword-only parameters, keyed by type annotation.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    LatenessRule: {"type": LatenessRule.from_json, "metavar": "JSON"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def _add_catalog_argument(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("input", help="folder of NAME.parquet")
    subparser.add_argument(
        "--catalog",
        action="store_true",
        help="the input is a database of the catalog instead",
    )


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    if job in _FILE_LOADS.values():
        subparser.add_argument("input", help="CSV file or folder")
    else:
        _add_catalog_argument(subparser)
    subparser.add_argument(
        "output_dir",
        help="folder to publish in; give the same one to continue or replace",
    )
    subparser.add_argument(
        "--export", help="also write the job's whole result to this new Parquet folder"
    )
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY and param.annotation in _OPTION_TYPES:
            flag = f"--{param.name.replace('_', '-')}"
            kwargs = _OPTION_TYPES[param.annotation]
            subparser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="afterbill",
        description="Audit tuition billing for entries that came late.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in (JOBS | _FILE_LOADS).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _add_job_arguments(subparser, job)

    several = subparsers.add_parser(
        "several",
        help="Run jobs one after another, working out the verdicts only once.",
    )
    _add_catalog_argument(several)
    several.add_argument(
        "output_dir", help="folder that gets one output folder per job"
    )
    several.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")

    locate = subparsers.add_parser(
        "locate", help="Print the path of the newest version of a published output."
    )
    locate.add_argument("output_dir")
    locate.add_argument("name")
    return parser


def _tables(
    spark: SparkSession, source: str, use_catalog: bool, shared: bool = False
) -> Tables:
    return (Tables.from_catalog if use_catalog else Tables)(
        spark, source, shared=shared
    )


def _run_job(
    spark: SparkSession,
    job: Job,
    source: Source,
    output_dir: str,
    export: str | None = None,
    **options,
) -> None:
    """Run a job and print the published paths.

    A job that accepts ``output_dir`` writes its own outputs. Otherwise, its result is written under the job name.
    """
    previous_count = Journal(spark, output_dir).count
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, source, output_dir, **options)
    else:
        with Journal(spark, output_dir).new_version() as version:
            result_df = write_table(
                job(spark, source, **options), version.add(job.__name__)
            )
    journal = Journal(spark, output_dir)
    for version in map(journal.version, range(previous_count + 1, journal.count + 1)):
        for name in version.outputs:
            print(f"Published {version.path(name)}")
    if export:
        result_df.write.parquet(export)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. If a source is invalid or missing, exit with an error before the job publishes anything."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark = spark or build_session()
    try:
        if command == "locate":
            print(Journal(spark, options["output_dir"]).current(options["name"]))
        elif command == "several":
            tables = _tables(spark, options["input"], options["catalog"], shared=True)
            for name in options["jobs"]:
                _run_job(spark, JOBS[name], tables, f"{options['output_dir']}/{name}")
        elif command in _FILE_LOADS:
            _run_job(spark, _FILE_LOADS[command], options.pop("input"), **options)
        else:
            _run_job(
                spark,
                JOBS[command],
                _tables(spark, options.pop("input"), options.pop("catalog")),
                **options,
            )
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"afterbill: {error}\n")
