"""Load manually maintained CSV files and published audit reports."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.plans.audit.reports import OVERRIDE_HEADERS
from afterbill.sources.allow_list import read_allow_list
from afterbill.storage.csv_reports import read_report
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import write_table

_REPORT_TYPES = dict.fromkeys(OVERRIDE_HEADERS, "string") | {
    "updated_at": "timestamp",
    "tuition_eligible": "boolean",
}


def load_allow_list(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load allow-list CSV files into the ``permitted_keys`` table, deduplicating entries.

    Entries that are unlikely to match a key (no underscore, or leading or trailing spaces) are kept in the
    table and also written to the ``review`` output.
    """
    problem = """CASE WHEN NOT contains(permitted_key, '_') THEN 'no_separator'
                      WHEN permitted_key != trim(permitted_key) THEN 'padded' END"""
    entries = (
        read_allow_list(spark, path)
        .groupBy("permitted_key")
        .agg(*named_exprs(copies="count(1)", problem=problem))
    )
    with Journal(spark, output_dir).new_version() as version:
        permitted_keys = write_table(entries, version.add("permitted_keys"))
        permitted_keys.where("problem IS NOT NULL").write.parquet(version.add("review"))
    return permitted_keys


def load_report_archive(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of published override reports into the typed ``overrides`` table.

    All values round-trip, including multiline comments, except that empty strings become null.
    The load fails if any file has an unexpected header.
    """
    with Journal(spark, output_dir).new_version() as version:
        return write_table(
            read_report(spark, path, _REPORT_TYPES, OVERRIDE_HEADERS),
            version.add("overrides"),
        )
