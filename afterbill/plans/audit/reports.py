"""Jobs that publish the three audit reports, individually or together."""

import logging
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.plans.audit.flags import (
    FLAG_COLUMNS,
    MEMBER_LINK_PREFIX,
    get_classified_flags,
    with_amount_and_link,
)
from afterbill.plans.audit.overrides import (
    LISTING_COLUMNS,
    SEARCH_LINK_PREFIX,
    late_overrides,
    build_override_listing,
    sort_newest_first,
)
from afterbill.plans.audit.rules import STANDARD_RULE, LatenessRule
from afterbill.session import run_concurrently
from afterbill.sources.allow_list import read_allow_list
from afterbill.sources.schemas import SCHEMAS
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.csv_reports import write_report
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize

log = logging.getLogger(__name__)

# Map column names to the headers of the published CSV files.
OVERRIDE_HEADERS = {name: name.upper() for name in LISTING_COLUMNS} | {
    "mp_search_url": "MP SEARCH URL"
}
FLAG_HEADERS = {name: name.upper() for name in FLAG_COLUMNS} | {
    "key": "TERM-CODE_MEMBER-UUID"
}

_OVERRIDE_TABLES = [name for name in SCHEMAS if name != "payor_control_flags"]
_FLAG_TABLES = [
    name
    for name in SCHEMAS
    if name not in {"tuition_eligibility_overrides", "staff_users", "permitted_keys"}
]


@dataclass(frozen=True)
class _Report:
    name: str
    rows: DataFrame
    headers: dict[str, str]

    def write(self, path: str) -> int:
        """Write the CSV files and return the number of records."""
        write_report(self.rows, path, self.headers)
        return self.rows.count()


def _load_validated_tables(
    spark: SparkSession,
    source: Source,
    table_names: list[str],
    allow_list: str | None = None,
) -> Tables:
    tables = open_tables(spark, source)
    if allow_list is not None:
        tables = tables.replacing(permitted_keys=read_allow_list(spark, allow_list))
    tables.check(table_names)
    return tables


def _build_override_report(
    tables: Tables, rule: LatenessRule, link_prefix: str
) -> _Report:
    listing = materialize(
        build_override_listing(
            materialize(late_overrides(tables, rule)), tables, link_prefix
        )
    )
    return _Report(
        "late_override_report",
        sort_newest_first(listing).select(LISTING_COLUMNS),
        OVERRIDE_HEADERS,
    )


def _build_flag_reports(
    classified_flags: DataFrame, statuses: list[str], link_prefix: str
) -> list[_Report]:
    flags = with_amount_and_link(classified_flags, link_prefix).where(
        F.col("status").isin(statuses)
    )
    flags = materialize(flags.select("status", *FLAG_COLUMNS))
    return [
        _Report(
            f"{status}_flag_report",
            flags.where(f"status = '{status}'").drop("status"),
            FLAG_HEADERS,
        )
        for status in statuses
    ]


def _publish_reports(
    spark: SparkSession, output_dir: str | None, *reports: _Report
) -> dict[str, int]:
    """Publish reports as one version and return their record counts, which are also stored in the journal."""
    with Journal(spark, output_dir).new_version() as version:
        counts = run_concurrently(
            spark,
            *(partial(report.write, version.add(report.name)) for report in reports),
        )
        version.notes.update(zip(version.outputs, counts))
    log.info("published %s in %s/%s", version.notes, version.root, version.subfolder)
    return version.notes


def late_override_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    allow_list: str | None = None,
    rule: LatenessRule = STANDARD_RULE,
    link_prefix: str = SEARCH_LINK_PREFIX,
) -> DataFrame:
    """Publish the overrides logged after their billed line's deadline, newest first.

    Permitted keys and overrides that agree with the line are excluded. ``allow_list`` is the path of a CSV
    file to use instead of the ``permitted_keys`` table. Prints the count and returns the report's rows.
    """
    report = _build_override_report(
        _load_validated_tables(spark, source, _OVERRIDE_TABLES, allow_list),
        rule,
        link_prefix,
    )
    print(f"Late overrides: {_publish_reports(spark, output_dir, report)[report.name]}")
    return report.rows


def late_flag_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    link_prefix: str = MEMBER_LINK_PREFIX,
) -> DataFrame:
    """Publish the control flags created after the latest commit for their member and term.

    Prints the count and returns the report's rows.
    """
    classified_flags = get_classified_flags(
        _load_validated_tables(spark, source, _FLAG_TABLES)
    )
    (report,) = _build_flag_reports(classified_flags, ["late"], link_prefix)
    print(f"Late flags: {_publish_reports(spark, output_dir, report)[report.name]}")
    return report.rows


def unmatched_flag_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    link_prefix: str = MEMBER_LINK_PREFIX,
) -> DataFrame:
    """Publish the control flags whose member and term have no committed line, and return the rows."""
    classified_flags = get_classified_flags(
        _load_validated_tables(spark, source, _FLAG_TABLES)
    )
    (report,) = _build_flag_reports(classified_flags, ["unmatched"], link_prefix)
    _publish_reports(spark, output_dir, report)
    return report.rows


def audit_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    allow_list: str | None = None,
    rule: LatenessRule = STANDARD_RULE,
    member_link_prefix: str = MEMBER_LINK_PREFIX,
    search_link_prefix: str = SEARCH_LINK_PREFIX,
) -> DataFrame:
    """Run the full audit: validate all sources, publish the three reports and return their record counts.

    The reports replace the previous version atomically, so readers never see a mix of two runs and an
    interrupted run can simply be restarted.
    """
    tables = _load_validated_tables(spark, source, list(SCHEMAS), allow_list)
    override_report, flag_reports = run_concurrently(
        spark,
        lambda: _build_override_report(tables, rule, search_link_prefix),
        lambda: _build_flag_reports(
            get_classified_flags(tables, rule.null_keys_match),
            ["late", "unmatched"],
            member_link_prefix,
        ),
    )
    counts = _publish_reports(spark, output_dir, override_report, *flag_reports)
    print(f"Late flags: {counts['late_flag_report']}")
    print(f"Late overrides: {counts['late_override_report']}")
    return spark.createDataFrame(
        pa.table({"report": list(counts), "row_count": list(counts.values())})
    )
