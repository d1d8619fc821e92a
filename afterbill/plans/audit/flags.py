"""Payor control flags and their lateness classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.money import cents_to_units
from afterbill.functions.text import build_url, term_key
from afterbill.functions.times import seconds_between
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.lines import build_line_filter, get_latest_commits
from afterbill.plans.audit.people import get_school_names
from afterbill.sources.tables import Source, Tables, open_tables

# URL prefix of a member's payments page; the member UUID is appended.
MEMBER_LINK_PREFIX = "https://admin.example.invalid/member-payments/"

FLAG_COLUMNS = [
    "key",
    "created_at",
    "ap_name",
    "approved_amount",
    "description",
    "link",
]


def _get_keyed_flags(tables: Tables) -> DataFrame:
    return (
        tables["payor_control_flags"]
        .join(get_school_names(tables), "academic_partner_id")
        .withColumnsRenamed({"id": "flag_id", "approved_amount": "approved_cents"})
        .withColumn("key", term_key("member_uuid"))
    )


def get_active_flags(tables: Tables) -> DataFrame:
    """Return non-withdrawn flags that have a known school, with member ``key`` and ``ap_name``."""
    return _get_keyed_flags(tables).where("deleted_at IS NULL")


def _with_latest_commit(
    flags: DataFrame, tables: Tables, null_keys_match: bool
) -> DataFrame:
    """Add the latest ``commit_date`` for each flag's member key, and ``matched`` (null if no line matches)."""
    commits = get_latest_commits(
        tables,
        "member_uuid",
        build_line_filter(flags.select("key"), term_key("member_uuid")),
    )
    return lookup_join(
        flags,
        commits.selectExpr("*", "true AS matched"),
        ["key"],
        match_nulls=null_keys_match,
    )


def flag_status() -> Column:
    """Derive a flag's status from ``created_at``, its line's ``commit_date`` and ``matched`` (null if no line)."""
    return F.expr("""CASE WHEN matched IS NULL THEN 'unmatched'
                WHEN created_at > commit_date THEN 'late'
                WHEN created_at <= commit_date THEN 'on_time'
                ELSE 'incomparable' END""")


def get_classified_flags(tables: Tables, null_keys_match: bool = True) -> DataFrame:
    """Return the rows of ``get_active_flags`` with ``commit_date``, ``status`` and ``late_seconds``."""

    def classify_flags() -> DataFrame:
        return (
            _with_latest_commit(get_active_flags(tables), tables, null_keys_match)
            .withColumn("status", flag_status())
            .withColumn(
                "late_seconds",
                F.when(
                    F.expr("status = 'late'"),
                    seconds_between("commit_date", "created_at"),
                ),
            )
        )

    return tables.derived(("judged_flags", null_keys_match), classify_flags)


def with_amount_and_link(flags: DataFrame, link_prefix: str) -> DataFrame:
    """Add the display columns: ``approved_amount`` in currency units and a ``link`` to the member."""
    return flags.withColumns(
        {
            "approved_amount": cents_to_units("approved_cents"),
            "link": build_url(link_prefix, "member_uuid"),
        }
    )


def active_control_flags(
    spark: SparkSession, source: Source, *, link_prefix: str = MEMBER_LINK_PREFIX
) -> DataFrame:
    """List the control flags that are not withdrawn, with member key, school, amount and a link."""
    flags = get_active_flags(open_tables(spark, source))
    return with_amount_and_link(flags, link_prefix).select("flag_id", *FLAG_COLUMNS)


def flag_verdicts(
    spark: SparkSession, source: Source, *, null_keys_match: bool = True
) -> DataFrame:
    """Classify each active control flag against the latest line for its member and term.

    A flag is 'late' if it was created strictly after the commit, 'unmatched' if no line matches,
    'incomparable' if either timestamp is null, and otherwise 'on_time'.
    """
    flags = get_classified_flags(open_tables(spark, source), null_keys_match)
    return flags.select(
        "flag_id", "key", "created_at", "commit_date", "status", "late_seconds"
    )


def late_flag_withdrawals(
    spark: SparkSession, source: Source, *, null_keys_match: bool = True
) -> DataFrame:
    """Find control flags that were active at their line's latest commit and were withdrawn after it.

    The bill may depend on an approval that is no longer valid. The late flag report misses this because
    it excludes withdrawn flags. ``late_seconds`` is the time from the commit to the withdrawal.
    """
    tables = open_tables(spark, source)
    return (
        _with_latest_commit(
            _get_keyed_flags(tables).where("deleted_at IS NOT NULL"),
            tables,
            null_keys_match,
        )
        .where("created_at <= commit_date AND deleted_at > commit_date")
        .withColumn("late_seconds", seconds_between("commit_date", "deleted_at"))
        .select(
            "flag_id",
            "key",
            "created_at",
            "commit_date",
            "deleted_at",
            "approved_cents",
            "late_seconds",
        )
    )
