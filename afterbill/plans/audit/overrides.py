"""Eligibility overrides and their lateness classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import build_url, term_key
from afterbill.functions.times import seconds_between
from afterbill.operators.joins import lookup_join, repeat_rows
from afterbill.plans.audit.lines import LineFilter, build_line_filter, latest_lines
from afterbill.plans.audit.people import get_people_for_overrides, get_school_names
from afterbill.plans.audit.rules import STANDARD_RULE, LatenessRule
from afterbill.sources.tables import Source, Tables, open_tables

# Prefix and suffix around the student id in a payment search URL.
SEARCH_LINK_PREFIX = "https://admin.example.invalid/member-payments?searchTerm="
SEARCH_LINK_SUFFIX = "&page=0&attribute=studentId"

LISTING_COLUMNS = [
    "key",
    "updated_at",
    "override_logged_by",
    "ap_name",
    "reason",
    "tuition_eligible",
    "student_external_id",
    "term_code",
    "comment",
    "mp_search_url",
    "ep_name",
]


def with_override_keys(overrides: DataFrame) -> DataFrame:
    """Rename ``id`` to ``override_id`` and add the student ``key``."""
    return overrides.withColumnRenamed("id", "override_id").withColumn(
        "key", term_key("student_external_id")
    )


def get_audited_overrides(tables: Tables) -> DataFrame:
    """Return overrides that have a known author and school, with ``override_logged_by`` and ``ap_name``."""
    staff = tables["staff_users"].selectExpr(
        "id AS actor_id", "last_name AS override_logged_by"
    )
    overrides = with_override_keys(tables["tuition_eligibility_overrides"])
    return overrides.join(staff, "actor_id").join(
        get_school_names(tables), "academic_partner_id"
    )


def build_override_filter(tables: Tables) -> LineFilter:
    """Build a prefilter for lines whose student key has an override."""
    return build_line_filter(
        with_override_keys(tables["tuition_eligibility_overrides"]).select("key"),
        term_key("student_id"),
    )


def build_student_key_facts(tables: Tables, lines: DataFrame) -> DataFrame:
    """Return one row per student key that is on the allow-list (``permitted``) or appears in ``lines``.

    Both inputs are already grouped by key. Joining them first means the overrides, whose keys can be
    skewed, need only one join.
    """
    permitted_keys = (
        tables["permitted_keys"]
        .dropna()
        .distinct()
        .selectExpr("permitted_key AS key", "true AS permitted")
    )
    return lines.join(permitted_keys, "key", "full")


def with_override_status(
    overrides: DataFrame, key_facts: DataFrame, rule: LatenessRule = STANDARD_RULE
) -> DataFrame:
    """Add ``line``, ``permitted``, ``status`` and ``late_seconds`` to keyed overrides."""
    late_seconds = F.when(
        F.expr("status = 'late'"), seconds_between("deadline", rule.logged_at)
    )
    return (
        lookup_join(overrides, key_facts, ["key"], match_nulls=True)
        .withColumns({"status": rule.status(), "deadline": rule.deadline()})
        .withColumn("late_seconds", late_seconds)
    )


def judged_overrides(tables: Tables, rule: LatenessRule = STANDARD_RULE) -> DataFrame:
    """Return every audited override with all its columns and its status."""

    def classify_overrides() -> DataFrame:
        lines = latest_lines(tables, "student_id", build_override_filter(tables))
        return with_override_status(
            get_audited_overrides(tables), build_student_key_facts(tables, lines), rule
        )

    return tables.derived(("judged_overrides", rule), classify_overrides)


def late_overrides(tables: Tables, rule: LatenessRule = STANDARD_RULE) -> DataFrame:
    """Return the rows of ``judged_overrides`` with status 'late'."""
    return judged_overrides(tables, rule).where("status = 'late'")


def build_override_listing(
    overrides: DataFrame, tables: Tables, link_prefix: str, same_school: bool = False
) -> DataFrame:
    """Build one listing row per override and committed person with the same student id.

    Unmatched overrides get one row with a null employer. People are counted per student id and employer
    name before the join and the rows are replicated after it, so even a heavily shared id has only a few
    rows on the lookup side.
    """
    join_keys = (
        ["student_external_id", "academic_partner_id"]
        if same_school
        else ["student_external_id"]
    )
    employers = (
        get_people_for_overrides(overrides, tables)
        .groupBy(*join_keys, "ep_name")
        .agg(*named_exprs(people="count(1)"))
    )
    listing = repeat_rows(
        lookup_join(overrides, employers, join_keys), "people", "copy"
    )
    listing = listing.withColumn(
        "mp_search_url",
        build_url(link_prefix, "student_external_id", SEARCH_LINK_SUFFIX),
    )
    return listing.select("override_id", "created_at", "copy", *LISTING_COLUMNS)


def sort_newest_first(listing: DataFrame) -> DataFrame:
    """Sort ``build_override_listing`` rows by ``created_at`` descending, nulls first.

    The tie-breakers let rows from a bulk upload be split across several tasks.
    """
    return listing.orderBy(
        F.desc_nulls_first("created_at"), "override_id", "ep_name", "copy"
    ).drop("copy")


def override_listing(
    spark: SparkSession,
    source: Source,
    *,
    link_prefix: str = SEARCH_LINK_PREFIX,
    same_school: bool = False
) -> DataFrame:
    """List all eligibility overrides, newest first, with author, school, employer and a search link.

    Unless ``same_school`` is set, the employer is joined on student id alone, so an id used at several
    schools duplicates the override. ``override_employer_by_partner`` shows where that happens.
    """
    tables = open_tables(spark, source)
    return sort_newest_first(
        build_override_listing(
            get_audited_overrides(tables), tables, link_prefix, same_school
        )
    )


def override_verdicts(
    spark: SparkSession, source: Source, *, rule: LatenessRule = STANDARD_RULE
) -> DataFrame:
    """Return each override's status and the line it was compared with.

    The statuses are 'late', 'permitted' (on the allow-list), 'unmatched' (no committed line),
    'incomparable' (a timestamp is null), 'suppressed' (overdue, but agrees with the line) and 'on_time'.
    """
    return judged_overrides(open_tables(spark, source), rule).selectExpr(
        "override_id",
        "key",
        "updated_at",
        "line.commit_date",
        "line.created_at AS line_created_at",
        "line.payment_reason",
        "status",
        "late_seconds",
    )


def suppressed_overrides(
    spark: SparkSession, source: Source, *, rule: LatenessRule = STANDARD_RULE
) -> DataFrame:
    """List overdue overrides that are excluded from the late report because they agree with the line."""
    suppressed_df = judged_overrides(open_tables(spark, source), rule).where(
        "status = 'suppressed'"
    )
    overdue_seconds = seconds_between("deadline", rule.logged_at).alias(
        "overdue_seconds"
    )
    return suppressed_df.select(
        "override_id",
        "key",
        "updated_at",
        "tuition_eligible",
        "line.payment_reason",
        overdue_seconds,
    )


def suppression_by_payment_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate overdue overrides by eligibility and their line's payment reason.

    This shows what the agreement rule suppresses, and which payment reason variants it fails to match.
    """
    overdue_df = judged_overrides(open_tables(spark, source)).where(
        "status IN ('late', 'suppressed')"
    )
    return overdue_df.groupBy("line.payment_reason").agg(
        *named_exprs(
            eligible="count_if(tuition_eligible)",
            ineligible="count_if(NOT tuition_eligible)",
            undecided="count_if(tuition_eligible IS NULL)",
            suppressed="count_if(status = 'suppressed')",
            late="count_if(status = 'late')",
        )
    )
