"""Diagnose overrides and flags that have no matching committed line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import ascii_lower, term_key
from afterbill.operators.joins import mark_matches, prefilter_by_key_hash
from afterbill.plans.audit.flags import get_classified_flags
from afterbill.plans.audit.lines import build_line_filter, get_billed_lines
from afterbill.plans.audit.overrides import judged_overrides
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.scratch import materialize


def _mark_line_exists(df: DataFrame, tables: Tables, person_col: str) -> DataFrame:
    """Add ``has_line``: whether the term or the invoice system has a line with the row's key, in any state."""
    student_lines = tables["student_line_items"].withColumnRenamed(
        "id", "student_line_item_id"
    )
    invoice_lines = tables["term_line_items"].join(
        student_lines, "student_line_item_id"
    )
    line_keys = (
        tables["student_term_line_items"]
        .selectExpr("term_code", "partner_student_id AS student_id", "member_uuid")
        .union(invoice_lines.select("term_code", "student_external_id", "member_uuid"))
        .select(term_key(person_col).alias("key"))
        .distinct()
    )
    return mark_matches(
        df, prefilter_by_key_hash(line_keys, "key", df.select("key")), "has_line"
    )


def unmatched_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """List the overrides that have no committed line, each with its likely cause.

    The cause is 'no_key' (term or student id missing), 'not_committed' (a line exists but is not
    billed yet), 'other_term' (the student was billed, but not for this term) or 'unknown_student'.
    """
    tables = open_tables(spark, source)
    unmatched = materialize(
        judged_overrides(tables)
        .where("status = 'unmatched'")
        .selectExpr(
            "override_id", "key", "updated_at", "student_external_id AS student_id"
        )
    )
    billed = get_billed_lines(
        tables, build_line_filter(unmatched.select("student_id"), "student_id")
    )
    marked = mark_matches(
        _mark_line_exists(unmatched, tables, "student_id"),
        billed.select("student_id"),
        "was_billed",
    )
    cause = """CASE WHEN key IS NULL THEN 'no_key'
                    WHEN has_line THEN 'not_committed'
                    WHEN was_billed THEN 'other_term'
                    ELSE 'unknown_student' END"""
    return marked.select("override_id", "key", "updated_at", *named_exprs(cause=cause))


def unmatched_flag_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a likely cause to each flag in the unmatched flag report, so it can be routed to the right team.

    The cause is 'no_key' (term or member missing), 'misspelled' (a committed line matches the key after
    trimming spaces and ignoring ASCII case), 'not_committed' (a line exists but is not billed yet),
    'other_term' (the member was billed, but not for this term) or 'unknown_member'.
    """
    tables = open_tables(spark, source)
    term = ascii_lower(F.trim("term_code"))
    member = ascii_lower(F.trim("member_uuid"))
    normalized_cols = [term.alias("term"), member.alias("member")]
    flags = get_classified_flags(tables).where("status = 'unmatched'")
    unmatched = materialize(
        flags.select("flag_id", "key", "created_at", *normalized_cols)
    )
    billed = materialize(
        get_billed_lines(
            tables, build_line_filter(unmatched.select("member"), member)
        ).select(normalized_cols)
    )
    marked = mark_matches(
        _mark_line_exists(unmatched, tables, "member_uuid"), billed, "term_billed"
    )
    marked = mark_matches(marked, billed.select("member"), "was_billed")
    cause = """CASE WHEN key IS NULL THEN 'no_key'
                    WHEN term_billed THEN 'misspelled'
                    WHEN has_line THEN 'not_committed'
                    WHEN was_billed THEN 'other_term'
                    ELSE 'unknown_member' END"""
    return marked.select("flag_id", "key", "created_at", *named_exprs(cause=cause))
