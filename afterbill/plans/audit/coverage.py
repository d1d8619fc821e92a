"""Audit coverage metrics for each source table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import mark_matches
from afterbill.plans.audit.lines import get_commit_events
from afterbill.sources.tables import Source, Tables, open_tables


def _mark_parent_exists(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if ``foreign_key`` matches an id in ``parent_df``, otherwise null."""
    return df.join(
        parent_df.selectExpr(f"id AS {foreign_key}", f"true AS {output_col}"),
        foreign_key,
        "left",
    )


def _term_line_outcomes(tables: Tables) -> DataFrame:
    lines = tables["student_term_line_items"].withColumnRenamed("id", "line_id")
    lines = _mark_parent_exists(
        lines,
        "current_payment_decision_id",
        tables["payment_decisions"],
        "has_decision",
    )
    return mark_matches(
        lines,
        get_commit_events(tables["line_item_states"]).select("line_id"),
        "has_commit",
    ).selectExpr(
        """CASE WHEN current_state_name IS DISTINCT FROM 'Committed' THEN 'not_committed'
                WHEN has_decision IS NULL THEN 'unknown_decision'
                WHEN NOT has_commit THEN 'no_commit_logged'
                ELSE 'audited' END AS outcome"""
    )


def _charge_outcomes(tables: Tables) -> DataFrame:
    invoices = tables["invoices"].selectExpr(
        "id AS invoice_id", "state <=> 'COMMITTED' AS committed"
    )
    student_lines = _mark_parent_exists(
        tables["student_line_items"],
        "academic_partner_id",
        tables["partners"],
        "has_school",
    )
    outcomes = student_lines.join(invoices, "invoice_id", "left").selectExpr(
        "id AS student_line_item_id",
        """CASE WHEN committed IS NULL THEN 'unknown_invoice'
                WHEN NOT committed THEN 'not_committed'
                WHEN has_school IS NULL THEN 'unknown_school'
                ELSE 'audited' END AS outcome""",
    )
    charges = tables["term_line_items"].join(outcomes, "student_line_item_id", "left")
    return charges.selectExpr("coalesce(outcome, 'unknown_student_line') AS outcome")


def _override_outcomes(tables: Tables) -> DataFrame:
    overrides = _mark_parent_exists(
        tables["tuition_eligibility_overrides"],
        "actor_id",
        tables["staff_users"],
        "has_author",
    )
    return _mark_parent_exists(
        overrides, "academic_partner_id", tables["partners"], "has_school"
    ).selectExpr(
        """CASE WHEN has_author IS NULL THEN 'unknown_author'
                WHEN has_school IS NULL THEN 'unknown_school'
                ELSE 'audited' END AS outcome"""
    )


def _flag_outcomes(tables: Tables) -> DataFrame:
    flags = _mark_parent_exists(
        tables["payor_control_flags"],
        "academic_partner_id",
        tables["partners"],
        "has_school",
    )
    return flags.selectExpr("""CASE WHEN deleted_at IS NOT NULL THEN 'withdrawn'
                WHEN has_school IS NULL THEN 'unknown_school'
                ELSE 'audited' END AS outcome""")


def audit_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines, charges, overrides and flags by outcome: 'audited' or an exclusion reason.

    Each row is counted once, under the first matching reason, so a table's counts sum to its row count.
    'not_committed' and 'withdrawn' are expected exclusions; any other reason is a data quality issue
    that can hide a late entry.
    """
    tables = open_tables(spark, source)
    outcomes_by_table = {
        "student_term_line_items": _term_line_outcomes(tables),
        "term_line_items": _charge_outcomes(tables),
        "legacy_line_items": tables["legacy_line_items"].selectExpr(
            "'audited' AS outcome"
        ),
        "tuition_eligibility_overrides": _override_outcomes(tables),
        "payor_control_flags": _flag_outcomes(tables),
    }
    labelled_dfs = [
        df.selectExpr(f"'{table_name}' AS table_name", "outcome")
        for table_name, df in outcomes_by_table.items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name", "outcome")
        .agg(*named_exprs(row_count="count(1)"))
    )
