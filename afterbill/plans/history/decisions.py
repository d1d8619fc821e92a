"""Histories derived from current and superseded payment decisions."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.operators.runs import collapse_value_runs
from afterbill.operators.sequences import Sequences
from afterbill.plans.audit.lines import get_commit_events
from afterbill.plans.loads.payloads import get_classified_payloads
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def decision_changes_after_commit(spark: SparkSession, source: Source) -> DataFrame:
    """Find committed lines whose payment reason changed after their first commit.

    For these lines, the audit compares overrides against a different reason than the one first billed.
    """
    tables = open_tables(spark, source)
    decisions = tables["payment_decisions"]
    current_decisions = decisions.selectExpr(
        "id AS current_payment_decision_id",
        "payment_reason AS current_reason",
        "created_at AS changed_at",
    )
    first_commits = (
        get_commit_events(tables["line_item_states"])
        .groupBy("line_id")
        .agg(*named_exprs(first_commit="min(commit_date)"))
    )
    changed_lines = (
        tables["student_term_line_items"]
        .where("current_state_name = 'Committed'")
        .selectExpr("id AS line_id", "current_payment_decision_id")
        .join(current_decisions, "current_payment_decision_id")
        .join(first_commits, "line_id")
        .where("changed_at > first_commit")
    )
    return (
        lookup_join(
            decisions.withColumnRenamed("student_term_line_item_id", "line_id"),
            changed_lines,
            ["line_id"],
            "inner",
        )
        .where("created_at <= first_commit")
        .groupBy("line_id", "first_commit", "current_reason", "changed_at")
        .agg(
            *named_exprs(billed_reason="max_by(payment_reason, struct(created_at, id))")
        )
        .where("NOT billed_reason <=> current_reason")
        .select(
            "line_id", "first_commit", "billed_reason", "current_reason", "changed_at"
        )
    )


def member_employer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each member's employer history, with validity intervals, from the decision payloads."""
    tables = open_tables(spark, source)
    members = tables["student_term_line_items"].selectExpr(
        "id AS student_term_line_item_id", "member_uuid"
    )
    observations = materialize(
        get_classified_payloads(tables)
        .join(members, "student_term_line_item_id")
        .where("status = 'ok' AND created_at IS NOT NULL AND member_uuid IS NOT NULL")
        .select("member_uuid", "created_at", "id", "employer_uuid")
    )
    runs = collapse_value_runs(
        Sequences.of(observations, ["member_uuid"], ["created_at", "id"]),
        "employer_uuid",
        "created_at",
    )
    return runs.selectExpr(
        "member_uuid",
        "seq",
        "employer_uuid",
        "run_rows AS decisions",
        "valid_from",
        "valid_to",
    )
