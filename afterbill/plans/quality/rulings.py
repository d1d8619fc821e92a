"""Checks for eligibility rulings that conflict with each other or with billing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.money import PAID_REASONS, REFUSED_REASONS
from afterbill.functions.text import term_key
from afterbill.operators.joins import lookup_join
from afterbill.operators.sequences import Sequences, preceding
from afterbill.plans.audit.overrides import (
    get_audited_overrides,
    judged_overrides,
    with_override_keys,
)
from afterbill.sources.tables import Source, Tables, open_tables

_LATEST_RULING_EXPR = "max(struct(updated_at, override_id, tuition_eligible))"


def _drop_incomplete_overrides(overrides: DataFrame) -> DataFrame:
    return overrides.dropna(subset=["key", "tuition_eligible", "updated_at"])


def _get_latest_rulings(overrides: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest override with a ruling for each key, including ``extra_cols``."""
    latest_ruling = F.max(
        F.struct("updated_at", "override_id", "tuition_eligible", *extra_cols)
    )
    return (
        _drop_incomplete_overrides(overrides)
        .groupBy("key")
        .agg(latest_ruling.alias("last"))
        .select("key", "last.*")
    )


def _contradiction_type() -> Column:
    reason = F.col("payment_reason")
    paid_case = F.when(
        F.expr("NOT tuition_eligible") & reason.isin(*PAID_REASONS),
        "paid_though_ineligible",
    )
    return paid_case.when(
        F.expr("tuition_eligible") & reason.isin(*REFUSED_REASONS),
        "refused_though_eligible",
    )


def get_ruling_history(tables: Tables) -> DataFrame:
    """Return overrides with a key, timestamp and ruling; ``reverses`` flags a change from the previous ruling."""
    rulings = _drop_incomplete_overrides(
        with_override_keys(tables["tuition_eligibility_overrides"])
    )
    ordered = Sequences.of(rulings, ["key"], ["updated_at", "override_id"])
    with_previous = ordered.scan(earlier=preceding("tuition_eligible")).rows()
    return with_previous.selectExpr(
        "*", "(tuition_eligible != earlier) IS TRUE AS reverses"
    )


def conflicting_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Find student terms with a reversed eligibility ruling, along with their latest ruling."""
    agg_exprs = named_exprs(
        overrides="count(1)",
        reversals="count_if(reverses)",
        actors="count(DISTINCT actor_id)",
        final_override_id=f"{_LATEST_RULING_EXPR}.override_id",
        final_eligible=f"{_LATEST_RULING_EXPR}.tuition_eligible",
    )
    return (
        get_ruling_history(open_tables(spark, source))
        .groupBy("key")
        .agg(*agg_exprs)
        .where("reversals > 0")
    )


def ignored_rulings(spark: SparkSession, source: Source) -> DataFrame:
    """Find student terms whose billing contradicts their latest ruling, even though that ruling was on time.

    This complements the late report: staff ruled on time, but billing did not apply the ruling. As in that
    report, only audited overrides are considered, and allow-listed or null keys are excluded.
    """
    classified_overrides = judged_overrides(open_tables(spark, source))
    return (
        _get_latest_rulings(
            classified_overrides, "status", "line.commit_date", "line.payment_reason"
        )
        .where("status = 'on_time'")
        .select(
            "key",
            "override_id",
            "updated_at",
            "tuition_eligible",
            "commit_date",
            "payment_reason",
        )
        .withColumn("finding", _contradiction_type())
        .where("finding IS NOT NULL")
    )


def lines_to_fix_before_commit(spark: SparkSession, source: Source) -> DataFrame:
    """List never-billed term lines whose current decision contradicts the latest audited ruling for their key.

    These decisions can still be corrected without rebilling. ``finding`` is the error that committing the
    line would cause. Lines are excluded if they are currently committed or cancelled, or have any commit
    in the state log, even if later reopened. State comparisons ignore case and surrounding spaces.
    """
    tables = open_tables(spark, source)
    lines = tables["student_term_line_items"].withColumnsRenamed(
        {"id": "line_id", "current_state_name": "state"}
    )
    open_lines = lines.where(
        "(lower(trim(state)) IN ('committed', 'cancelled')) IS NOT TRUE"
    )
    decisions = tables["payment_decisions"].selectExpr(
        "id AS current_payment_decision_id", "payment_reason"
    )
    commits = tables["line_item_states"].where("lower(trim(name)) = 'committed'")
    latest_rulings = _get_latest_rulings(get_audited_overrides(tables))
    return (
        lookup_join(
            open_lines.withColumn("key", term_key("partner_student_id")),
            latest_rulings,
            ["key"],
            "inner",
        )
        .join(decisions, "current_payment_decision_id")
        .select(
            "line_id",
            "key",
            "state",
            "payment_reason",
            "override_id",
            "updated_at",
            "tuition_eligible",
        )
        .withColumn("finding", _contradiction_type())
        .where("finding IS NOT NULL")
        .join(
            commits.selectExpr("student_term_line_item_id AS line_id").distinct(),
            "line_id",
            "left_anti",
        )
    )


def rebilling_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return one ``action`` per student term with late overrides, based on its latest ruling.

    The late report includes overrides that were later reversed. This job compares only each key's latest
    ruling with its line: 'recover' if an ineligible student was paid for, 'pay' if an eligible student was
    refused, 'none' if the ruling and the line agree, and 'review' if either is inconclusive.
    """
    agg_exprs = named_exprs(
        late_overrides="count_if(status = 'late')",
        first_late_at="min(updated_at) FILTER (WHERE status = 'late')",
        last=f"{_LATEST_RULING_EXPR} FILTER (WHERE tuition_eligible IS NOT NULL AND updated_at IS NOT NULL)",
    )
    reason = F.col("payment_reason")
    is_eligible = F.col("last.tuition_eligible")
    is_paid = F.when(reason.isin(*PAID_REASONS), True).when(
        reason.isin(*REFUSED_REASONS), False
    )
    action = (
        F.when(is_paid == is_eligible, "none")
        .when(is_paid & ~is_eligible, "recover")
        .when(~is_paid & is_eligible, "pay")
    )
    return (
        judged_overrides(open_tables(spark, source))
        .where("key IS NOT NULL")
        .groupBy("key", "line.commit_date", "line.payment_reason")
        .agg(*agg_exprs)
        .where("late_overrides > 0")
        .select(
            "*",
            "last.override_id",
            is_eligible,
            action.otherwise("review").alias("action"),
        )
        .drop("last")
    )
