"""Data quality checks for billing lines that make an override's audit status unreliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.money import PAID_REASONS
from afterbill.functions.text import ascii_lower, term_key
from afterbill.plans.audit.lines import get_billed_lines, committed_lines
from afterbill.plans.history.states import filter_valid_states
from afterbill.sources.tables import Source, open_tables


def ambiguous_latest_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find student keys whose latest line is ambiguous.

    Either lines with different payment reasons or creation times tie for latest (``variants`` > 1), or a
    line with a null commit date outranks dated lines, whose latest date is ``hidden_commit_date``.
    """
    lines = committed_lines(spark, source).withColumn("key", term_key("student_id"))
    tie_counts = lines.groupBy("key", "commit_date").agg(
        *named_exprs(
            tied_lines="count(1)",
            variants="count(DISTINCT struct(payment_reason, created_at))",
        )
    )
    latest_per_key = tie_counts.groupBy("key").agg(
        *named_exprs(
            top="max(struct(commit_date IS NULL AS undated, commit_date, tied_lines, variants))",
            newest="max(commit_date)",
        )
    )
    return latest_per_key.selectExpr(
        "key",
        "top.commit_date",
        "top.tied_lines",
        "top.variants",
        "if(top.undated, newest, NULL) AS hidden_commit_date",
    ).where("variants > 1 OR hidden_commit_date IS NOT NULL")


def student_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find student keys that could join an override to another student's line.

    A key collides if it has multiple ``members`` or multiple (term code, student ID) pairs, counted in
    ``spellings``. For example, ('a_b', 'c') and ('a', 'b_c') produce the same key.

    Two distinct counts in one aggregation would triple the shuffled rows. Instead, rows are first grouped
    by member, since members per key are unbounded, and the few spellings are collected into a set.
    """
    tables = open_tables(spark, source)
    lines = get_billed_lines(tables).select(
        "term_code", "student_id", ascii_lower("member_uuid").alias("member"), "commits"
    )
    overrides = tables["tuition_eligibility_overrides"].selectExpr(
        "term_code", "student_external_id AS student_id"
    )
    records = lines.unionByName(overrides, allowMissingColumns=True).dropna(
        subset=["term_code", "student_id"]
    )
    per_member = records.groupBy(term_key("student_id").alias("key"), "member").agg(
        *named_exprs(
            # For a given key, the term code length identifies which underscore is the separator.
            cuts="collect_set(octet_length(term_code))",
            line_count="coalesce(sum(commits), 0)",
            override_count="count_if(commits IS NULL)",
        )
    )
    count_exprs = named_exprs(
        spellings="bigint(size(array_distinct(flatten(collect_set(cuts)))))",
        members="count(member)",
        line_count="sum(line_count)",
        override_count="sum(override_count)",
    )
    return (
        per_member.groupBy("key")
        .agg(*count_exprs)
        .where("spellings > 1 OR members > 1")
    )


def line_state_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find term lines whose stored current state differs from their latest state in the state log.

    A 'claimed_commit' wrongly includes the line in the audit; a 'missed_commit' wrongly excludes it.
    """
    tables = open_tables(spark, source)
    latest_states = (
        filter_valid_states(tables["line_item_states"])
        .groupBy("line_id")
        .agg(*named_exprs(last="max(struct(set_on, id, state))"))
    )
    effect_expr = """CASE WHEN current_state_name = 'Committed' THEN 'claimed_commit'
                     WHEN last.state = 'Committed' THEN 'missed_commit'
                     ELSE 'none' END"""
    return (
        tables["student_term_line_items"]
        .withColumnRenamed("id", "line_id")
        .join(latest_states, "line_id", "left")
        .where("NOT current_state_name <=> last.state")
        .select(
            "line_id",
            "current_state_name",
            *named_exprs(
                logged_state="last.state", logged_at="last.set_on", effect=effect_expr
            ),
        )
    )


def cross_system_double_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Find member terms paid in multiple billing systems, which deduplicating to the latest line would hide."""
    lines = get_billed_lines(open_tables(spark, source)).dropna(
        subset=["term_code", "member_uuid"]
    )
    paid_lines = lines.where(F.col("payment_reason").isin(*PAID_REASONS))
    agg_exprs = named_exprs(
        **{
            f"{system}_lines": f"sum(if(source = '{system}', commits, 0))"
            for system in ("term", "invoice", "legacy")
        },
        funded_cents="sum(funded_cents)",
        first_commit="min(first_commit)",
        last_commit="max(last_commit)",
    )
    system_count_expr = (
        "int(term_lines > 0) + int(invoice_lines > 0) + int(legacy_lines > 0)"
    )
    return (
        paid_lines.groupBy("term_code", "member_uuid")
        .agg(*agg_exprs)
        .where(f"{system_count_expr} > 1")
    )
