"""Survival analysis of time to commit for term lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import DAY_MICROS, utc_midnight
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.lines import get_commit_events
from afterbill.sources.tables import Source, open_tables


def with_first_commit(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Rename ``id`` to ``line_id`` and add ``first_commit``, the earliest commit at or after the line's creation."""
    lines = lines.withColumnRenamed("id", "line_id")
    first_commits = (
        lookup_join(
            get_commit_events(states),
            lines.select("line_id", "created_at"),
            ["line_id"],
            "inner",
        )
        .where("commit_date >= created_at")
        .groupBy("line_id")
        .agg(*named_exprs(first_commit="min(commit_date)"))
    )
    return lines.join(first_commits, "line_id", "left")


def time_to_commit_curve(
    spark: SparkSession, source: Source, *, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate each school's share of uncommitted lines by age in days (Kaplan-Meier).

    Lines without a commit before the cutoff are right-censored at the cutoff. The windows run over one
    row per school and day of age, so their size is bounded by the date range.
    """
    tables = open_tables(spark, source)
    lines = tables["student_term_line_items"].withColumn("cutoff", utc_midnight(cutoff))
    lines = lines.where("academic_partner_id IS NOT NULL AND created_at < cutoff")
    age_days = f"(unix_micros(least(first_commit, cutoff)) - unix_micros(created_at)) div {DAY_MICROS}"
    counts_by_age = (
        with_first_commit(lines, tables["line_item_states"])
        .groupBy("academic_partner_id", *named_exprs(age_days=age_days))
        .agg(*named_exprs(lines="count(1)", commits="count_if(first_commit < cutoff)"))
    )
    window = Window.partitionBy("academic_partner_id")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("lines").over(window.orderBy(F.desc("age_days")))
        )
        .where("commits > 0")
        .withColumn(
            "uncommitted_share",
            F.product(F.expr("1 - commits / at_risk")).over(window.orderBy("age_days")),
        )
        .select(
            "academic_partner_id", "age_days", "at_risk", "commits", "uncommitted_share"
        )
    )
