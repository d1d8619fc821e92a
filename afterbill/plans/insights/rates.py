"""Frequency and severity of late entries by school, staff member and week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import DAY_SECONDS, utc_period_start
from afterbill.operators.medians import exact_median
from afterbill.plans.audit.flags import get_classified_flags
from afterbill.plans.audit.overrides import judged_overrides, late_overrides
from afterbill.plans.audit.rules import OVERRIDE_STATUSES
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def late_rate_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute override status counts and the late rate by school and term, with school subtotals and a grand total.

    The rate's denominator includes only overrides that could be compared with a line.
    """
    statuses = judged_overrides(open_tables(spark, source)).select(
        "academic_partner_id", "term_code", "status"
    )
    # Add an all-null row, which the counts ignore, so the rollup emits a grand total even for empty input.
    statuses = statuses.union(spark.sql("SELECT NULL, NULL, NULL"))
    agg_exprs = named_exprs(
        level="CASE grouping_id() WHEN 0 THEN 'term' WHEN 1 THEN 'partner' ELSE 'total' END",
        overrides="count(status)",
        **{status: f"count_if(status = '{status}')" for status in OVERRIDE_STATUSES},
    )
    return (
        statuses.rollup("academic_partner_id", "term_code")
        .agg(*agg_exprs)
        .where("overrides > 0 OR level = 'total'")
        .selectExpr(
            "level",
            "academic_partner_id",
            "term_code",
            "overrides",
            *OVERRIDE_STATUSES,
            "try_divide(late, late + suppressed + on_time) AS late_rate",
        )
    )


def lateness_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize late overrides and flags per school with aging buckets and the exact median lateness."""
    tables = open_tables(spark, source)
    group_cols = ["kind", "academic_partner_id"]
    overrides = late_overrides(tables).selectExpr(
        "'override' AS kind", "academic_partner_id", "late_seconds"
    )
    flags = (
        get_classified_flags(tables)
        .where("status = 'late'")
        .selectExpr("'flag'", "academic_partner_id", "late_seconds")
    )
    late_entries = materialize(overrides.union(flags))
    days_late = f"late_seconds div {DAY_SECONDS}"
    aging_buckets = {
        "under_1d": f"count_if({days_late} < 1)",
        "under_7d": f"count_if({days_late} BETWEEN 1 AND 6)",
        "under_30d": f"count_if({days_late} BETWEEN 7 AND 29)",
        "under_90d": f"count_if({days_late} BETWEEN 30 AND 89)",
        "from_90d": f"count_if({days_late} >= 90)",
    }
    return (
        late_entries.groupBy(group_cols)
        .agg(
            *named_exprs(
                entries="count(1)", **aging_buckets, max_seconds="max(late_seconds)"
            )
        )
        .join(exact_median(late_entries, group_cols, "late_seconds"), group_cols)
        .selectExpr(
            *group_cols,
            "entries",
            *aging_buckets,
            "median AS median_seconds",
            "max_seconds",
        )
    )


def staff_late_ranking(
    spark: SparkSession, source: Source, *, places: int = 5
) -> DataFrame:
    """Rank staff by the number of late overrides logged in each quarter, to prioritize coaching.

    Tied rows share a rank and are all retained. The window input is one row per staff member and quarter.
    """
    overrides = judged_overrides(open_tables(spark, source)).where(
        "updated_at IS NOT NULL"
    )
    return (
        overrides.groupBy(
            utc_period_start("quarter", "updated_at").alias("quarter_start"),
            "actor_id",
            *named_exprs(last_name="override_logged_by"),
        )
        .agg(*named_exprs(overrides="count(1)", late="count_if(status = 'late')"))
        .where("late > 0")
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY quarter_start ORDER BY late DESC) AS place",
            "late / sum(late) OVER (PARTITION BY quarter_start) AS late_share",
        )
        .where(F.col("place") <= places)
    )


def weekly_late_spikes(
    spark: SparkSession,
    source: Source,
    *,
    baseline_weeks: int = 8,
    min_late: int = 3,
    factor: float = 3,
) -> DataFrame:
    """Count late overrides per school and week, and detect spikes such as a bulk upload after the commit.

    A week is a spike if its count is at least ``min_late`` and exceeds ``factor`` times the mean of the
    preceding ``baseline_weeks``. Missing weeks between a school's first and last late week are zero-filled.
    """
    window = Window.partitionBy("academic_partner_id").orderBy("week_start")
    weekly_counts = (
        late_overrides(open_tables(spark, source))
        .groupBy(
            "academic_partner_id",
            utc_period_start("week", "updated_at").alias("week_start"),
        )
        .agg(*named_exprs(late="count(1)"))
        .withColumn("next_busy", F.lead("week_start").over(window))
    )
    all_weeks = weekly_counts.selectExpr(
        "academic_partner_id",
        "late",
        "posexplode(sequence(week_start, coalesce(next_busy - 7, week_start), INTERVAL 7 DAYS)) AS (gap, week_start)",
    ).selectExpr("academic_partner_id", "week_start", "if(gap = 0, late, 0) AS late")
    baseline = F.avg("late").over(window.rowsBetween(-baseline_weeks, -1))
    is_spike = (F.col("late") >= min_late) & (
        F.col("late") > F.col("baseline") * factor
    )
    return all_weeks.withColumn(
        "baseline", F.when(F.row_number().over(window) > baseline_weeks, baseline)
    ).withColumn("is_spike", is_spike.eqNullSafe(True))
