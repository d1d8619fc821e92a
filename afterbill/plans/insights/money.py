"""Financial impact of late and questionable entries. All amounts are in cents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.functions.times import utc_period_start, utc_year
from afterbill.operators.joins import mark_matches
from afterbill.operators.sequences import Sequences, key_total, running_sum
from afterbill.plans.audit.flags import get_classified_flags, get_active_flags
from afterbill.plans.audit.lines import get_invoice_charges, get_priced_lines
from afterbill.plans.audit.overrides import late_overrides
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def _sum_if(amount_col: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount_col}) FILTER (WHERE {condition}), 0)"


def late_flag_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Sum amounts approved by late and unmatched control flags per school and month, with a year-to-date late total."""
    flags = get_classified_flags(open_tables(spark, source)).where(
        "created_at IS NOT NULL"
    )
    monthly = flags.groupBy(
        "academic_partner_id",
        utc_period_start("month", "created_at").alias("month_start"),
    ).agg(
        *named_exprs(
            flags="count(1)",
            approved_cents=_sum_if("approved_cents"),
            late_flags="count_if(status = 'late')",
            late_cents=_sum_if("approved_cents", "status = 'late'"),
            unmatched_cents=_sum_if("approved_cents", "status = 'unmatched'"),
        )
    )
    ytd_window = (
        "PARTITION BY academic_partner_id, year(month_start) ORDER BY month_start"
    )
    return monthly.selectExpr(
        "*", f"sum(late_cents) OVER ({ytd_window}) AS late_cents_ytd"
    )


def invoices_to_reopen(spark: SparkSession, source: Source) -> DataFrame:
    """List committed invoices with charges whose key matches a late override or flag, and the affected amounts."""
    tables = open_tables(spark, source)
    late_override_keys = late_overrides(tables).selectExpr("key AS student_key")
    late_flag_keys = (
        get_classified_flags(tables)
        .where("status = 'late'")
        .selectExpr("key AS member_key")
    )
    charges = get_invoice_charges(tables).withColumns(
        {"student_key": term_key("student_id"), "member_key": term_key("member_uuid")}
    )
    charges = mark_matches(
        mark_matches(charges, late_override_keys, "overridden"),
        late_flag_keys,
        "flagged",
    )
    agg_exprs = named_exprs(
        charges="count(1)",
        funded_cents=_sum_if("funded_cents"),
        touched_charges="count_if(overridden OR flagged)",
        touched_funded_cents=_sum_if("funded_cents", "overridden OR flagged"),
    )
    return charges.groupBy("invoice_id").agg(*agg_exprs).where("touched_charges > 0")


def annual_cap_breaches(
    spark: SparkSession, source: Source, *, cap_cents: int = 525_000
) -> DataFrame:
    """Find members funded above the annual cap across invoice and legacy systems, and when they first exceeded it."""
    group_cols = ["member_uuid", "commit_year"]
    commit_totals = materialize(
        get_priced_lines(open_tables(spark, source))
        .dropna(subset=["member_uuid", "commit_date", "funded_cents"])
        .groupBy("member_uuid", "commit_date")
        .agg(
            *named_exprs(
                cents="sum(funded_cents)",
                invoiced="any(source = 'invoice')",
                legacy="any(source = 'legacy')",
            )
        )
        .withColumn("commit_year", utc_year("commit_date"))
    )
    cap_literal = f"{int(cap_cents)}L"
    return (
        Sequences.of(commit_totals, group_cols, ["commit_date"])
        .scan(so_far=running_sum("cents"), in_year=key_total("cents"))
        .where(f"in_year > {cap_literal}")
        .rows()
        .groupBy(group_cols)
        .agg(
            *named_exprs(
                funded_cents="sum(cents)",
                excess_cents=f"sum(cents) - {cap_literal}",
                sources="bigint(any(invoiced)) + bigint(any(legacy))",
                crossed_at=f"min(commit_date) FILTER (WHERE so_far > {cap_literal})",
            )
        )
    )


def flag_amount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the amount control flags approved against the amount the employer left unfunded, by member and term."""
    tables = open_tables(spark, source)
    flags = get_active_flags(tables).selectExpr("key", "flag_id", "approved_cents")
    funding_gaps = get_priced_lines(tables).select(
        term_key("member_uuid").alias("key"),
        *named_exprs(gap="cost_cents - funded_cents"),
    )
    outcome = """CASE WHEN priced_lines = 0 THEN 'unpriced'
                      WHEN approved_cents > unfunded_cents THEN 'over'
                      WHEN approved_cents = unfunded_cents THEN 'equal'
                      ELSE 'under' END"""
    agg_exprs = named_exprs(
        flags="count(flag_id)",
        approved_cents=_sum_if("approved_cents"),
        priced_lines="count(gap)",
        unfunded_cents="sum(gap)",
    )
    return (
        flags.unionByName(funding_gaps, allowMissingColumns=True)
        .groupBy("key")
        .agg(*agg_exprs)
        .where("key IS NOT NULL AND flags > 0")
        .withColumn("outcome", F.expr(outcome))
    )
