"""Deterministic samples that auditors can reproduce."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.operators.sequences import Sequences, running_sum
from afterbill.plans.audit.overrides import judged_overrides
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def review_sample(
    spark: SparkSession, source: Source, *, per_group: int = 10, salt: str = "review:"
) -> DataFrame:
    """Sample overrides for manual review, stratified by school and status, with weights to extrapolate findings.

    Selects the overrides with the smallest SHA-256 of the salt followed by their ID. Spark applies the rank
    limit within each task before the shuffle, so only a large group's top-ranked rows are shuffled.
    """
    group_cols = ["academic_partner_id", "status"]
    overrides = materialize(
        judged_overrides(open_tables(spark, source)).select("override_id", *group_cols)
    )
    digest = F.sha2(F.concat(F.lit(salt), F.expr("string(override_id)")), 256)
    ranked = overrides.withColumn(
        "draw", F.row_number().over(Window.partitionBy(group_cols).orderBy(digest))
    )
    group_sizes = overrides.groupBy(group_cols).agg(*named_exprs(group_size="count(1)"))
    weight = F.col("group_size") / F.least("group_size", F.lit(per_group))
    return (
        ranked.where(F.col("draw") <= per_group)
        .join(group_sizes, group_cols)
        .select("override_id", *group_cols, "group_size", weight.alias("weight"))
    )


def monetary_unit_sample(
    spark: SparkSession,
    source: Source,
    *,
    start_cents: int = 125_000,
    interval_cents: int = 500_000,
) -> DataFrame:
    """Sample active control flags for a financial audit in proportion to their approved amounts.

    Sampling points fall every ``interval_cents``, starting at ``start_cents``, along the running total of
    approved cents ordered by ID. A flag approving at least one interval is therefore always selected.
    """
    if not 0 < start_cents <= interval_cents:
        raise ValueError("start_cents must lie in the first interval")

    def count_points_up_to(cents_expr: str) -> str:
        return f"({cents_expr} + {interval_cents - start_cents}) div {interval_cents}"

    flags = open_tables(spark, source)["payor_control_flags"].where(
        "deleted_at IS NULL AND approved_amount > 0"
    )
    flags = flags.selectExpr("id AS flag_id", "approved_amount AS approved_cents")
    hits_expr = f"{count_points_up_to('cumulative_cents')} - {count_points_up_to('cumulative_cents - approved_cents')} AS hits"
    running_totals = Sequences.of(flags, [], ["flag_id"]).scan(
        cumulative_cents=running_sum("approved_cents")
    )
    return running_totals.rows().selectExpr("*", hits_expr).where("hits > 0")
