"""Forecast the review workload for the coming months."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import utc_period_start
from afterbill.plans.audit.overrides import late_overrides
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def late_volume_forecast(
    spark: SparkSession, source: Source, *, months_ahead: int = 3
) -> DataFrame:
    """Fit a linear trend to each school's monthly late override counts and extrapolate it past the last month.

    All schools use the same date range, from the first to the last month with any late override. Missing
    months count as zero; they add nothing to the least-squares sums, so no rows are generated for them.
    """
    monthly = materialize(
        late_overrides(open_tables(spark, source))
        .groupBy(
            "academic_partner_id",
            utc_period_start("month", "updated_at").alias("month"),
        )
        .agg(*named_exprs(late="count(1)"))
    )
    span = monthly.selectExpr(
        "struct(max(month) AS last_month, months_between(max(month), min(month)) + 1 AS months)"
    )
    centered_month = "months_between(month, last_month) + (months - 1) / 2"
    trends = (
        monthly.withColumn("span", span.scalar())
        .select("*", "span.*")
        .groupBy("academic_partner_id", "last_month", "months")
        .agg(
            *named_exprs(
                mean="sum(late) / months",
                slope=f"coalesce(try_divide(sum(late * ({centered_month})), months * (months * months - 1) / 12), 0)",
            )
        )
    )
    future_months = f"transform(sequence(1, {int(months_ahead)}), ahead -> add_months(last_month, ahead))"
    forecast = f"greatest(mean + slope * ({centered_month}), 0) AS forecast"
    projected = trends.selectExpr("*", f"explode({future_months}) AS month")
    return projected.selectExpr(
        "academic_partner_id", "month AS month_start", "slope", forecast
    )
