"""Detect anomalies in monthly staff activity relative to peers."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import HOUR_MICROS, time_bucket, utc_period_start
from afterbill.plans.audit.overrides import judged_overrides
from afterbill.plans.quality.rulings import get_ruling_history
from afterbill.sources.tables import Source, open_tables

_PEER_WINDOW = "OVER (PARTITION BY month_start)"


def _log_count_z_score(count: str) -> str:
    """Build a SQL expression for the z-score of an actor's log count within the month.

    The standard deviation has a floor so that small differences among near-identical peers are not flagged.
    """
    return f"(ln({count}) - avg(ln({count})) {_PEER_WINDOW}) / greatest(stddev_pop(ln({count})) {_PEER_WINDOW}, 0.5)"


def _share_z_score(successes: str, trials: str) -> str:
    """Build a SQL expression for the z-score of an actor's rate against other staff in the same month.

    Uses the signed root of the binomial likelihood-ratio statistic, which, unlike the standard z-score,
    is not inflated by a single rare event in a small sample.
    """
    expected = f"{trials} * (sum({successes}) {_PEER_WINDOW} - {successes} + 1) / (sum({trials}) {_PEER_WINDOW} - {trials} + 2)"

    def build_llr_term(observed_count: str, expected_count: str) -> str:
        return f"if({observed_count} > 0, ({observed_count}) * ln(({observed_count}) / ({expected_count})), 0)"

    log_likelihood_ratio = f"{build_llr_term(successes, expected)} + {build_llr_term(f'{trials} - {successes}', f'{trials} - {expected}')}"
    return f"if(sum({trials}) {_PEER_WINDOW} > {trials}, sign({successes} - {expected}) * sqrt(2 * greatest({log_likelihood_ratio}, 0)), 0)"


def staff_anomaly_scores(
    spark: SparkSession, source: Source, *, lead_score: float = 4.5
) -> DataFrame:
    """Score each staff member's monthly activity against that month's peers to identify leads for investigation.

    Five signals are measured as z-scores: ``volume`` (override count, on a log scale), ``burst``
    (overrides after the first in an hourly bucket), ``late`` (late overrides), ``grant`` (eligible
    rulings) and ``reversal`` (rulings that reverse the previous one). The grant rate is two-sided; the
    others contribute only when above the peer level. ``score`` is their Euclidean norm, ``main_signal`` is
    the largest contributor, and ``is_lead`` is true when the score is at least ``lead_score``.

    Each peer window partition contains one row per staff member.
    """
    tables = open_tables(spark, source)
    reversals = (
        get_ruling_history(tables).where("reverses").select("override_id", "reverses")
    )
    count_exprs = {
        "overrides": "count(1)",
        "late": "count_if(status = 'late')",
        "decided": "count(tuition_eligible)",
        "granted": "count_if(tuition_eligible)",
        "reversals": "count_if(reverses)",
    }
    group_cols = ["month_start", "actor_id", "last_name"]
    monthly = (
        judged_overrides(tables)
        .where("updated_at IS NOT NULL")
        .join(reversals, "override_id", "left")
        .withColumnRenamed("override_logged_by", "last_name")
        .withColumn("month_start", utc_period_start("month", "updated_at"))
        .groupBy(*group_cols, time_bucket("updated_at", HOUR_MICROS))
        .agg(*named_exprs(**count_exprs))
        .groupBy(group_cols)
        .agg(
            *named_exprs(
                **{name: f"sum({name})" for name in count_exprs},
                active_hours="count(1)",
            )
        )
    )
    signals = {
        "volume": _log_count_z_score("overrides"),
        "burst": _share_z_score("(overrides - active_hours)", "overrides"),
        "late": _share_z_score("late", "overrides"),
        "grant": _share_z_score("granted", "decided"),
        "reversal": _share_z_score("reversals", "decided"),
    }
    strengths = {
        name: "abs(grant_z)" if name == "grant" else f"greatest({name}_z, 0)"
        for name in signals
    }
    sum_squares = " + ".join(f"pow({strength}, 2)" for strength in strengths.values())
    structs = ", ".join(
        f"struct({strength} AS strength, '{name}' AS name)"
        for name, strength in strengths.items()
    )
    return (
        monthly.select(
            "*",
            *named_exprs(
                **{
                    f"{name}_z": f"round({signal}, 4)"
                    for name, signal in signals.items()
                }
            ),
        )
        .select(
            "*",
            *named_exprs(
                score=f"round(sqrt({sum_squares}), 4)",
                main_signal=f"greatest({structs}).name",
            ),
        )
        .selectExpr("*", f"score >= {float(lead_score)} AS is_lead")
    )
