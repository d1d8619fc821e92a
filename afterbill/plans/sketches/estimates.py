"""Approximate metrics computed from mergeable, bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.functions.times import utc_period_start
from afterbill.operators.bloom import build_bloom_filter, probe_bloom_filter
from afterbill.plans.audit.lines import get_billed_lines, committed_lines
from afterbill.plans.audit.overrides import with_override_keys, late_overrides
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize, write_table

# Sketches with 2**14 entries have a standard error of 0.8%.
_LG_NOM_ENTRIES = 14
_MERGE_GROUPS = 64
_SYSTEM_PAIRS = [("invoice", "legacy"), ("invoice", "term"), ("legacy", "term")]


def estimate_members_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct members by month, year and 'all' from monthly sketches, without reading the line tables."""
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", period_expr)
        .groupBy("source", "period")
        .agg(
            *named_exprs(
                line_count="sum(line_count)",
                members="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def approx_distinct_members(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct members billed in each system by month, by year and overall.

    One HyperLogLog sketch per system and month is stored as ``monthly_sketches``. Longer periods are
    unions of those sketches, so a member billed in several months is counted once.
    """
    lines = committed_lines(spark, source).where(
        "member_uuid IS NOT NULL AND commit_date IS NOT NULL"
    )
    monthly_sketches = lines.groupBy(
        "source", utc_period_start("month", "commit_date").alias("month")
    ).agg(
        # Hash first because the sketch would otherwise ignore empty strings.
        *named_exprs(
            line_count="count(1)",
            sketch=f"hll_sketch_agg(xxhash64(member_uuid), {_LG_NOM_ENTRIES})",
        )
    )
    with Journal(spark, output_dir).new_version() as version:
        return estimate_members_by_period(
            write_table(monthly_sketches, version.add("monthly_sketches"))
        )


def approx_system_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the member overlap between each pair of billing systems, using one theta sketch per system.

    Partial sketches are merged in two stages so that no single task receives one from every partition.
    """
    systems = sorted({system for pair in _SYSTEM_PAIRS for system in pair})
    sketches = (
        get_billed_lines(open_tables(spark, source))
        .where("member_uuid IS NOT NULL")
        .selectExpr(
            "source",
            "xxhash64(member_uuid) AS member",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("source", "merge_group")
        .agg(*named_exprs(sketch=f"theta_sketch_agg(member, {_LG_NOM_ENTRIES})"))
        .agg(
            *named_exprs(
                **{
                    s: f"theta_union_agg(sketch, {_LG_NOM_ENTRIES}) FILTER (WHERE source = '{s}')"
                    for s in systems
                }
            )
        )
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', theta_union({a}, {b}, {_LG_NOM_ENTRIES}), theta_intersection({a}, {b})"
        for a, b in _SYSTEM_PAIRS
    )
    pair_sketches = sketches.selectExpr(
        f"stack({len(_SYSTEM_PAIRS)}, {stack_args}) AS (source_a, source_b, united, shared)"
    )
    return pair_sketches.selectExpr(
        "source_a",
        "source_b",
        "theta_sketch_estimate(united) AS in_either",
        "least(theta_sketch_estimate(shared), theta_sketch_estimate(united)) AS in_both",
    )


def approx_lateness_quantiles(
    spark: SparkSession, source: Source, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate lateness percentiles per override reason, with a rank error of at most 0.1% of the group size."""
    fractions = F.lit([pct / 100 for pct in percentiles])
    return (
        late_overrides(open_tables(spark, source))
        .groupBy("reason")
        .agg(
            *named_exprs(overrides="count(1)"),
            F.percentile_approx("late_seconds", fractions, 1000).alias("estimates"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "pct", "late_seconds"
            ),
        )
        .select("reason", "pct", "overrides", "late_seconds")
    )


def approx_hot_lines(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter lines in each month of the state log without keeping a count for every line.

    Every line with at least ``share`` of its month's rows is returned, and none with less than half of
    that. The frequent-items sketch is sized for an error below a tenth of ``share``, and the cutoff is
    midway between the two bounds.
    """
    states = open_tables(spark, source)["line_item_states"].where(
        "student_term_line_item_id IS NOT NULL"
    )
    top_k_expr = f"approx_top_k(student_term_line_item_id, {ceil(2 / share)}, {ceil(35 / share)})"
    return (
        states.groupBy(utc_period_start("month", "synced_at").alias("month_start"))
        .agg(*named_exprs(month_rows="count(1)", busiest=top_k_expr))
        .selectExpr(
            "month_start", "month_rows", "inline(busiest) AS (line_id, line_rows)"
        )
        .where(F.expr("line_rows / month_rows") >= 0.75 * share)
        .select("month_start", "line_id", "month_rows", "line_rows")
    )


def screen_overrides(overrides: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Flag overrides whose term may already be billed, using only a stored Bloom filter. Null keys are dropped."""
    keyed_overrides = (
        with_override_keys(overrides)
        .where("key IS NOT NULL")
        .select("override_id", "key")
    )
    return probe_bloom_filter(keyed_overrides, "key", key_filter, "maybe_committed")


def approx_key_screen(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of committed student keys as ``key_filter`` and screen all overrides against it.

    The filter uses about 2.3 bytes per key, with no false negatives and a false positive rate of about
    0.1%, which makes it suitable for warning users when they enter an override.
    """
    tables = open_tables(spark, source)
    committed_keys = materialize(
        get_billed_lines(tables).select(term_key("student_id").alias("key"))
    )
    with Journal(spark, output_dir).new_version() as version:
        key_filter = write_table(
            build_bloom_filter(committed_keys, "key"), version.add("key_filter")
        )
    return screen_overrides(tables["tuition_eligibility_overrides"], key_filter)
