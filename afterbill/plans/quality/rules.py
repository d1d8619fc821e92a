"""Impact of the lateness rule and the allow-list on override statuses."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.money import FUNDING_CAP
from afterbill.functions.text import ascii_upper, term_key
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.lines import (
    build_line_filter,
    get_billed_lines,
    latest_lines,
    top_ranked_line,
)
from afterbill.plans.audit.overrides import (
    get_audited_overrides,
    with_override_status,
    judged_overrides,
    build_override_filter,
    build_student_key_facts,
)
from afterbill.plans.audit.rules import STANDARD_RULE, LatenessRule
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def rule_variant_impact(
    spark: SparkSession, source: Source, *, rule: LatenessRule = STANDARD_RULE
) -> DataFrame:
    """Count how override statuses would change under each variant of the lateness rule.

    Each variant changes one debatable assumption. All variants are evaluated in one pass, using a single
    aggregation that selects each key's line under all three orderings.
    """
    tables = open_tables(spark, source)
    lines = (
        get_billed_lines(tables, build_override_filter(tables))
        .groupBy(term_key("student_id").alias("key"))
        .agg(
            top_ranked_line().alias("line"),
            top_ranked_line("last_commit", undated_first=False).alias(
                "last_dated_line"
            ),
            top_ranked_line("first_commit", newest=False, undated_first=False).alias(
                "first_line"
            ),
        )
    )
    variants = {
        "derived_cap_agrees": replace(
            rule, granted_reasons=(*rule.granted_reasons, FUNDING_CAP)
        ).status(),
        "use_created_at": replace(rule, logged_at="created_at").status(),
        "null_keys_unmatched": replace(rule, null_keys_match=False).status(),
        "null_dates_last": rule.status("last_dated_line"),
        "first_commit": rule.status("first_line"),
    }
    joined = lookup_join(
        get_audited_overrides(tables),
        build_student_key_facts(tables, lines),
        ["key"],
        match_nulls=True,
    )
    return (
        joined.withColumns({"base_status": rule.status(), **variants})
        .unpivot("base_status", list(variants), "rule_variant", "new_status")
        .groupBy("rule_variant", "base_status", "new_status")
        .agg(*named_exprs(overrides="count(1)"))
    )


def permitted_key_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify allow-list entries as 'hiding' (late overrides), 'idle' (none late) or 'unused' (no overrides)."""
    tables = open_tables(spark, source)
    entries = tables["permitted_keys"].dropna()
    facts = build_student_key_facts(
        tables,
        latest_lines(
            tables, "student_id", build_line_filter(entries, term_key("student_id"))
        ),
    )
    facts_ignoring_allow_list = facts.selectExpr(
        "key", "line", "permitted AS listed", "false AS permitted"
    )
    listed_overrides = with_override_status(
        get_audited_overrides(tables), facts_ignoring_allow_list
    ).where("listed")
    listed_overrides = listed_overrides.selectExpr(
        "key AS permitted_key", "status", "updated_at"
    )
    agg_exprs = named_exprs(
        overrides="count(status)",
        hidden_late="count_if(status = 'late')",
        last_updated_at="max(updated_at)",
    )
    effect_expr = "CASE WHEN overrides = 0 THEN 'unused' WHEN hidden_late = 0 THEN 'idle' ELSE 'hiding' END AS effect"
    per_entry = entries.unionByName(listed_overrides, allowMissingColumns=True).groupBy(
        "permitted_key"
    )
    return per_entry.agg(*agg_exprs).selectExpr("*", effect_expr)


def allow_list_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest corrections for mistyped allow-list entries and count the affected late overrides.

    Each entry with no exact match is joined to every override key that it matches after normalization,
    which ignores spaces, underscores, ASCII case and any comment after a comma in the entry.
    """

    def normalize_key(key_expr: str) -> Column:
        return ascii_upper(F.expr(f"translate({key_expr}, ' _', '')")).alias("skeleton")

    tables = open_tables(spark, source)
    count_exprs = named_exprs(
        overrides="count(1)", late_overrides="count_if(status = 'late')"
    )
    override_keys = materialize(
        judged_overrides(tables)
        .groupBy(*named_exprs(suggested_key="key"))
        .agg(*count_exprs)
    )
    unmatched = tables["permitted_keys"].subtract(override_keys.select("suggested_key"))
    entries = unmatched.select(
        "permitted_key", normalize_key("substring_index(permitted_key, ',', 1)")
    ).where("skeleton != ''")
    return entries.join(
        override_keys.select("*", normalize_key("suggested_key")), "skeleton"
    ).drop("skeleton")
