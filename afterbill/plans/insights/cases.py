"""Summarize support cases referenced in override comments and flag descriptions."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.plans.audit.flags import get_classified_flags
from afterbill.plans.audit.overrides import late_overrides
from afterbill.sources.tables import Source, open_tables

# Matches a support case link; the capture group is the case id.
CASE_LINK_PATTERN = "/case/(C[0-9]{10})/view"


def _extract_case_mentions(
    df: DataFrame, text_col: str, kind: str, late_ids: DataFrame
) -> DataFrame:
    case_id_sql = f"explode(array_distinct(regexp_extract_all({text_col}, '{CASE_LINK_PATTERN}'))) AS case_id"
    late_lookup = late_ids.toDF("id").selectExpr("id", "true AS late")
    return df.selectExpr("id", f"'{kind}' AS kind", "created_at", case_id_sql).join(
        late_lookup, "id", "left"
    )


def support_case_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the overrides and flags that link to each support case, and how many of them were late."""
    tables = open_tables(spark, source)
    late_override_ids = late_overrides(tables).select("override_id")
    late_flag_ids = (
        get_classified_flags(tables).where("status = 'late'").select("flag_id")
    )
    overrides = _extract_case_mentions(
        tables["tuition_eligibility_overrides"],
        "comment",
        "override",
        late_override_ids,
    )
    flags = _extract_case_mentions(
        tables["payor_control_flags"], "description", "flag", late_flag_ids
    )
    summary_exprs = named_exprs(
        overrides="count_if(kind = 'override')",
        flags="count_if(kind = 'flag')",
        overrides_late="count_if(kind = 'override' AND late)",
        flags_late="count_if(kind = 'flag' AND late)",
        first_created_at="min(created_at)",
        last_created_at="max(created_at)",
    )
    return overrides.union(flags).groupBy("case_id").agg(*summary_exprs)
