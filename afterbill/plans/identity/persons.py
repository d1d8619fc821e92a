"""Resolve persons by clustering member accounts that share student ids."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.operators.components import connected_components
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.lines import build_line_filter, get_billed_lines
from afterbill.plans.audit.overrides import judged_overrides
from afterbill.session import run_concurrently
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.scratch import materialize

_STUDENT_KEY = ["academic_partner_id", "student_external_id"]


def _get_account_student_links(tables: Tables) -> DataFrame:
    """Return the distinct combinations of account, school and student id from lines in any state."""
    term_links = tables["student_term_line_items"].select(
        "member_uuid", "academic_partner_id", "partner_student_id"
    )
    links = (
        tables["student_line_items"]
        .select("member_uuid", *_STUDENT_KEY)
        .union(term_links)
    )
    return materialize(links.where("member_uuid IS NOT NULL").distinct())


def _get_canonical_accounts(links: DataFrame) -> DataFrame:
    """Return the canonical account (minimum ``member_uuid``) for each school and student id as ``anchor``."""
    return (
        links.dropna()
        .groupBy(_STUDENT_KEY)
        .agg(*named_exprs(anchor="min(member_uuid)"))
    )


def _resolve_linked_accounts(links: DataFrame) -> DataFrame:
    """Map ``member_uuid`` to ``person_id`` for accounts linked to at least one other account.

    Each account is linked to the canonical account of its student id rather than to every account that
    shares it, so the edge count is linear in the accounts per id. Accounts that share no id add no edges.
    """
    edges = lookup_join(
        links, _get_canonical_accounts(links), _STUDENT_KEY, "inner"
    ).selectExpr("member_uuid AS a", "anchor AS b")
    return connected_components(edges).toDF("member_uuid", "person_id")


def _with_person_id(df: DataFrame, linked_accounts: DataFrame) -> DataFrame:
    joined = lookup_join(df, linked_accounts, ["member_uuid"])
    return joined.selectExpr(
        *df.columns, "coalesce(person_id, member_uuid) AS person_id"
    )


def _get_unmatched_overrides(tables: Tables) -> DataFrame:
    overrides = judged_overrides(tables).where(
        "status = 'unmatched' AND key IS NOT NULL"
    )
    return materialize(
        overrides.select("override_id", "term_code", "updated_at", *_STUDENT_KEY)
    )


def member_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster member accounts that share a student id at the same school, directly or transitively.

    Each account gets its cluster's ``person_id`` (the minimum ``member_uuid``), along with the cluster's
    account and student id counts.
    """
    links = _get_account_student_links(open_tables(spark, source))
    # Count each student id only on its canonical account, so it is counted once per person.
    canonical_accounts = _get_canonical_accounts(links).selectExpr(
        "anchor AS member_uuid", "1 AS anchored"
    )
    accounts = (
        canonical_accounts.union(links.selectExpr("member_uuid", "0"))
        .groupBy("member_uuid")
        .agg(*named_exprs(anchored="sum(anchored)"))
    )
    accounts = materialize(_with_person_id(accounts, _resolve_linked_accounts(links)))
    cluster_sizes = accounts.groupBy("person_id").agg(
        *named_exprs(accounts="count(1)", student_ids="sum(anchored)")
    )
    return lookup_join(accounts, cluster_sizes, ["person_id"], "inner").drop("anchored")


def overrides_matched_by_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve unmatched overrides logged under a person's other student id, and mark those updated after commit."""
    tables = open_tables(spark, source)
    links = _get_account_student_links(tables)
    linked_accounts, unmatched = run_concurrently(
        spark,
        lambda: _resolve_linked_accounts(links),
        lambda: _get_unmatched_overrides(tables),
    )
    overrides = lookup_join(
        unmatched, _get_canonical_accounts(links), _STUDENT_KEY, "inner"
    ).selectExpr("override_id", "term_code", "updated_at", "anchor AS member_uuid")
    overrides = materialize(_with_person_id(overrides, linked_accounts))
    accounts = overrides.select("member_uuid").union(
        linked_accounts.select("member_uuid")
    )
    lines = get_billed_lines(tables, build_line_filter(accounts, "member_uuid")).where(
        "dated_commits > 0"
    )
    billed = (
        _with_person_id(lines, linked_accounts)
        .groupBy("person_id", "term_code")
        .agg(
            *named_exprs(
                line_count="sum(dated_commits)", commit_date="max(last_commit)"
            )
        )
    )
    return lookup_join(
        overrides, billed, ["person_id", "term_code"], "inner"
    ).selectExpr(
        "override_id",
        "person_id",
        "line_count",
        "commit_date",
        "updated_at > commit_date AS after_commit",
    )
