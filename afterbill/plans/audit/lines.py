"""Committed lines from the three billing systems, and the latest line per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.money import derived_payment_reason
from afterbill.functions.text import term_key
from afterbill.operators.joins import prefilter_by_key_hash
from afterbill.sources.tables import Source, Tables, open_tables

LINE_COLUMNS = [
    "source",
    "term_code",
    "student_id",
    "member_uuid",
    "commit_date",
    "created_at",
    "payment_reason",
    "cost_cents",
    "funded_cents",
]

# Latest commit date in a group. Nulls rank highest, so the result is null if any date is null.
LATEST_COMMIT_EXPR = "if(count(1) = count(commit_date), max(commit_date), NULL)"

LineFilter = Callable[[DataFrame], DataFrame]


def every_line(lines: DataFrame) -> DataFrame:
    """Return all lines unchanged (a no-op filter)."""
    return lines


def build_line_filter(lookup_keys: DataFrame, key: Column | str) -> LineFilter:
    """Build a prefilter for jobs that only look up lines whose ``key`` is in ``lookup_keys``.

    Few lines have an override or a flag. Filtering out the rest early shrinks the joins with
    decisions and commits, and every downstream aggregation.
    """
    return lambda lines: prefilter_by_key_hash(lines, key, lookup_keys)


def get_commit_events(states: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``commit_date`` for each 'Committed' state log row, including duplicates."""
    return states.where("name = 'Committed'").selectExpr(
        "student_term_line_item_id AS line_id", "set_on AS commit_date"
    )


def get_committed_term_lines(
    tables: Tables, line_filter: LineFilter = every_line
) -> DataFrame:
    """Return currently committed term lines with the payment reason from their current decision."""
    decisions = tables["payment_decisions"].selectExpr(
        "id AS current_payment_decision_id", "payment_reason"
    )
    lines = tables["student_term_line_items"].where("current_state_name = 'Committed'")
    lines = lines.selectExpr(
        "id AS line_id",
        "'term' AS source",
        "term_code",
        "partner_student_id AS student_id",
        "member_uuid",
        "created_at",
        "current_payment_decision_id",
    )
    return (
        line_filter(lines)
        .join(decisions, "current_payment_decision_id")
        .drop("current_payment_decision_id")
    )


def get_invoice_charges(tables: Tables) -> DataFrame:
    """Return committed invoice charges that have a known school, as lines with their ``invoice_id``."""
    invoices = (
        tables["invoices"]
        .where("state = 'COMMITTED'")
        .selectExpr("id AS invoice_id", "updated_at AS commit_date")
    )
    student_lines = (
        tables["student_line_items"]
        .join(
            tables["partners"].selectExpr("id AS academic_partner_id"),
            "academic_partner_id",
            "left_semi",
        )
        .join(invoices, "invoice_id")
        .withColumnsRenamed(
            {"id": "student_line_item_id", "student_external_id": "student_id"}
        )
    )
    derived_cols = {
        "source": F.lit("invoice"),
        "payment_reason": derived_payment_reason("cost_cents", "funded_cents"),
    }
    charges = (
        tables["term_line_items"]
        .join(student_lines, "student_line_item_id")
        .withColumns(derived_cols)
    )
    return charges.drop("id", "student_line_item_id", "academic_partner_id")


def get_legacy_charges(tables: Tables) -> DataFrame:
    """Return all legacy export rows as lines, using ``benefit_locked_on`` as both creation and commit time."""
    lines = tables["legacy_line_items"].selectExpr(
        "'legacy' AS source",
        "term_code",
        "partner_student_id AS student_id",
        "member_uuid",
        "benefit_locked_on AS commit_date",
        "benefit_locked_on AS created_at",
        "net_ta_cents AS cost_cents",
        "employer_payment_obligation AS funded_cents",
    )
    return lines.withColumn(
        "payment_reason", derived_payment_reason("cost_cents", "funded_cents")
    )


def get_priced_lines(tables: Tables) -> DataFrame:
    """Return committed lines from the two systems that store amounts, without reading the state log."""
    return (
        get_invoice_charges(tables)
        .drop("invoice_id")
        .unionByName(get_legacy_charges(tables))
    )


def get_line_commits(tables: Tables, line_filter: LineFilter = every_line) -> DataFrame:
    """Return one row per line commit across all three systems."""
    term_lines = get_committed_term_lines(tables, line_filter).join(
        get_commit_events(tables["line_item_states"]), "line_id"
    )
    return term_lines.unionByName(
        line_filter(get_priced_lines(tables)), allowMissingColumns=True
    ).select(LINE_COLUMNS)


def committed_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Union the committed lines of the three billing systems into a common schema.

    A term line appears once per 'Committed' row of its state log. Invoice and legacy lines store no
    payment reason, so it is derived from the amounts. Duplicates and nulls are preserved.
    """
    return get_line_commits(open_tables(spark, source))


def get_billed_lines(tables: Tables, line_filter: LineFilter = every_line) -> DataFrame:
    """Return ``committed_lines`` with each term line's commits aggregated to one row before joining.

    This avoids join fan-out for lines stuck in a retry loop. ``commits`` counts the aggregated rows and
    ``dated_commits`` those with a non-null date, ranging from ``first_commit`` to ``last_commit``.
    ``commit_date`` is the latest date, or null if any commit date is null.
    """
    commit_stats = (
        get_commit_events(tables["line_item_states"])
        .groupBy("line_id")
        .agg(
            *named_exprs(
                commits="count(1)",
                dated_commits="count(commit_date)",
                first_commit="min(commit_date)",
                last_commit="max(commit_date)",
                commit_date=LATEST_COMMIT_EXPR,
            )
        )
    )
    priced_lines = line_filter(get_priced_lines(tables)).selectExpr(
        "*",
        "1L AS commits",
        "bigint(commit_date IS NOT NULL) AS dated_commits",
        "commit_date AS first_commit",
        "commit_date AS last_commit",
    )
    term_lines = (
        get_committed_term_lines(tables, line_filter)
        .join(commit_stats, "line_id")
        .drop("line_id")
    )
    return term_lines.unionByName(priced_lines, allowMissingColumns=True)


def top_ranked_line(
    commit_col: str = "commit_date", newest: bool = True, undated_first: bool = True
) -> Column:
    """Aggregate a group to its top-ranked line, as a struct of commit_date, payment_reason and created_at.

    The default order is commit date descending, nulls first. Ties are broken by ``created_at``
    (descending, nulls first), then by payment reason, so the result does not depend on row order.
    """
    sort_key = f"""struct(
        {commit_col} IS {"NOT NULL" if undated_first else "NULL"}, {"-" if newest else ""}unix_micros({commit_col}),
        -unix_micros(created_at), payment_reason IS NULL, payment_reason)"""
    return F.expr(
        f"min_by(struct({commit_col} AS commit_date, payment_reason, created_at), {sort_key})"
    )


def latest_lines(
    tables: Tables, person_id_col: str, line_filter: LineFilter = every_line
) -> DataFrame:
    """Return the latest ``line`` per ``key``, built from the term and ``student_id`` or ``member_uuid``."""
    return (
        get_billed_lines(tables, line_filter)
        .groupBy(term_key(person_id_col).alias("key"))
        .agg(top_ranked_line().alias("line"))
    )


def get_latest_commits(
    tables: Tables, person_id_col: str, line_filter: LineFilter = every_line
) -> DataFrame:
    """Return the same ``key`` and ``commit_date`` as ``latest_lines``, with no sort or extra columns."""
    return (
        get_billed_lines(tables, line_filter)
        .groupBy(term_key(person_id_col).alias("key"))
        .agg(*named_exprs(commit_date=LATEST_COMMIT_EXPR))
    )


def latest_line_by_student(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest committed line per term and student id. Null keys form a single group."""
    return latest_lines(open_tables(spark, source), "student_id").select(
        "key", "line.*"
    )


def latest_line_by_member(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest committed line per term and member account. Null keys form a single group."""
    return latest_lines(open_tables(spark, source), "member_uuid").select(
        "key", "line.*"
    )


def lines_by_payment_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Compute control totals (counts and amounts) of committed lines per billing system and payment reason."""
    agg_exprs = named_exprs(
        line_count="sum(commits)",
        undated="sum(commits - dated_commits)",
        cost_cents="sum(cost_cents)",
        funded_cents="sum(funded_cents)",
    )
    return (
        get_billed_lines(open_tables(spark, source))
        .groupBy("source", "payment_reason")
        .agg(*agg_exprs)
    )
