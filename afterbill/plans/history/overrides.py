"""As-of lookups and timelines that relate overrides to the history of their lines.

Each job unions overrides and events into one ordered sequence per key and scans it, which avoids
joining an override to every event of a high-volume line.
"""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.functions.times import seconds_between
from afterbill.operators.joins import lookup_join, prefilter_by_key_hash
from afterbill.operators.sequences import (
    Sequences,
    following,
    position,
    preceding,
    running_sum,
)
from afterbill.plans.audit.lines import build_line_filter, get_line_commits
from afterbill.plans.audit.overrides import (
    judged_overrides,
    with_override_keys,
    build_override_filter,
)
from afterbill.plans.history.states import filter_valid_states
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.scratch import materialize


def _get_dated_overrides(tables: Tables) -> DataFrame:
    overrides = with_override_keys(tables["tuition_eligibility_overrides"])
    return overrides.where("key IS NOT NULL AND updated_at IS NOT NULL").select(
        "override_id", "key", "updated_at"
    )


def line_state_at_override(spark: SparkSession, source: Source) -> DataFrame:
    """Return the state and payment reason of each matching term line as of the override's last update."""
    tables = open_tables(spark, source)
    lines = tables["student_term_line_items"].select(
        *named_exprs(line_id="id"), term_key("partner_student_id").alias("key")
    )
    as_of_lookups = materialize(
        _get_dated_overrides(tables)
        .join(lines, "key")
        .selectExpr("line_id", "updated_at AS at", "true AS asks", "override_id AS id")
    )
    states = filter_valid_states(tables["line_item_states"]).selectExpr(
        "line_id",
        "set_on AS at",
        "false AS asks",
        "id",
        "struct(state, set_on AS state_since) AS change",
    )
    decisions = (
        tables["payment_decisions"]
        .where("created_at IS NOT NULL")
        .selectExpr(
            "student_term_line_item_id AS line_id",
            "created_at AS at",
            "false AS asks",
            "id",
            "struct(payment_reason) AS decision",
        )
    )
    events = states.unionByName(decisions, allowMissingColumns=True)
    events = prefilter_by_key_hash(
        events, "line_id", as_of_lookups.select("line_id")
    ).distinct()
    timeline = materialize(events).unionByName(as_of_lookups, allowMissingColumns=True)
    return (
        Sequences.of(timeline, ["line_id"], ["at", "asks", "id"])
        .scan(last_change=preceding("change"), last_decision=preceding("decision"))
        .where("asks")
        .rows()
        .selectExpr("id AS override_id", "line_id", "last_change.*", "last_decision.*")
    )


def recommits_after_override(spark: SparkSession, source: Source) -> DataFrame:
    """Find overrides that fall between two commits and measure the time until the next commit.

    The audit compares against the latest commit only, so it no longer reports these as late.
    """
    tables = open_tables(spark, source)
    overrides = _get_dated_overrides(tables)
    commits = get_line_commits(tables, build_override_filter(tables)).where(
        "commit_date IS NOT NULL"
    )
    commits = materialize(
        commits.select(term_key("student_id").alias("key"), "commit_date").distinct()
    )
    timeline = commits.selectExpr(
        "*", "commit_date AS at", "1 AS is_commit"
    ).unionByName(
        overrides.selectExpr(
            "override_id", "key", "updated_at AS at", "0 AS is_commit"
        ),
        allowMissingColumns=True,
    )
    return (
        Sequences.of(timeline, ["key"], ["at", "is_commit", "override_id"])
        .scan(
            previous_commit=preceding("commit_date"),
            next_commit=following("commit_date"),
            commits_before=running_sum("is_commit"),
        )
        .where(
            "is_commit = 0 AND previous_commit IS NOT NULL AND next_commit IS NOT NULL"
        )
        .rows()
        .withColumn("wait_seconds", seconds_between("at", "next_commit"))
        .select(
            "override_id",
            "key",
            "previous_commit",
            "next_commit",
            "commits_before",
            "wait_seconds",
        )
    )


def late_key_timelines(spark: SparkSession, source: Source) -> DataFrame:
    """Build a numbered timeline of all line creations, commits and overrides for each key with a late override."""
    tables = open_tables(spark, source)
    verdicts = materialize(
        judged_overrides(tables).select("key", "updated_at", "status")
    )
    late_keys = (
        verdicts.where("status = 'late' AND key IS NOT NULL").select("key").distinct()
    )
    lines = get_line_commits(
        tables, build_line_filter(late_keys, term_key("student_id"))
    ).withColumn("key", term_key("student_id"))
    events = lines.selectExpr(
        "key",
        "source AS detail",
        "stack(2, created_at, 1, 'line_created', commit_date, 2, 'line_committed') AS (happened_at, stage, event)",
    ).union(verdicts.selectExpr("key", "status", "updated_at", "3", "'override'"))
    event_counts = materialize(
        lookup_join(
            events.where("happened_at IS NOT NULL"), late_keys, ["key"], "left_semi"
        )
        .groupBy("key", "happened_at", "stage", "event", "detail")
        .agg(*named_exprs(copies="count(1)"))
    )
    timeline = Sequences.of(
        event_counts, ["key"], ["happened_at", "stage", "detail"]
    ).scan(seq=position())
    return timeline.rows().select(
        "key", "seq", "happened_at", "event", "detail", "copies"
    )
