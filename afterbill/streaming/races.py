"""Detect overrides made shortly before or after a commit for the same student term."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.functions.times import HOUR_MICROS, time_bucket
from afterbill.operators.joins import lookup_join
from afterbill.operators.pruning import build_range_predicate
from afterbill.operators.sequences import Sequences, following, preceding, running_sum
from afterbill.plans.audit.overrides import with_override_keys
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal, Version
from afterbill.storage.scratch import materialize
from afterbill.storage.tables import KeyedTable, AppendOnlyTable
from afterbill.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_states,
    process_available,
)

_EVENTS_SCHEMA = "id bigint, key string, at timestamp"
_MATCHES_SCHEMA = "override_id bigint, key string, commits_before bigint, commits_after bigint, nearest_commit timestamp"


def _prefilter_by_time_bucket(
    events: DataFrame, other_events: DataFrame, tolerance: int
) -> DataFrame:
    """Keep events whose key appears in ``other_events`` in the same or an adjacent ``tolerance``-wide time bucket."""
    bucket = time_bucket("at", max(tolerance, 1)).alias("slot")
    nearby_buckets = other_events.select("key", bucket).selectExpr(
        "key", "explode(sequence(slot - 1, slot + 1)) AS slot"
    )
    return lookup_join(
        events.select("*", bucket),
        nearby_buckets.distinct(),
        ["key", "slot"],
        "left_semi",
    ).drop("slot")


def _count_nearby_commits(
    overrides: DataFrame, commits: DataFrame, tolerance: int
) -> DataFrame:
    """Count the commits within ``tolerance`` microseconds of each override without a range join.

    Each override adds three marker rows to its key's commit timeline: at the range start, the override time
    and the range end. The counts are differences between the running commit totals at these markers.
    ``step`` breaks timestamp ties in this order: range start, override, commit, range end.
    """
    markers = overrides.selectExpr(
        "id",
        "key",
        f"stack(3, unix_micros(at) - {tolerance}, 0, unix_micros(at), 1, unix_micros(at) + {tolerance}, 3) AS (micros, step)",
    )
    events = materialize(
        markers.union(commits.selectExpr("id", "key", "unix_micros(at)", "2"))
    )
    commit_time_expr = "if(step = 2, micros, NULL)"
    scanned = Sequences.of(events, ["key"], ["micros", "step", "id"]).scan(
        seen=running_sum("int(step = 2)"),
        earlier=preceding(commit_time_expr),
        later=following(commit_time_expr),
    )
    nearest_commit_expr = (
        "if(later IS NULL OR micros - earlier <= later - micros, earlier, later)"
    )
    return (
        scanned.where("step != 2")
        .rows()
        .groupBy(*named_exprs(override_id="id"), "key")
        .agg(
            *named_exprs(
                commits_before="max(seen) FILTER (WHERE step = 1) - min(seen)",
                commits_after="max(seen) - max(seen) FILTER (WHERE step = 1)",
                nearest_commit=f"timestamp_micros(max({nearest_commit_expr}) FILTER (WHERE step = 1))",
            )
        )
        .where("commits_before + commits_after > 0")
    )


def stream_overrides_near_commit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the ``matches`` table of overrides within ``hours`` of a commit with the same key.

    Both streams are persisted in narrow tables, so a match is found however late either side arrives.
    Each batch evaluates its new overrides and recomputes the stored ones near its new commits.
    """
    tables = open_tables(spark, source)
    journal = Journal(spark, output_dir)
    override_log = AppendOnlyTable(journal, "overrides", _EVENTS_SCHEMA, "at")
    commit_log = AppendOnlyTable(journal, "commits", _EVENTS_SCHEMA, "at")
    matches_table = KeyedTable(journal, "matches", _MATCHES_SCHEMA, ["override_id"])
    line_keys = tables["student_term_line_items"].select(
        *named_exprs(line_id="id"), term_key("partner_student_id").alias("key")
    )
    tolerance = hours * HOUR_MICROS

    def process_batch(batch: DataFrame, version: Version) -> None:
        new_overrides = override_log.append(
            version, batch.where("key IS NOT NULL").drop("line_id")
        )
        batch_commits = batch.where("line_id IS NOT NULL").drop("key")
        lines = line_keys.where(
            build_range_predicate(batch_commits.select("line_id"))("line_id")
        ).dropna()
        deduped_commits = deduplicate_states(batch_commits, commit_log)
        new_commits = commit_log.append(
            version, deduped_commits.join(lines, "line_id").select("id", "key", "at")
        )

        affected_overrides = _prefilter_by_time_bucket(
            override_log.around(new_commits, tolerance), new_commits, tolerance
        )
        overrides = new_overrides.union(affected_overrides)
        commits = _prefilter_by_time_bucket(
            new_commits.union(commit_log.around(overrides, tolerance)),
            overrides,
            tolerance,
        )
        matches_table.upsert(
            version, _count_nearby_commits(overrides, commits, tolerance)
        )

    override_stream = with_override_keys(
        tables.stream("tuition_eligibility_overrides", files_per_batch)
    )
    commit_stream = tables.stream("line_item_states", files_per_batch).where(
        "name = 'Committed'"
    )
    events = override_stream.selectExpr(
        "override_id AS id", "key", "updated_at AS at"
    ).unionByName(
        commit_stream.selectExpr(
            "id", "student_term_line_item_id AS line_id", "set_on AS at"
        ),
        allowMissingColumns=True,
    )
    process_available(
        events.where("at IS NOT NULL"),
        journal,
        process_batch,
        f"stream_overrides_near_commit({hours=})",
    )
    return matches_table.read()
