"""Streaming audit jobs that process overrides, flags and commits incrementally."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.flags import flag_status, get_active_flags
from afterbill.plans.audit.lines import (
    LATEST_COMMIT_EXPR,
    build_line_filter,
    get_commit_events,
    get_committed_term_lines,
    get_priced_lines,
)
from afterbill.plans.audit.overrides import late_overrides
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal, Version
from afterbill.storage.scratch import materialize
from afterbill.storage.tables import KeyedTable, AppendOnlyTable, term_zone_expr
from afterbill.streaming.excerpts import (
    filter_by_line_ids,
    filter_by_member_keys,
    filter_by_overrides,
)
from afterbill.streaming.runner import FILES_PER_BATCH, process_available

_ALERTS_SCHEMA = "override_id bigint, key string, updated_at timestamp, commit_date timestamp, late_seconds bigint, late_rule string"
_FLAG_VERDICTS_SCHEMA = "key string, flag_id bigint, created_at timestamp, commit_date timestamp, status string"


def stream_late_override_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append a row to the ``alerts`` table for each incoming late override, and return the table.

    Each micro-batch computes the latest lines for its own keys only, so a call with no new files reads no lines.
    """
    tables = open_tables(spark, source)
    journal = Journal(spark, output_dir)
    alerts_table = AppendOnlyTable(journal, "alerts", _ALERTS_SCHEMA, "updated_at")

    def append_alerts(batch_df: DataFrame, version: Version) -> None:
        alerts_df = late_overrides(filter_by_overrides(tables, batch_df)).selectExpr(
            "override_id",
            "key",
            "updated_at",
            "line.commit_date",
            "late_seconds",
            "if(updated_at > line.commit_date, 'after_commit', 'after_creation') AS late_rule",
        )
        alerts_table.append(version, alerts_df)

    override_stream = tables.stream("tuition_eligibility_overrides", files_per_batch)
    process_available(
        override_stream, journal, append_alerts, "stream_late_override_alerts"
    )
    return alerts_table.read()


def stream_flag_verdicts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Update and return the ``verdicts`` table, matching ``flag_verdicts`` over the flags and commits seen so far.

    A state table stores the commit date of each member key's latest line. A key's invoice and legacy lines
    are merged into it when its flags arrive. Each micro-batch evaluates its new flags, re-evaluates the stored
    flags of the affected keys, and upserts the results.
    """
    tables = open_tables(spark, source)
    journal = Journal(spark, output_dir)
    latest_commits_table = KeyedTable(
        journal,
        "latest_commits",
        "key string, commit_date timestamp",
        ["key"],
        term_zone_expr("key"),
    )
    verdicts_table = KeyedTable(
        journal,
        "verdicts",
        _FLAG_VERDICTS_SCHEMA,
        ["key", "flag_id"],
        term_zone_expr("key"),
    )
    member_key = term_key("member_uuid").alias("key")
    latest_commit_aggs = named_exprs(commit_date=LATEST_COMMIT_EXPR)

    def upsert_verdicts(batch_df: DataFrame, version: Version) -> None:
        new_flags = get_active_flags(
            tables.replacing(payor_control_flags=batch_df.where("id IS NOT NULL"))
        )
        new_flags = materialize(new_flags.select("key", "flag_id", "created_at"))
        flagged_keys = new_flags.select("key")
        priced_lines = build_line_filter(flagged_keys, member_key)(
            get_priced_lines(filter_by_member_keys(tables, flagged_keys))
        )

        commits = materialize(
            batch_df.where("line_id IS NOT NULL")
            .groupBy("line_id")
            .agg(*latest_commit_aggs)
        )
        commits = commits.join(
            get_committed_term_lines(
                filter_by_line_ids(tables, commits.select("line_id"))
            ),
            "line_id",
        )
        commits = commits.select(member_key, "commit_date").union(
            priced_lines.select(member_key, "commit_date")
        )
        merged_commits = latest_commits_table.merge(
            version, commits, *latest_commit_aggs
        )

        affected_flags = verdicts_table.read(merged_commits.select("key")).select(
            new_flags.columns
        )
        unchanged_commits = lookup_join(
            latest_commits_table.read(flagged_keys),
            merged_commits.select("key"),
            ["key"],
            "left_anti",
            match_nulls=True,
        )
        latest_lines = merged_commits.union(unchanged_commits).selectExpr(
            "*", "true AS matched"
        )
        flags = lookup_join(
            new_flags.union(affected_flags), latest_lines, ["key"], match_nulls=True
        )
        verdicts_table.upsert(
            version, flags.withColumn("status", flag_status()).drop("matched")
        )

    flag_stream = tables.stream("payor_control_flags", files_per_batch)
    commit_stream = get_commit_events(
        tables.stream("line_item_states", files_per_batch)
    )
    process_available(
        flag_stream.unionByName(commit_stream, allowMissingColumns=True),
        journal,
        upsert_verdicts,
        "stream_flag_verdicts",
    )
    return verdicts_table.read().select("flag_id", "key", "commit_date", "status")
