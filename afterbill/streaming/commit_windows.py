"""Commit activity per school over seven-day sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import DAY_MICROS, HOUR_MICROS, time_bucket
from afterbill.operators.pruning import build_range_predicate
from afterbill.sources.schemas import get_schema_ddl
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal, Version
from afterbill.storage.tables import KeyedTable, AppendOnlyTable
from afterbill.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_states,
    process_available,
)

_WINDOW_DAYS = 7
_WINDOWS_SCHEMA = "window_start timestamp, academic_partner_id bigint, commits bigint, reopenings bigint"


def get_late_states_table(journal: Journal) -> AppendOnlyTable:
    """Return the table of late-arriving state rows excluded by ``stream_commit_windows``."""
    return AppendOnlyTable(
        journal, "too_late", get_schema_ddl("line_item_states"), "synced_at"
    )


def stream_commit_windows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    max_delay_hours: int = 72,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the ``windows`` table of commit and reopening counts per school and sliding window.

    A seven-day window starts at every UTC midnight. A change that reached the warehouse more than
    ``max_delay_hours`` after its event time is routed to the ``too_late`` table instead. Lateness is based
    on the row's own timestamps rather than a watermark, so it does not depend on processing order.
    """
    tables = open_tables(spark, source)
    journal = Journal(spark, output_dir)
    counted_table = AppendOnlyTable(
        journal, "counted", get_schema_ddl("line_item_states"), "synced_at"
    )
    late_table = get_late_states_table(journal)
    windows_table = KeyedTable(
        journal, "windows", _WINDOWS_SCHEMA, ["window_start", "academic_partner_id"]
    )
    schools = tables["student_term_line_items"].selectExpr(
        "id AS student_term_line_item_id", "academic_partner_id"
    )
    is_late = f"unix_micros(synced_at) - unix_micros(set_on) > {max_delay_hours * HOUR_MICROS}"

    def process_batch(batch: DataFrame, version: Version) -> None:
        late_table.append(version, deduplicate_states(batch.where(is_late), late_table))
        changes = counted_table.append(
            version, deduplicate_states(batch.where(f"NOT {is_late}"), counted_table)
        )
        line_predicate = build_range_predicate(
            changes.select("student_term_line_item_id")
        )
        # Pre-aggregate by day so that daily totals, not individual changes, are exploded into their seven windows.
        increments = (
            changes.join(
                schools.where(line_predicate("student_term_line_item_id")),
                "student_term_line_item_id",
                "left",
            )
            .groupBy(
                "academic_partner_id", time_bucket("set_on", DAY_MICROS).alias("day")
            )
            .agg(
                *named_exprs(
                    commits="count_if(name = 'Committed')",
                    reopenings="count_if(name = 'Reopened')",
                )
            )
            .selectExpr(
                "*", f"explode(sequence(day - {_WINDOW_DAYS - 1}, day)) AS first_day"
            )
            .selectExpr(
                f"timestamp_micros(first_day * {DAY_MICROS}) AS window_start",
                "academic_partner_id",
                "commits",
                "reopenings",
            )
        )
        windows_table.merge(
            version,
            increments,
            *named_exprs(commits="sum(commits)", reopenings="sum(reopenings)"),
        )

    states = tables.stream("line_item_states", files_per_batch)
    states = states.where("name IN ('Committed', 'Reopened') AND set_on IS NOT NULL")
    process_available(
        states, journal, process_batch, f"stream_commit_windows({max_delay_hours=})"
    )
    return windows_table.read()
