"""Track each line's current state and detect stalled lines from the state stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import DAY_MICROS, time_bucket
from afterbill.operators.joins import lookup_join
from afterbill.plans.history.states import IS_FINISHED, filter_valid_states
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal, Version
from afterbill.storage.scratch import materialize
from afterbill.storage.tables import KeyedTable, AppendOnlyTable, id_zone_expr
from afterbill.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_states,
    process_available,
)

_RECEIVED_SCHEMA = (
    "id bigint, line_id bigint, state string, set_on timestamp, synced_at timestamp"
)
_CURRENT_STATE_SCHEMA = (
    "line_id bigint, last struct<set_on: timestamp, id: bigint, state: string>, events bigint, commits bigint, "
    "first_commit timestamp, last_commit timestamp"
)
_SLOTS_SCHEMA = "line_id bigint, slot bigint, first_on timestamp, last struct<set_on: timestamp, id: bigint, state: string>"
_ALERTS_SCHEMA = "line_id bigint, state_id bigint, state string, stalled_since timestamp, resumed_at timestamp"


def stream_current_line_state(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the ``current_states`` table of each line's current state and commit count.

    Duplicates are counted once, and a late-arriving older change never overwrites a newer one.
    """
    journal = Journal(spark, output_dir)
    received_table = AppendOnlyTable(journal, "received", _RECEIVED_SCHEMA, "synced_at")
    current_table = KeyedTable(
        journal,
        "current_states",
        _CURRENT_STATE_SCHEMA,
        ["line_id"],
        id_zone_expr("line_id"),
    )
    agg_exprs = named_exprs(
        last="max(last)",
        events="sum(events)",
        commits="sum(commits)",
        first_commit="min(first_commit)",
        last_commit="max(last_commit)",
    )

    def process_batch(batch: DataFrame, version: Version) -> None:
        changes = received_table.append(
            version, deduplicate_states(batch, received_table)
        ).selectExpr(
            "line_id",
            "struct(set_on, id, state) AS last",
            "1L AS events",
            "bigint(state = 'Committed') AS commits",
            "if(state = 'Committed', set_on, NULL) AS first_commit",
            "if(state = 'Committed', set_on, NULL) AS last_commit",
        )
        current_table.merge(version, changes, *agg_exprs)

    states = open_tables(spark, source).stream("line_item_states", files_per_batch)
    process_available(
        filter_valid_states(states, "synced_at"),
        journal,
        process_batch,
        "stream_current_line_state",
    )
    return current_table.read().selectExpr(
        "line_id",
        "last.state",
        "last.set_on AS state_since",
        "events",
        "commits",
        "first_commit",
        "last_commit",
    )


def stream_stalled_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    days: int = 30,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the ``alerts`` table of unfinished states that lasted longer than ``days``.

    The clock is the maximum event time (``set_on``) seen, so a line with no further changes is still
    reported as the stream advances. A late row that fills a gap retracts the alert.

    Event time is split into buckets (slots) as wide as the threshold. A stall cannot fit within one bucket,
    so only a line's first and last change per bucket are stored. This keeps state to a few rows per line,
    however often it changes, and duplicates have no effect.
    """
    journal = Journal(spark, output_dir)
    slots_table = KeyedTable(
        journal, "slots", _SLOTS_SCHEMA, ["line_id", "slot"], id_zone_expr("line_id")
    )
    alerts_table = KeyedTable(
        journal,
        "alerts",
        _ALERTS_SCHEMA,
        ["line_id", "state_id"],
        id_zone_expr("line_id"),
    )
    threshold = days * DAY_MICROS
    agg_exprs = named_exprs(first_on="min(first_on)", last="max(last)")

    def process_batch(batch: DataFrame, version: Version) -> None:
        changed = slots_table.merge(version, batch, *agg_exprs)
        prev_clock = journal.last.notes["clock"] if journal.last else None
        clock = changed.agg(
            F.greatest(F.expr("max(unix_micros(last.set_on))"), F.lit(prev_clock))
        ).first()[0]
        version.notes["clock"] = clock

        line_ids = changed.select("line_id")
        if prev_clock is not None:
            # Lines outside this batch can also cross the threshold as event time advances.
            recent_slots = slots_table.read().where(
                f"slot >= {prev_clock // threshold - 1}"
            )
            overdue = recent_slots.where(
                f"unix_micros(last.set_on) + {threshold} BETWEEN {prev_clock} AND {clock - 1}"
            )
            line_ids = materialize(line_ids.union(overdue.select("line_id")))
        unchanged = lookup_join(
            slots_table.read(line_ids),
            changed.select("line_id", "slot"),
            ["line_id", "slot"],
            "left_anti",
        )
        stalls = _detect_stalls(changed.unionByName(unchanged), clock, threshold)
        alerts_table.upsert(version, stalls, replacing=alerts_table.read(line_ids))

    states = filter_valid_states(
        open_tables(spark, source).stream("line_item_states", files_per_batch)
    )
    bucketed_states = states.select(
        "line_id",
        time_bucket("set_on", threshold).alias("slot"),
        *named_exprs(first_on="set_on", last="struct(set_on, id, state)"),
    )
    process_available(
        bucketed_states, journal, process_batch, f"stream_stalled_lines({days=})"
    )
    return alerts_table.read().select(
        "state_id", "line_id", "state", "stalled_since", "resumed_at"
    )


def _detect_stalls(slots: DataFrame, clock: int | None, threshold: int) -> DataFrame:
    gaps = slots.selectExpr(
        "line_id",
        "last.id AS state_id",
        "last.state",
        "last.set_on AS stalled_since",
        "lead(first_on) OVER (PARTITION BY line_id ORDER BY slot) AS resumed_at",
    )
    duration = F.coalesce(F.unix_micros("resumed_at"), F.lit(clock)) - F.unix_micros(
        "stalled_since"
    )
    return gaps.where(f"NOT {IS_FINISHED}").where(duration > threshold)
