"""Sessionize the activity of staff who log overrides."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import MINUTE_MICROS, time_bucket
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal, Version
from afterbill.storage.tables import KeyedTable
from afterbill.streaming.runner import FILES_PER_BATCH, process_available

_SESSIONS_SCHEMA = "actor_id bigint, first_at timestamp, last_at timestamp, overrides bigint, granted bigint"


def _merge_sessions(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge each actor's session intervals that overlap or are at most ``gap`` microseconds apart."""
    window_spec = "PARTITION BY actor_id ORDER BY first_at"
    cutoff_expr = f"max(unix_micros(last_at)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {gap}"
    return (
        intervals.selectExpr("*", f"unix_micros(first_at) > {cutoff_expr} AS breaks")
        .selectExpr("*", f"count_if(breaks) OVER ({window_spec}) AS session")
        .groupBy("actor_id", "session")
        .agg(
            *named_exprs(
                first_at="min(first_at)",
                last_at="max(last_at)",
                overrides="sum(overrides)",
                granted="sum(granted)",
            )
        )
        .drop("session")
    )


def stream_staff_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the ``sessions`` table of staff work sessions.

    An actor's consecutive overrides share a session if they are at most ``gap_minutes`` apart, which
    distinguishes bulk entry from case-by-case work. A late row can merge two stored sessions.

    Overrides in the same gap-sized time bucket always share a session, so they are pre-aggregated per
    bucket. An actor's row count is then bounded by the number of buckets, however large a bulk upload is.
    """
    journal = Journal(spark, output_dir)
    sessions_table = KeyedTable(
        journal, "sessions", _SESSIONS_SCHEMA, ["actor_id", "first_at"]
    )
    gap = gap_minutes * MINUTE_MICROS
    agg_exprs = named_exprs(
        first_at="min(updated_at)",
        last_at="max(updated_at)",
        overrides="count(1)",
        granted="count_if(tuition_eligible)",
    )
    bounds = named_exprs(
        reach_from=f"unix_micros(min(updated_at)) - {gap}",
        reach_to=f"unix_micros(max(updated_at)) + {gap}",
    )

    def process_batch(batch: DataFrame, version: Version) -> None:
        intervals = (
            batch.groupBy(
                "actor_id", time_bucket("updated_at", max(gap, 1)).alias("slot")
            )
            .agg(*agg_exprs)
            .drop("slot")
        )
        nearby_sessions = (
            sessions_table.read(batch.select("actor_id"))
            .join(batch.groupBy("actor_id").agg(*bounds), "actor_id")
            .where(
                "unix_micros(last_at) >= reach_from AND unix_micros(first_at) <= reach_to"
            )
            .drop("reach_from", "reach_to")
        )
        sessions_table.upsert(
            version,
            _merge_sessions(intervals.unionByName(nearby_sessions), gap),
            replacing=nearby_sessions,
        )

    overrides = open_tables(spark, source).stream(
        "tuition_eligibility_overrides", files_per_batch
    )
    overrides = overrides.where("actor_id IS NOT NULL AND updated_at IS NOT NULL")
    overrides = overrides.select("actor_id", "updated_at", "tuition_eligible")
    process_available(
        overrides, journal, process_batch, f"stream_staff_sessions({gap_minutes=})"
    )
    return sessions_table.read()
