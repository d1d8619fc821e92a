"""Validate and deduplicate the at-least-once state feed."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.sources.schemas import get_schema_ddl
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal, Version
from afterbill.storage.tables import AppendOnlyTable
from afterbill.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_states,
    process_available,
)

_REQUIRED_COLUMNS = ["student_term_line_item_id", "name", "set_on"]


def get_quarantine_table(journal: Journal) -> AppendOnlyTable:
    """Return the table of rows rejected by ``stream_state_ingest``, with the names of their ``missing`` columns."""
    return AppendOnlyTable(
        journal,
        "quarantine",
        f"{get_schema_ddl('line_item_states')}, missing array<string>",
        "synced_at",
    )


def stream_state_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each state change exactly once into the ``states`` table, and return the table.

    Rows with a null line id, name or event time are deduplicated and routed to the ``quarantine`` table instead.
    """
    journal = Journal(spark, output_dir)
    states_table = AppendOnlyTable(
        journal, "states", get_schema_ddl("line_item_states"), "synced_at"
    )
    quarantine_table = get_quarantine_table(journal)
    is_valid = " AND ".join(f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS)
    null_checks = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in _REQUIRED_COLUMNS
    )

    def process_batch(batch: DataFrame, version: Version) -> None:
        states_table.append(
            version, deduplicate_states(batch.where(is_valid), states_table)
        )
        invalid_states = deduplicate_states(
            batch.where(f"NOT ({is_valid})"), quarantine_table
        )
        quarantine_table.append(
            version,
            invalid_states.selectExpr(
                "*", f"array_compact(array({null_checks})) AS missing"
            ),
        )

    states = open_tables(spark, source).stream("line_item_states", files_per_batch)
    process_available(states, journal, process_batch, "stream_state_ingest")
    return states_table.read()
