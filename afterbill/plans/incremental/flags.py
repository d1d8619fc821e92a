"""Maintain the control flags table from a change feed of inserts and deletes."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.sources.schemas import SCHEMAS, get_schema_ddl
from afterbill.storage.journal import Journal, Version
from afterbill.storage.tables import KeyedTable, id_zone_expr

_FLAG_FIELDS = [name for name in SCHEMAS["payor_control_flags"] if name != "id"]
_DELTA_COLUMNS = ["moved_flags", "moved_cents"]
_SCHEMA = f"{get_schema_ddl('payor_control_flags')}, withdrawn boolean, moved_flags bigint, moved_cents bigint"
_COUNT_COLUMNS = ["inserts", "deletes", "live_flags", "live_cents"]
_TOTALS_SCHEMA = pa.schema(
    {"batch": pa.int32()} | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)


def _flag_table(journal: Journal) -> KeyedTable:
    return KeyedTable(journal, "flags", _SCHEMA, ["id"], id_zone_expr("id"))


def read_active_flags(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the active flags from a table maintained by ``merge_flag_changes``."""
    return (
        _flag_table(Journal(spark, output_dir))
        .read()
        .where("NOT withdrawn")
        .drop("withdrawn", *_DELTA_COLUMNS)
    )


def merge_flag_changes(
    spark: SparkSession, changes: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Apply a change feed to the ``flags`` table, and return the table's totals after each batch.

    ``changes`` has the flag columns, an integer ``batch`` and an ``operation``, 'insert' or 'delete'.
    Batches are applied in ascending order. A deleted flag is kept as a tombstone, so a late-arriving
    insert cannot reactivate it.
    """
    journal = Journal(spark, output_dir)
    count_exprs = named_exprs(
        inserts="count_if(operation = 'insert')",
        deletes="count_if(operation = 'delete')",
    )
    for batch in sorted(changes.groupBy("batch").agg(*count_exprs).collect()):
        label = f"batch-{batch.batch}"
        if journal.has(label):
            continue
        prev_totals = (
            journal.last.notes["totals"]
            if journal.last
            else dict.fromkeys(_COUNT_COLUMNS, 0)
        )
        with journal.new_version(label) as version:
            flags_delta, cents_delta = _merge_batch(
                _flag_table(journal), version, changes.where(f"batch = {batch.batch}")
            )
            active_totals = {
                "live_flags": prev_totals["live_flags"] + flags_delta,
                "live_cents": prev_totals["live_cents"] + cents_delta,
            }
            version.notes["totals"] = batch.asDict() | active_totals
    totals = [
        journal.version(number).notes["totals"]
        for number in range(1, journal.count + 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(totals, _TOTALS_SCHEMA))


def _merge_batch(
    table: KeyedTable, version: Version, changes: DataFrame
) -> tuple[int, int]:
    """Upsert one batch and return the deltas in active flag count and cents, without a full table scan."""
    existing = (
        table.read(changes.select("id"))
        .drop(*_DELTA_COLUMNS)
        .selectExpr("*", "NOT withdrawn AS was_live")
    )
    incoming = changes.selectExpr(
        "id", *_FLAG_FIELDS, "operation = 'delete' AS withdrawn", "false AS was_live"
    )
    merge_exprs = named_exprs(
        # All changes to a flag describe the same row, but a delete may have null columns.
        **{name: f"max({name})" for name in _FLAG_FIELDS},
        withdrawn="any(withdrawn)",
        moved_flags="int(NOT any(withdrawn)) - count_if(was_live)",
        moved_cents="""if(any(withdrawn), 0, zeroifnull(max(approved_amount)))
                       - zeroifnull(sum(approved_amount) FILTER (WHERE was_live))""",
    )
    upserted = table.upsert(
        version, existing.unionByName(incoming).groupBy("id").agg(*merge_exprs)
    )
    return tuple(upserted.groupBy().sum(*_DELTA_COLUMNS).first())
