"""Versioned Parquet tables that support appends, upserts by key or partition overwrites by period.

Each change writes only the affected rows. Reads see only committed versions, so an in-progress batch
still reads the previous snapshot. The metadata (``notes``) of a table's latest version lists all of its
parts, and old parts are compacted to keep that list short.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.operators.pruning import build_range_predicate
from afterbill.storage.journal import Journal, Version
from afterbill.storage.scratch import materialize, scratch_scope, write_table

COMPACT_AFTER = 32
_METADATA_COLUMNS = ["_removed", "_version", "_zone"]


def id_zone_expr(column: str) -> str:
    """Return the ``KeyedTable`` zone expression for monotonically increasing ids."""
    return f"{column} div 10000000"


def term_zone_expr(column: str) -> str:
    """Return the ``KeyedTable`` zone expression for keys prefixed with a term code."""
    return f"substring_index({column}, '_', 1)"


def _get_table_parts(journal: Journal, name: str) -> list:
    latest = journal.newest(name)
    return latest.notes[name] if latest else []


def _read(journal: Journal, schema: str, paths: Sequence[str]) -> DataFrame:
    df = journal.spark.read.schema(schema).parquet(
        *(f"{journal.folder}/{path}" for path in paths)
    )
    # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
    return df if paths else df.limit(0)


def _get_upserts_for_version(changes: DataFrame, number: int) -> DataFrame:
    return changes.where(f"_version = {number} AND NOT _removed").drop(
        *_METADATA_COLUMNS
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that records the min and max of its ``time`` column per part, for data skipping."""

    journal: Journal
    name: str
    schema: str
    time: str

    def append(self, version: Version, df: DataFrame) -> DataFrame:
        """Append rows and return a DataFrame that reads them back from storage."""
        written = write_table(df, version.add(self.name))
        parts = self._merged_parts(version)
        bounds = self._span(written)
        version.notes[self.name] = (
            [*parts, bounds | {"path": version.place(self.name), "merges": 0}]
            if bounds
            else parts
        )
        return written

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._rows_of(_get_table_parts(self.journal, self.name))

    def around(self, df: DataFrame, margin_micros: int = 0) -> DataFrame:
        """Read the stored rows in the time range of ``df``, extended by ``margin_micros`` on both sides."""
        parts = _get_table_parts(self.journal, self.name)
        bounds = self._span(df) if parts else None
        if not bounds:
            return self._rows_of([])
        start = bounds["first"] - margin_micros
        end = bounds["last"] + margin_micros
        candidates = self._rows_of(
            [part for part in parts if part["first"] <= end and part["last"] >= start]
        )
        return candidates.where(
            f"{self.time} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        )

    def _rows_of(self, parts: list[dict]) -> DataFrame:
        return _read(self.journal, self.schema, [part["path"] for part in parts])

    def _merged_parts(self, version: Version) -> list[dict]:
        """Run tiered compaction, merging every ``COMPACT_AFTER`` parts of the same level, and return the parts.

        Both the part count and the write amplification grow logarithmically with the number of appends.
        """
        parts = _get_table_parts(self.journal, self.name)
        while (
            len(tail := parts[-COMPACT_AFTER:]) == COMPACT_AFTER
            and tail[0]["merges"] == tail[-1]["merges"]
        ):
            level = tail[0]["merges"] + 1
            name = f"{self.name}_merged_{level}"
            self._rows_of(tail).orderBy(self.time).write.parquet(version.path(name))
            bounds = {
                "first": min(part["first"] for part in tail),
                "last": max(part["last"] for part in tail),
            }
            parts = [
                *parts[:-COMPACT_AFTER],
                bounds | {"path": version.place(name), "merges": level},
            ]
        return parts

    def _span(self, df: DataFrame) -> dict[str, int] | None:
        bounds = df.agg(
            *named_exprs(
                first=f"unix_micros(min({self.time}))",
                last=f"unix_micros(max({self.time}))",
            )
        ).first()
        return None if bounds["first"] is None else bounds.asDict()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key comparison.

    A version stores only changed rows and tombstones; reads take the latest record for each key.
    After ``COMPACT_AFTER`` versions the whole table is compacted, which bounds read amplification.

    ``zone`` is a SQL expression over the key that clusters keys which tend to change together, such as
    adjacent ids. Files are sorted by it, so Parquet can skip the zones a batch does not touch.
    """

    journal: Journal
    name: str
    schema: str
    key: list[str]
    zone: str | None = None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those that match ``keys`` on the key columns it contains."""
        paths = _get_table_parts(self.journal, self.name)
        changes = self._changes(paths)
        if paths and keys is not None:
            changes = self._in_zones_of(changes, keys)
            changes = lookup_join(
                changes, keys.distinct(), keys.columns, "left_semi", match_nulls=True
            )
        return (
            (self._newest(changes) if len(paths) > 1 else changes)
            .where("NOT _removed")
            .drop(*_METADATA_COLUMNS)
        )

    def last_written(self) -> DataFrame:
        """Return the rows upserted by the latest version."""
        latest = self.journal.newest(self.name)
        return _get_upserts_for_version(
            self._changes(_get_table_parts(self.journal, self.name)[-1:]),
            latest.number if latest else 0,
        )

    def upsert(
        self, version: Version, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows by key and return a DataFrame that reads them back from storage.

        Keys that are in ``replacing`` but not in ``df`` are deleted from the table.
        """
        changes = df.selectExpr("*", "false AS _removed")
        if replacing is not None:
            deletes = lookup_join(
                replacing.select(self.key),
                df.select(self.key),
                self.key,
                "left_anti",
                match_nulls=True,
            )
            changes = changes.unionByName(
                deletes.selectExpr("*", "true AS _removed"), allowMissingColumns=True
            )
        changes = changes.selectExpr(
            "*", f"{version.number} AS _version", self._zone_column()
        )
        paths = _get_table_parts(self.journal, self.name)
        should_compact = len(paths) >= COMPACT_AFTER
        if should_compact:
            snapshot = self._newest(self._changes(paths).unionByName(changes)).where(
                "NOT _removed"
            )
            changes = snapshot.repartitionByRange("_zone", *self.key)
        version.notes[self.name] = [
            *([] if should_compact else paths),
            version.place(self.name),
        ]
        written = write_table(
            changes.sortWithinPartitions("_zone"), version.add(self.name)
        )
        return _get_upserts_for_version(written, version.number)

    def merge(self, version: Version, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate ``df`` by key together with the matching stored rows, and upsert the result."""
        aggregated = df.groupBy(self.key).agg(*agg_exprs)
        if not self.journal.newest(self.name):
            return self.upsert(version, aggregated)
        with scratch_scope():
            aggregated = materialize(aggregated)
            combined = self.read(aggregated.select(self.key)).unionByName(aggregated)
            return self.upsert(version, combined.groupBy(self.key).agg(*agg_exprs))

    def _changes(self, paths: list[str]) -> DataFrame:
        return _read(
            self.journal,
            f"{self.schema}, _removed boolean, _version int, _zone string",
            paths,
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC) AS _age"
        return changes.selectExpr("*", row_number_expr).where("_age = 1").drop("_age")

    def _zone_column(self) -> str:
        return f"coalesce(string({self.zone or 'NULL'}), '') AS _zone"

    def _in_zones_of(self, changes: DataFrame, keys: DataFrame) -> DataFrame:
        """Prune the zones outside the ranges covered by ``keys``."""
        return (
            changes.where(
                build_range_predicate(keys.selectExpr(self._zone_column()))("_zone")
            )
            if self.zone
            else changes
        )


@dataclass(frozen=True)
class PeriodPartitionedTable:
    """A table partitioned by a ``period`` column, whose partitions can be overwritten individually."""

    journal: Journal
    name: str
    schema: str

    def replace(
        self, version: Version, df: DataFrame, periods: Sequence[str] | None = None
    ) -> None:
        """Overwrite the given periods (all by default) with their rows in ``df``. A period with no rows is emptied."""
        retained_parts = []
        if periods is not None:
            periods = list(periods)
            df = df.where(F.col("period").isin(periods))
            parts = _get_table_parts(self.journal, self.name)
            retained_parts = [
                part
                for part in parts
                if part["periods"] is None or set(part["periods"]) - set(periods)
            ]
        version.notes[self.name] = [
            *retained_parts,
            {"path": version.place(self.name), "periods": periods},
        ]
        df.hint("rebalance", "period").write.partitionBy("period").parquet(
            version.add(self.name)
        )

    def read(self) -> DataFrame:
        """Read each period from the latest version that overwrote it."""
        part_dfs = [_read(self.journal, self.schema, [])]
        seen_periods: list[str] = []
        for part in reversed(_get_table_parts(self.journal, self.name)):
            part_dfs.append(
                _read(self.journal, self.schema, [part["path"]]).where(
                    ~F.col("period").isin(seen_periods)
                )
            )
            seen_periods = seen_periods + (part["periods"] or [])
        return reduce(DataFrame.unionByName, part_dfs)
