"""Detect duplicate and overlapping manual entries."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.operators.intervals import find_overlapping_pairs
from afterbill.operators.joins import lookup_join
from afterbill.operators.sequences import Sequences, following, running_sum
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def _find_duplicates(entries: DataFrame, kind: str) -> DataFrame:
    content = "struct(* EXCEPT (id))"
    entries = entries.select(
        "id", *named_exprs(content=content, digest=f"xxhash64({content})")
    )
    # Prefilter by hash so that long text is shuffled and compared only for the few candidate duplicates.
    duplicate_hashes = (
        entries.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = materialize(
        lookup_join(entries, duplicate_hashes, ["digest"], "left_semi")
    )
    groups = candidates.groupBy("content").agg(
        *named_exprs(original_id="min(id)", copies="count(1)")
    )
    duplicates = lookup_join(candidates, groups, ["content"], "inner").where(
        "id != original_id"
    )
    return duplicates.selectExpr(
        f"'{kind}' AS kind", "id AS entry_id", "original_id", "copies"
    )


def duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate overrides and flags (identical in every column except ``id``), which inflate the reports.

    The entry with the lowest ID is treated as the original; ``copies`` is the group size, including the original.
    """
    tables = open_tables(spark, source)
    duplicate_overrides = _find_duplicates(
        tables["tuition_eligibility_overrides"], "override"
    )
    return duplicate_overrides.union(
        _find_duplicates(tables["payor_control_flags"], "flag")
    )


def overlapping_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of control flags active at the same time for a member and term, which may approve funds twice.

    A flag is active over the half-open interval ``[created_at, deleted_at)``, so adjacent intervals do not overlap.
    """
    flags = open_tables(spark, source)["payor_control_flags"].drop(
        "description", "academic_partner_id"
    )
    return find_overlapping_pairs(
        flags, ["term_code", "member_uuid"], "id", "created_at", "deleted_at"
    ).select(
        *named_exprs(
            flag_id="least(earlier.id, later.id)",
            other_flag_id="greatest(earlier.id, later.id)",
            overlap_from="later.created_at",
            overlap_to="least(earlier.deleted_at, later.deleted_at)",
            same_amount="(earlier.approved_amount = later.approved_amount) IS TRUE",
        )
    )


def overlapping_flag_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return periods with multiple active control flags per member and term, with the flag count and approved cents.

    A period ends whenever a flag is created or deleted. There are at most two periods per flag, whereas the
    number of pairs from ``overlapping_flags`` grows quadratically with the number of active flags.
    """
    key_cols = ["term_code", "member_uuid"]
    deltas = materialize(
        open_tables(spark, source)["payor_control_flags"]
        .dropna(subset=[*key_cols, "created_at"])
        .where("deleted_at IS NULL OR deleted_at > created_at")
        .selectExpr(
            *key_cols,
            "approved_amount",
            "stack(2, created_at, 1, deleted_at, -1) AS (valid_from, step)",
        )
        .where("valid_from IS NOT NULL")
        .groupBy(*key_cols, "valid_from")
        .agg(
            *named_exprs(
                more_flags="sum(step)",
                more_cents="sum(step * zeroifnull(approved_amount))",
            )
        )
    )
    periods = Sequences.of(deltas, key_cols, ["valid_from"]).scan(
        valid_to=following("valid_from"),
        flags=running_sum("more_flags"),
        approved_cents=running_sum("more_cents"),
    )
    return periods.rows().where("flags > 1").drop("more_flags", "more_cents")
