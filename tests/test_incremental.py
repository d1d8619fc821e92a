"""Tests for incremental tables with replays, out-of-order batches and interrupted writes."""

from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from afterbill import Journal, Tables
from afterbill.definitions import load_sql_definitions
from afterbill.functions.text import term_key
from afterbill.plans.audit.lines import committed_lines, latest_line_by_student
from afterbill.plans.audit.overrides import override_verdicts
from afterbill.plans.incremental.flags import merge_flag_changes, read_active_flags
from afterbill.plans.incremental.latest_lines import (
    upsert_latest_lines,
    split_into_yearly_batches,
)
from afterbill.plans.incremental.ledger import QUARTERLY_RUNS, late_case_ledger
from afterbill.plans.incremental.verdicts import (
    store_verdicts,
    count_verdicts_by_period,
)
from afterbill.sources.schemas import get_schema_ddl
from tests.builders import at
from tests.compare import assert_same_rows, run_sql


def test_upsert_latest_lines_is_order_independent_resumable_and_idempotent(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    lines_df = committed_lines(spark, odd_dir)
    batches = split_into_yearly_batches(lines_df)
    assert [label for label, _ in batches] == [
        f"created-{year}" for year in (2022, 2023, 2024, 2025, "undated")
    ]
    stop_before_publishing(3)
    with pytest.raises(InterruptedError):
        upsert_latest_lines(spark, reversed(batches), tmp_path)
    stored_df = upsert_latest_lines(spark, batches * 2, tmp_path)
    assert Journal(spark, tmp_path).count == len(batches)
    assert_same_rows(
        stored_df.drop("line_count"), latest_line_by_student(spark, odd_dir)
    )
    counts_df = (
        lines_df.groupBy(term_key("student_id")).count().toDF("key", "line_count")
    )
    assert_same_rows(stored_df.select("key", "line_count"), counts_df)


def test_delete_takes_precedence_over_insert_in_any_order(
    spark, tmp_path, stop_before_publishing
):
    def make_insert(batch, flag_id, cents):
        return dict(
            batch=batch,
            operation="insert",
            id=flag_id,
            approved_amount=cents,
            description=f"flag {flag_id}",
            created_at=at(),
        )

    def make_delete(batch, flag_id):
        return dict(batch=batch, operation="delete", id=flag_id)

    changes = [
        *[
            make_insert(1, 1, 100),
            make_insert(1, 2, 20),
            make_insert(1, 3, None),
            make_delete(1, 4),
        ],
        *[
            make_delete(2, 2),
            make_insert(2, 4, 7),
            make_insert(2, 5, 7),
            make_delete(2, 5),
        ],
        *[
            make_insert(3, 1, 100),
            make_insert(3, 2, 20),
            make_insert(3, 6, -1),
            make_delete(3, 2),
        ],
    ]
    changes_df = spark.createDataFrame(
        changes, f"{get_schema_ddl('payor_control_flags')}, batch int, operation string"
    )
    stop_before_publishing(2)
    with pytest.raises(InterruptedError):
        merge_flag_changes(spark, changes_df, tmp_path)
    for _ in range(2):
        totals_df = merge_flag_changes(spark, changes_df, tmp_path)
        assert sorted(totals_df.collect()) == [
            (1, 3, 1, 3, 120),
            (2, 2, 2, 2, 100),
            (3, 3, 1, 3, 99),
        ]
    active_df = read_active_flags(spark, tmp_path).select("id", "description")
    assert sorted(active_df.collect()) == [(1, "flag 1"), (3, "flag 3"), (6, "flag 6")]


def test_ledger_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    first_run_df = late_case_ledger(spark, odd_dir, tmp_path, runs=QUARTERLY_RUNS[:1])
    assert {row.case_status for row in first_run_df.collect()} == {"new"}
    stop_before_publishing(2)
    with pytest.raises(InterruptedError):
        late_case_ledger(spark, odd_dir, tmp_path)
    expected = run_sql(odd_dir, load_sql_definitions()["late_case_ledger"])
    assert set(expected["case_status"].to_pylist()) == {"new", "open", "resolved"}
    for _ in range(2):
        assert_same_rows(late_case_ledger(spark, odd_dir, tmp_path), expected)
    with pytest.raises(ValueError, match="too late"):
        late_case_ledger(spark, odd_dir, tmp_path, runs=[date(2024, 2, 1)])


def test_backfill_replaces_only_requested_periods(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    def get_file_mtimes(df):
        paths = (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
        return {path: path.stat().st_mtime_ns for path in paths}

    tables = Tables(spark, odd_dir)
    before_df = store_verdicts(
        spark,
        tables.replacing(permitted_keys=tables["permitted_keys"].limit(0)),
        tmp_path,
    )
    initial_mtimes = get_file_mtimes(before_df)
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        store_verdicts(spark, tables, tmp_path, periods=["2024-01"])
    january_filter = (
        "updated_at >= '2024-01-01 00:00:00Z' AND updated_at < '2024-02-01 00:00:00Z'"
    )
    for _ in range(2):
        after_df = store_verdicts(spark, tables, tmp_path, periods=["2024-01"])
        assert_same_rows(
            after_df.where("period != '2024-01'"),
            before_df.where("period != '2024-01'"),
        )
        assert_same_rows(
            after_df.where("period = '2024-01'").drop("period"),
            override_verdicts(spark, tables).where(january_filter),
        )
    assert initial_mtimes.items() <= get_file_mtimes(after_df).items()
    assert [
        row.period
        for row in count_verdicts_by_period(after_df)
        .where("status = 'permitted'")
        .collect()
    ] == ["2024-01"]
