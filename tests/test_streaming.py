"""Tests that streaming matches batch results regardless of batch boundaries, duplicates, late data or restarts."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from afterbill import Journal, SchemaError, Tables
from afterbill.definitions import load_sql_definitions
from afterbill.jobs import JOBS
from afterbill.sources.schemas import get_schema_ddl
from afterbill.streaming.commit_windows import (
    stream_commit_windows,
    get_late_states_table,
)
from afterbill.streaming.ingest import get_quarantine_table, stream_state_ingest
from afterbill.streaming.line_states import stream_stalled_lines
from afterbill.streaming.sessions import stream_staff_sessions
from afterbill.streaming.verdicts import stream_flag_verdicts
from tests.builders import at, append_file, write_tables
from tests.compare import assert_same_rows, run_sql

STATES = "line_item_states"
OVERRIDES = "tuition_eligibility_overrides"
FLAGS = "payor_control_flags"
STREAMED_TABLES_BY_JOB = {
    "stream_state_ingest": [STATES],
    "stream_current_line_state": [STATES],
    "stream_stalled_lines": [STATES],
    "stream_commit_windows": [STATES],
    "stream_late_override_alerts": [OVERRIDES],
    "stream_staff_sessions": [OVERRIDES],
    "stream_flag_verdicts": [FLAGS, STATES],
    "stream_overrides_near_commit": [OVERRIDES, STATES],
}


def make_state_change(state_id, name, day, line=1, delay_hours=0):
    return dict(
        id=state_id,
        student_term_line_item_id=line,
        name=name,
        set_on=at(day),
        synced_at=at(day, hours=delay_hours),
    )


def test_replaying_published_batch_without_checkpoint_commit_is_idempotent(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in", **{OVERRIDES: [dict(id=1, actor_id=1, updated_at=at())]}
    )
    stream_staff_sessions(spark, source, tmp_path / "out")
    for commit_file in (tmp_path / "out" / "progress" / "commits").iterdir():
        commit_file.unlink()
    assert [
        row.overrides
        for row in stream_staff_sessions(spark, source, tmp_path / "out").collect()
    ] == [1]


def test_restart_with_different_settings_raises(spark, odd_dir, tmp_path):
    stream_staff_sessions(spark, odd_dir, tmp_path)
    with pytest.raises(ValueError, match="gap_minutes=30"):
        stream_staff_sessions(spark, odd_dir, tmp_path, gap_minutes=5)


def test_restart_without_checkpoint_raises(spark, odd_dir, tmp_path):
    with Journal(spark, tmp_path).new_version("batch-0") as version:
        version.notes["job"] = "stream_state_ingest"
    with pytest.raises(FileNotFoundError, match="progress"):
        stream_state_ingest(spark, odd_dir, tmp_path)


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    append_file(tmp_path, OVERRIDES, [dict(id=1, actor_id=1, updated_at=at())])
    stream_staff_sessions(spark, tmp_path, tmp_path / "out")
    backdated_file = append_file(
        tmp_path, OVERRIDES, [dict(id=2, actor_id=2, updated_at=at())]
    )
    os.utime(backdated_file, (at().timestamp(), at().timestamp()))
    assert stream_staff_sessions(spark, tmp_path, tmp_path / "out").count() == 2


def test_reads_partitioned_source_table(spark, odd_dir, tmp_path):
    states_df = Tables(spark, odd_dir)[STATES].selectExpr(
        "*", "monotonically_increasing_id() % 2 AS load"
    )
    states_df.write.partitionBy("load", "name").parquet(
        str(tmp_path / f"{STATES}.parquet")
    )
    for name in ("stream_state_ingest", "sync_delay_profile"):
        assert_same_rows(
            JOBS[name](spark, tmp_path), run_sql(odd_dir, load_sql_definitions()[name])
        )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(SchemaError, match="PATH_NOT_FOUND"):
        stream_state_ingest(spark, tmp_path)


def test_accepts_streaming_dataframe_as_source(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.json").write_text(
        '{"id": 1, "actor_id": 7, "updated_at": "2024-01-01T00:00:00Z"}'
    )
    df = spark.readStream.schema(get_schema_ddl(OVERRIDES)).json(str(tmp_path / "feed"))
    assert [
        row.actor_id
        for row in stream_staff_sessions(
            spark, Tables(spark, **{OVERRIDES: df})
        ).collect()
    ] == [7]


def test_ingest_deduplicates_by_id_and_quarantines_invalid_rows(spark, tmp_path):
    invalid_rows = [
        make_state_change(2, None, 0),
        dict(id=3, name="Created", synced_at=at()),
    ]
    source = write_tables(
        tmp_path / "in",
        **{STATES: [make_state_change(1, "Created", 0), *invalid_rows, *invalid_rows]},
    )
    append_file(
        source,
        STATES,
        [
            make_state_change(1, "Created", 0),
            make_state_change(4, "Created", 0),
            *invalid_rows,
        ],
    )
    valid_df = stream_state_ingest(spark, source, tmp_path / "out", files_per_batch=1)
    assert sorted(row.id for row in valid_df.collect()) == [1, 4]
    quarantine_df = (
        get_quarantine_table(Journal(spark, tmp_path / "out"))
        .read()
        .select("id", "missing")
    )
    assert sorted(quarantine_df.collect()) == [
        (2, ["name"]),
        (3, ["student_term_line_item_id", "set_on"]),
    ]


def test_changes_beyond_allowed_lateness_go_to_late_states_table(spark, tmp_path):
    changes = [
        make_state_change(1, "Committed", 0, delay_hours=72),
        make_state_change(2, "Reopened", 0, delay_hours=72.001),
    ]
    windows_df = stream_commit_windows(
        spark, write_tables(tmp_path / "in", **{STATES: changes * 2}), tmp_path / "out"
    )
    assert Counter(row[1:] for row in windows_df.collect()) == {(None, 1, 0): 7}
    assert [
        row.id
        for row in get_late_states_table(Journal(spark, tmp_path / "out"))
        .read()
        .collect()
    ] == [2]


def test_stall_is_emitted_as_time_advances_and_retracted_by_late_row(spark, tmp_path):
    steps = [
        (
            [
                make_state_change(1, "On Hold", 0),
                make_state_change(2, "Committed", 30, line=2),
            ],
            [],
        ),
        ([make_state_change(3, "Committed", 31, line=2)], [1]),
        ([make_state_change(4, "Cancelled", 20)], []),
    ]
    for changes, expected_state_ids in steps:
        append_file(tmp_path / "in", STATES, changes)
        assert [
            row.state_id
            for row in stream_stalled_lines(
                spark, tmp_path / "in", tmp_path / "out"
            ).collect()
        ] == expected_state_ids


def test_late_arriving_override_merges_two_sessions(spark, tmp_path):
    for minutes, expected_sizes in [
        ([0, 60, 91], [1, 1, 1]),
        ([30], [3, 1]),
        ([-30], [4, 1]),
    ]:
        append_file(
            tmp_path / "in",
            OVERRIDES,
            [dict(id=m, actor_id=1, updated_at=at(minutes=m)) for m in minutes],
        )
        sessions_df = stream_staff_sessions(
            spark, tmp_path / "in", tmp_path / "out"
        ).orderBy("first_at")
        assert [row.overrides for row in sessions_df.collect()] == expected_sizes


def test_flag_verdict_is_updated_by_each_newer_commit(spark, tmp_path):
    line = dict(
        id=1,
        term_code="T",
        member_uuid="m",
        current_state_name="Committed",
        current_payment_decision_id=1,
    )
    source = write_tables(
        tmp_path / "in",
        partners=[dict(id=1)],
        payment_decisions=[dict(id=1)],
        student_term_line_items=[line],
        payor_control_flags=[
            dict(
                id=1,
                term_code="T",
                member_uuid="m",
                academic_partner_id=1,
                created_at=at(5),
            )
        ],
    )
    steps = [
        (make_state_change(1, "Approved", 0), "unmatched"),
        (make_state_change(2, "Committed", 1), "late"),
        (make_state_change(3, "Committed", 9), "on_time"),
        (make_state_change(4, "Committed", 2), "on_time"),
        (make_state_change(5, "Committed", 2) | {"set_on": None}, "incomparable"),
    ]
    for change, expected in steps:
        append_file(source, STATES, [change])
        assert [
            row.status
            for row in stream_flag_verdicts(spark, source, tmp_path / "out").collect()
        ] == [expected]


def make_billing_rows(row_id: int) -> dict[str, list[dict]]:
    """Build one student's line items in all three systems, plus a commit followed shortly by an override and a flag."""
    base_row = dict(
        term_code="T",
        member_uuid=f"m{row_id}",
        academic_partner_id=1,
        id=row_id,
        created_at=at(),
    )
    base_row |= dict.fromkeys(
        ["partner_student_id", "student_external_id"], f"s{row_id}"
    )
    return {
        "student_term_line_items": [
            dict(
                base_row,
                current_state_name="Committed",
                current_payment_decision_id=row_id,
            )
        ],
        "payment_decisions": [dict(id=row_id)],
        "student_line_items": [dict(base_row, invoice_id=1)],
        "term_line_items": [dict(base_row, student_line_item_id=row_id)],
        "legacy_line_items": [dict(base_row, benefit_locked_on=at())],
        STATES: [make_state_change(row_id, "Committed", 1, line=row_id)],
        OVERRIDES: [dict(base_row, actor_id=1, updated_at=at(1.5))],
        FLAGS: [dict(base_row, created_at=at(1.5))],
    }


def corrupt_parquet_pages(file: Path) -> None:
    """Overwrite a Parquet file's pages but not its footer, so that reading any of its rows fails."""
    data = file.read_bytes()
    footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
    file.write_bytes(data[:4] + b"\xff" * (footer_offset - 4) + data[footer_offset:])


def test_alert_matches_line_when_join_key_has_ambiguous_delimiter(spark, tmp_path):
    override = dict(
        id=1,
        term_code="a",
        student_external_id="b_c",
        academic_partner_id=1,
        actor_id=1,
        updated_at=at(1),
    )
    source = write_tables(
        tmp_path,
        partners=[dict(id=1)],
        staff_users=[dict(id=1)],
        legacy_line_items=[
            dict(term_code="a_b", partner_student_id="c", benefit_locked_on=at())
        ],
        tuition_eligibility_overrides=[override],
    )
    assert [
        row.key for row in JOBS["stream_late_override_alerts"](spark, source).collect()
    ] == ["a_b_c"]
