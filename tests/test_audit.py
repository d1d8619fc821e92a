"""Test the audit rules and published reports using hand-written cases."""

import csv
from pathlib import Path

import pytest

from afterbill import Journal, LatenessRule, SchemaError, Tables
from afterbill.plans.audit.coverage import audit_coverage
from afterbill.plans.audit.employers import employer_report_folders
from afterbill.plans.audit.flags import flag_verdicts, late_flag_withdrawals
from afterbill.plans.audit.lines import get_billed_lines
from afterbill.plans.audit.overrides import override_listing, override_verdicts
from afterbill.plans.audit.reports import audit_run, late_override_report
from afterbill.plans.loads.files import load_report_archive
from afterbill.plans.quality.rulings import rebilling_worklist
from afterbill.sources.schemas import get_schema_ddl
from tests.builders import at, payload, write_tables
from tests.compare import assert_same_rows

FULL_PAYMENT = "Full Payment Facilitated"

# Synthetic term lines keyed by student id: (payment reason, creation time, commit times).
LINES = {
    "paid": (FULL_PAYMENT, at(0), [at(5), at(10)]),
    "capped": ("Hit Annual TA Cap", at(0), [at(10)]),
    "derived": ("Hit funding cap", at(0), [at(10)]),
    "refused": ("Ineligible", at(0), [at(10)]),
    "undated": (FULL_PAYMENT, at(0), [at(10), None]),
    "uncreated": (FULL_PAYMENT, None, [at(10)]),
    "allowed": (FULL_PAYMENT, at(0), [at(10)]),
    None: (FULL_PAYMENT, at(0), [at(10)]),
}

# Override cases: (student id, updated_at, reason, tuition_eligible, expected status, expected late_seconds).
CASES = [
    ("paid", at(10), "other", False, "on_time", None),
    ("paid", at(7), "other", False, "on_time", None),
    ("paid", at(10, microseconds=1), "other", False, "late", 0),
    ("paid", at(11), None, None, "late", 86_400),
    ("paid", at(11), "other", True, "suppressed", None),
    ("paid", at(0), "mp3override", False, "on_time", None),
    ("paid", at(1), "mp3override", False, "late", 86_400),
    ("paid", at(11), "mp3override", False, "late", 11 * 86_400),
    ("paid", at(1), "MP3OVERRIDE", False, "on_time", None),
    ("paid", None, "other", False, "incomparable", None),
    ("capped", at(11), "other", True, "suppressed", None),
    ("derived", at(11), "other", True, "late", 86_400),
    ("refused", at(11), "other", False, "suppressed", None),
    ("refused", at(11), "other", True, "late", 86_400),
    ("undated", at(11), "other", False, "incomparable", None),
    ("undated", at(1), "mp3override", False, "late", 86_400),
    ("uncreated", at(11), "other", False, "incomparable", None),
    ("allowed", at(11), "other", False, "permitted", None),
    ("Paid", at(11), "other", False, "unmatched", None),
    (None, at(11), "other", False, "late", 86_400),
]
LATE_CASES = [
    override_id for override_id, case in enumerate(CASES) if case[4] == "late"
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    lines = list(enumerate(LINES.items()))
    commits = [
        (line_id, committed_at)
        for line_id, (_, line) in lines
        for committed_at in line[2]
    ]
    flags = [
        ("paid", at(10)),
        ("paid", at(11)),
        ("paid", None),
        ("undated", at(11)),
        ("PAID", at(11)),
        (None, at(11)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        partners=[
            dict(id=1, uuid="school", name="Example College"),
            dict(id=2, uuid="firm", name="Example, Inc."),
        ],
        staff_users=[dict(id=1, last_name="Doe")],
        student_term_line_items=[
            dict(
                id=line_id,
                term_code="T",
                partner_student_id=student_id,
                member_uuid=student_id,
                academic_partner_id=1,
                current_state_name="Committed",
                current_payment_decision_id=line_id,
                created_at=line[1],
            )
            for line_id, (student_id, line) in lines
        ],
        payment_decisions=[
            dict(
                id=line_id,
                payment_reason=line[0],
                supporting_information=payload("E1", "firm"),
            )
            for line_id, (_, line) in lines
        ],
        line_item_states=[
            dict(
                id=state_id,
                student_term_line_item_id=line_id,
                name="Committed",
                set_on=committed_at,
                synced_at=at(20),
            )
            for state_id, (line_id, committed_at) in enumerate(commits)
        ],
        tuition_eligibility_overrides=[
            dict(
                id=override_id,
                term_code="T",
                student_external_id=student_id,
                academic_partner_id=1,
                actor_id=1,
                reason=reason,
                tuition_eligible=eligible,
                comment=f'case {override_id}\n"quoted"',
                created_at=(
                    None if override_id == LATE_CASES[1] else at(-50 + override_id)
                ),
                updated_at=updated_at,
            )
            for override_id, (
                student_id,
                updated_at,
                reason,
                eligible,
                _,
                _,
            ) in enumerate(CASES)
        ],
        payor_control_flags=[
            dict(
                id=flag_id,
                term_code="T",
                member_uuid=member_uuid,
                academic_partner_id=1,
                approved_amount=1050,
                created_at=created_at,
            )
            for flag_id, (member_uuid, created_at) in enumerate(flags)
        ],
        permitted_keys=[dict(permitted_key="T_allowed"), dict(permitted_key=None)],
    )


def read_csv(report_dir: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read a report's CSV files and return their shared header and all records in order."""
    headers, records = set(), []
    for path in sorted(Path(report_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def test_each_override_gets_its_expected_verdict(spark, source):
    actual = {
        row.override_id: (row.status, row.late_seconds)
        for row in override_verdicts(spark, source).collect()
    }
    assert actual == {override_id: case[4:] for override_id, case in enumerate(CASES)}


def test_lateness_rule_is_configurable(spark, source):
    rule = LatenessRule(
        creation_reasons=(), granted_reasons=("Hit funding cap",), null_keys_match=False
    )
    actual = {
        row.override_id: row.status
        for row in override_verdicts(spark, source, rule=rule).collect()
    }
    changed = {
        override_id: status
        for override_id, status in actual.items()
        if status != CASES[override_id][4]
    }
    assert changed == {
        4: "late",
        6: "on_time",
        10: "late",
        11: "suppressed",
        15: "incomparable",
        19: "unmatched",
    }


def test_each_flag_gets_its_expected_verdict(spark, source):
    actual = [
        row.status for row in flag_verdicts(spark, source).orderBy("flag_id").collect()
    ]
    assert actual == [
        "on_time",
        "late",
        "incomparable",
        "incomparable",
        "unmatched",
        "late",
    ]
    assert (
        flag_verdicts(spark, source, null_keys_match=False)
        .where("key IS NULL")
        .first()
        .status
        == "unmatched"
    )


def test_student_id_shared_across_schools_duplicates_override_unless_joined_on_school(
    spark, tmp_path
):
    line = dict(partner_student_id="S", current_state_name="Committed")
    source = write_tables(
        tmp_path,
        partners=[dict(id=n, uuid=f"u{n}", name=f"Partner {n}") for n in (1, 2)],
        staff_users=[dict(id=1)],
        student_term_line_items=[
            dict(line, id=n, academic_partner_id=n, current_payment_decision_id=n)
            for n in (1, 2)
        ],
        payment_decisions=[
            dict(id=n, supporting_information=payload("E", f"u{n}")) for n in (1, 2)
        ],
        tuition_eligibility_overrides=[
            dict(id=1, student_external_id="S", academic_partner_id=2, actor_id=1)
        ],
    )
    assert [row.ep_name for row in override_listing(spark, source).collect()] == [
        "Partner 1",
        "Partner 2",
    ]
    assert [
        row.ep_name
        for row in override_listing(spark, source, same_school=True).collect()
    ] == ["Partner 2"]


def test_listing_is_sorted_by_created_at_desc_nulls_first(spark, odd_dir):
    timestamps = [row.created_at for row in override_listing(spark, odd_dir).collect()]
    assert timestamps == [None] * timestamps.count(None) + sorted(
        filter(None, timestamps), reverse=True
    )


def test_audit_run_publishes_expected_csv_reports(
    spark, source, tmp_path, capsys, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = dict(audit_run(spark, source, tmp_path).collect())
    assert counts == {
        "late_override_report": len(LATE_CASES),
        "late_flag_report": 2,
        "unmatched_flag_report": 1,
    }
    assert (
        capsys.readouterr().out == f"Late flags: 2\nLate overrides: {len(LATE_CASES)}\n"
    )

    journal = Journal(spark, tmp_path)
    header, records = read_csv(journal.current("late_override_report"))
    ids_newest_first = [LATE_CASES[1], *reversed(LATE_CASES[2:]), LATE_CASES[0]]
    assert [record[8] for record in records] == [
        f'case {override_id}\n"quoted"' for override_id in ids_newest_first
    ]
    assert list(zip(header, records[-1])) == [
        ("KEY", "T_paid"),
        ("UPDATED_AT", "2024-01-11 00:00:00.000001+00:00"),
        ("OVERRIDE_LOGGED_BY", "Doe"),
        ("AP_NAME", "Example College"),
        ("REASON", "other"),
        ("TUITION_ELIGIBLE", "False"),
        ("STUDENT_EXTERNAL_ID", "paid"),
        ("TERM_CODE", "T"),
        ("COMMENT", 'case 2\n"quoted"'),
        (
            "MP SEARCH URL",
            "https://admin.example.invalid/member-payments?searchTerm=paid&page=0&attribute=studentId",
        ),
        ("EP_NAME", "Example, Inc."),
    ]
    header, (record,) = read_csv(journal.current("unmatched_flag_report"))
    assert list(zip(header, record)) == [
        ("TERM-CODE_MEMBER-UUID", "T_PAID"),
        ("CREATED_AT", "2024-01-12 00:00:00.000000+00:00"),
        ("AP_NAME", "Example College"),
        ("APPROVED_AMOUNT", "10.50"),
        ("DESCRIPTION", ""),
        ("LINK", "https://admin.example.invalid/member-payments/PAID"),
    ]


def test_interrupted_run_preserves_previous_reports_until_rerun(
    spark, source, empty_dir, tmp_path, stop_before_publishing
):
    def get_published_counts():
        journal = Journal(spark, tmp_path)
        return {
            name: len(read_csv(journal.current(name))[1])
            for name in journal.last.outputs
        }

    previous_counts = dict(audit_run(spark, source, tmp_path).collect())
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        audit_run(spark, empty_dir, tmp_path)
    assert get_published_counts() == previous_counts
    assert (
        dict(audit_run(spark, empty_dir, tmp_path).collect())
        == get_published_counts()
        == dict.fromkeys(previous_counts, 0)
    )


def test_invalid_source_schema_writes_no_output(spark, source, tmp_path):
    tables = Tables(spark, source)
    with pytest.raises(SchemaError, match="payor_control_flags.deleted_at is missing"):
        audit_run(
            spark,
            tables.replacing(
                payor_control_flags=tables["payor_control_flags"].drop("deleted_at")
            ),
            tmp_path,
        )
    assert not list(tmp_path.iterdir())


def test_allow_list_file_replaces_permitted_keys_table(spark, source, tmp_path):
    (tmp_path / "keys.csv").write_text("\ufeffKEY\r\nT_paid\r\n\r\n", encoding="utf-8")
    keys = {
        row.key
        for row in late_override_report(
            spark, source, allow_list=tmp_path / "keys.csv"
        ).collect()
    }
    assert keys == {"T_derived", "T_refused", "T_undated", "T_allowed", None}


def test_published_report_round_trips(spark, source, tmp_path):
    report = late_override_report(spark, source, tmp_path)
    assert_same_rows(
        load_report_archive(
            spark, Journal(spark, tmp_path).current("late_override_report")
        ),
        report,
    )


def test_new_delivery_has_no_stale_recipient_partitions(
    spark, source, odd_dir, tmp_path
):
    employer_report_folders(spark, odd_dir, tmp_path)
    employer_report_folders(spark, source, tmp_path)
    journal = Journal(spark, tmp_path)
    partitions = {
        path.name: read_csv(path)
        for path in Path(journal.current("delivery")).glob("recipient=*")
    }
    assert {name: len(records) for name, (_, records) in partitions.items()} == {
        "recipient=firm": len(LATE_CASES) - 1,
        "recipient=unassigned": 1,
    }
    assert partitions["recipient=firm"][0] == [
        "override_id",
        "key",
        "updated_at",
        "reason",
        "tuition_eligible",
        "comment",
    ]
    manifest = sorted(record[:3] for record in read_csv(journal.current("manifest"))[1])
    assert manifest == [
        ["firm", "Example, Inc.", str(len(LATE_CASES) - 1)],
        ["unassigned", "", "1"],
    ]


def with_entries(spark, source: str, table: str, entries: list[dict]) -> Tables:
    """Return the test tables with `table` replaced by the given overrides or flags, with ids starting at 0."""
    rows = [
        dict(id=entry_id, term_code="T", academic_partner_id=1) | entry
        for entry_id, entry in enumerate(entries)
    ]
    return Tables(
        spark, source, **{table: spark.createDataFrame(rows, get_schema_ddl(table))}
    )


def test_coverage_reconciles_with_source_and_audit_row_counts(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    coverage = audit_coverage(spark, tables).collect()
    line_counts = dict(get_billed_lines(tables).groupBy("source").count().collect())
    audited_counts = {
        "student_term_line_items": line_counts["term"],
        "term_line_items": line_counts["invoice"],
        "legacy_line_items": line_counts["legacy"],
        "tuition_eligibility_overrides": override_verdicts(spark, tables).count(),
        "payor_control_flags": flag_verdicts(spark, tables).count(),
    }
    assert {
        row.table_name: row.row_count for row in coverage if row.outcome == "audited"
    } == audited_counts
    for table in audited_counts:
        assert (
            sum(row.row_count for row in coverage if row.table_name == table)
            == tables[table].count()
        )


def test_withdrawal_is_late_only_if_flag_was_active_at_commit(spark, source):
    periods = [
        ("paid", at(10), at(11)),
        ("paid", at(1), at(10)),
        ("paid", at(1), at(7)),
        ("paid", at(11), at(12)),
        ("paid", at(1), None),
        ("paid", None, at(11)),
        ("undated", at(1), at(11)),
        ("unknown", at(1), at(11)),
    ]
    flags = [
        dict(member_uuid=member_uuid, created_at=start, deleted_at=end)
        for member_uuid, start, end in periods
    ]
    withdrawals = late_flag_withdrawals(
        spark, with_entries(spark, source, "payor_control_flags", flags)
    )
    assert withdrawals.select("flag_id", "late_seconds").collect() == [(0, 86_400)]


def test_worklist_uses_latest_eligibility_decision_per_late_key(spark, source):
    eligibility_decisions = [
        ("paid", 11, False),
        ("capped", 11, False),
        ("capped", 12, True),
        ("refused", 11, True),
        ("refused", 12, None),
        ("derived", 11, None),
        ("allowed", 11, False),
    ]
    overrides = [
        dict(
            student_external_id=student_id,
            actor_id=1,
            updated_at=at(day),
            tuition_eligible=eligible,
        )
        for student_id, day, eligible in eligibility_decisions
    ]
    worklist = rebilling_worklist(
        spark, with_entries(spark, source, "tuition_eligibility_overrides", overrides)
    )
    assert {
        row.key: (row.late_overrides, row.action) for row in worklist.collect()
    } == {
        "T_paid": (1, "recover"),
        "T_capped": (1, "none"),
        "T_refused": (2, "pay"),
        "T_derived": (1, "review"),
    }
