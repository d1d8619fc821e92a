"""Test the audit's line item, people and unmatched-cause jobs against hand-computed expected rows."""

from decimal import Decimal

import pytest

from afterbill.plans.audit.employers import override_employer_by_partner
from afterbill.plans.audit.flags import active_control_flags
from afterbill.plans.audit.lines import (
    committed_lines,
    latest_line_by_member,
    latest_line_by_student,
    lines_by_payment_reason,
)
from afterbill.plans.audit.overrides import (
    suppressed_overrides,
    suppression_by_payment_reason,
)
from afterbill.plans.audit.people import committed_people
from afterbill.plans.audit.reports import late_flag_report, unmatched_flag_report
from afterbill.plans.audit.unmatched import unmatched_flag_causes, unmatched_overrides
from afterbill.plans.loads.payloads import decision_payload_extract
from afterbill.streaming.verdicts import stream_late_override_alerts
from tests.cases import (
    SECONDS_PER_DAY,
    PAID,
    PARTLY_PAID,
    REFUSED,
    MICROSECOND_IN_DAYS,
    UNPAID,
    rows,
)


def test_committed_lines_apply_rules_per_source_system(case):
    case.term_line("a", commits=[5, 5, None], reason=REFUSED)
    case.term_line("reopened", state="Reopened")
    case.term_line("undecided", current_payment_decision_id=99)
    case.state(case.term_line("misspelled", commits=[]), "committed", 5)
    invoice = case.invoice(7)
    case.charge("b", invoice, funded=40, created_at=1)
    case.charge("schoolless", invoice, academic_partner_id=99)
    case.charge("misspelled", case.invoice(state="Committed"))
    case.legacy_line("c", 3)
    case.legacy_line(None, None, cost=None, funded=None)
    assert case.run(committed_lines) == rows(
        *[
            ("term", "T", "a", "ma", day, 0, REFUSED, None, None)
            for day in (5, 5, None)
        ],
        ("invoice", "T", "b", "mb", 7, 1, PARTLY_PAID, 100, 40),
        ("legacy", "T", "c", "mc", 3, 3, PAID, 100, 100),
        ("legacy", "T", None, None, None, None, UNPAID, None, None),
    )
    assert case.run(lines_by_payment_reason) == rows(
        ("term", REFUSED, 3, 1, None, None),
        ("invoice", PARTLY_PAID, 1, 0, 100, 40),
        ("legacy", PAID, 1, 0, 100, 100),
        ("legacy", UNPAID, 1, 1, None, None),
    )


@pytest.mark.parametrize(
    ("job", "prefix"), [(latest_line_by_student, "T_"), (latest_line_by_member, "T_m")]
)
def test_latest_line_is_ranked_by_commit_time_then_creation_time_then_reason(
    case, job, prefix
):
    case.term_line("newest", [5], created_at=4)
    case.charge("newest", case.invoice(7), funded=0)
    case.legacy_line("newest", 6)
    case.term_line("undated", [5, None], REFUSED)
    case.legacy_line("undated", 9)
    case.term_line("created", reason="A", created_at=1)
    case.term_line("created", reason="B", created_at=2)
    case.term_line("uncreated", reason="A", created_at=1)
    case.term_line("uncreated", reason="B", created_at=None)
    for reason in (None, "a", "B"):
        case.term_line("tied", reason=reason)
    case.legacy_line("TIED", 1)
    case.legacy_line(None, 1)
    case.legacy_line("termless", 2, term_code=None)
    assert case.run(job) == rows(
        (f"{prefix}newest", 7, UNPAID, 0),
        (f"{prefix}undated", None, REFUSED, 0),
        (f"{prefix}created", 10, "B", 2),
        (f"{prefix}uncreated", 10, "B", None),
        (f"{prefix}tied", 10, "B", 0),
        (f"{prefix}TIED", 1, PAID, 1),
        (None, 2, PAID, 2),
    )


def test_committed_people_requires_committed_line_with_known_school_and_employer(case):
    case.decision(case.term_line("a"), employer="y")
    case.term_line("a", term_code="U")
    case.term_line("unlogged", commits=[], employer='"y"')
    case.term_line(None)
    case.term_line(None)
    case.term_line("open", state="committed")
    case.term_line("schoolless", academic_partner_id=99)
    case.term_line("undecided", current_payment_decision_id=None)
    case.term_line("unemployed", employer="X")
    case.legacy_line("legacy")
    assert case.run(committed_people) == rows(
        ("ma", "a", "S1", 1, "E", "x", "X"),
        ("munlogged", "unlogged", "S1", 1, "E", "y", "Y"),
        (None, None, "S1", 1, "E", "x", "X"),
    )


def test_payload_gets_first_matching_status(case):
    # The second payload deliberately violates the expected JSON schema.
    for raw_payload in (None, "[]"):
        case.decision(1, supporting_information=raw_payload)
    for employer in (None, "X", "x"):
        case.decision(1, employer=employer)
    assert case.run(decision_payload_extract) == rows(
        (1, None, None, "missing"),
        (2, None, None, "malformed"),
        (3, "E", None, "no_employer"),
        (4, "E", "X", "unknown_employer"),
        (5, "E", "x", "ok"),
    )


def test_employer_is_resolved_only_if_unique_within_override_school(case):
    case.term_line("a")
    case.term_line("a", employer="y", academic_partner_id=2)
    case.term_line("b")
    case.term_line("b", employer="y")
    case.term_line("b", academic_partner_id=2)
    case.term_line(None)
    for student_id in ("a", "b", None):
        case.override(student_id)
    case.override("a", actor_id=99)
    assert case.run(override_employer_by_partner) == rows(
        (1, 2, 1, "x", "X", 1), (2, 3, 2, None, None, 0), (3, 1, 0, None, None, 0)
    )


def test_unmatched_overrides_and_flags_get_first_applicable_cause(case):
    case.term_line("pending", state="Approved")
    case.legacy_line("pending", term_code="U")
    case.charge("drafted", case.invoice(state="DRAFT"))
    case.legacy_line("earlier", term_code="U")
    case.term_line("unbilled", state="Approved", term_code="U")
    case.legacy_line("billed")
    case.permit("T_allowed")
    for student_id in (
        None,
        "pending",
        "drafted",
        "earlier",
        "unbilled",
        "BILLED ",
        "billed",
        "allowed",
    ):
        case.override(student_id)
        case.flag(student_id)
    shared_causes = [
        (1, "no_key"),
        (2, "not_committed"),
        (3, "not_committed"),
        (4, "other_term"),
    ]
    assert case.run(unmatched_overrides, "override_id cause") == rows(
        *shared_causes, (5, "unknown_student"), (6, "unknown_student")
    )
    assert case.run(unmatched_flag_causes, "flag_id cause") == rows(
        *shared_causes, (5, "unknown_member"), (6, "misspelled"), (8, "unknown_member")
    )


def test_only_overdue_overrides_matching_line_eligibility_are_suppressed(case):
    case.term_line("paid")
    case.term_line("refused", reason=REFUSED)
    case.term_line("silent", reason=None)
    case.legacy_line("capped", funded=40)
    case.override("paid", 11, True)
    case.override("paid", 2, True, reason="mp3override")
    case.override("refused", 10 + MICROSECOND_IN_DAYS, False)
    case.override("paid", 10, True)
    case.override("paid", 11, None)
    case.override("paid", 2, False, reason="mp3override")
    case.override("silent", 11, False)
    case.override("capped", 11, True)
    assert case.run(suppressed_overrides, "override_id overdue_seconds") == rows(
        (1, SECONDS_PER_DAY), (2, 2 * SECONDS_PER_DAY), (3, 0)
    )
    assert case.run(suppression_by_payment_reason) == rows(
        (PAID, 2, 1, 1, 2, 2),
        (REFUSED, 0, 1, 0, 1, 0),
        (None, 0, 1, 0, 0, 1),
        (PARTLY_PAID, 1, 0, 0, 0, 1),
    )
    assert case.run(
        stream_late_override_alerts, "override_id late_seconds late_rule"
    ) == rows(
        (5, SECONDS_PER_DAY, "after_commit"),
        (6, 2 * SECONDS_PER_DAY, "after_creation"),
        (7, SECONDS_PER_DAY, "after_commit"),
        (8, SECONDS_PER_DAY, "after_commit"),
    )


def test_reports_exclude_withdrawn_flags_and_unknown_schools(case):
    case.legacy_line("a")
    case.flag("a", 11, -5)
    case.flag("a", 10, 0)
    case.flag(None, 11, None)
    case.flag("a", deleted_at=12)
    case.flag("b", academic_partner_id=99)
    late_row = ("T_ma", Decimal("-0.05"), "/ma")
    on_time_row = ("T_ma", 0, "/ma")
    null_key_row = (None, None, None)
    columns = "key approved_amount link"
    assert case.run(active_control_flags, columns, link_prefix="/") == rows(
        late_row, on_time_row, null_key_row
    )
    assert case.run(late_flag_report, columns, link_prefix="/") == rows(late_row)
    assert case.run(unmatched_flag_report, columns) == rows(null_key_row)
