"""Tests for data quality checks and identity resolution against hand-computed results."""

from afterbill.plans.identity.persons import (
    member_identity_clusters,
    overrides_matched_by_identity,
)
from afterbill.plans.identity.typos import near_miss_student_ids
from afterbill.plans.quality.entries import (
    duplicate_entries,
    overlapping_flag_periods,
    overlapping_flags,
)
from afterbill.plans.quality.lines import (
    ambiguous_latest_lines,
    cross_system_double_billing,
    line_state_mismatches,
    student_key_collisions,
)
from afterbill.plans.quality.rules import (
    allow_list_corrections,
    permitted_key_usage,
    rule_variant_impact,
)
from afterbill.plans.quality.rulings import (
    conflicting_overrides,
    ignored_rulings,
    lines_to_fix_before_commit,
)
from afterbill.plans.quality.sources import orphan_references, source_validation
from tests.cases import PAID, REFUSED, MICROSECOND_IN_DAYS, rows


def test_ignored_rulings_include_only_on_time_overrides(case):
    for student in (
        "exact",
        "late",
        "after_creation",
        "at_creation",
        "reversed",
        "allowed",
        "authorless",
        None,
    ):
        case.term_line(student)
    case.term_line("refused", reason=REFUSED)
    case.term_line("undated", commits=[None])
    case.permit("T_allowed")
    case.override("exact", 10)
    case.override("at_creation", 0, reason="mp3override")
    case.override("refused", 5, True)
    case.override("refused", 6, None)
    case.override("late", 10 + MICROSECOND_IN_DAYS)
    case.override("after_creation", 5, reason="mp3override")
    case.override("reversed", 6, True)
    case.override("authorless", 5, actor_id=99)
    for student in ("late", "reversed", "allowed", "undated", None):
        case.override(student, 5)
    assert case.run(ignored_rulings, "key override_id finding") == rows(
        ("T_exact", 1, "paid_though_ineligible"),
        ("T_at_creation", 2, "paid_though_ineligible"),
        ("T_refused", 3, "refused_though_eligible"),
    )


def test_lines_to_fix_include_only_never_committed_lines(case):
    case.term_line("a", [], state="Approved")
    case.term_line("a", [], state=None)
    case.term_line("a", [], REFUSED, state="Approved")
    case.term_line("a", [10], state="Reopened")
    case.term_line("a", [None], state="Approved")
    case.state(case.term_line("a", [], state="Approved"), " committed", 10)
    for state in ("Committed", "COMMITTED", "Committed ", "cancelled"):
        case.term_line("a", [], state=state)
    case.term_line(None, [], state="Approved")
    case.override("a", 1, True)
    case.override("a", 2, False)
    case.override(None)
    assert case.run(lines_to_fix_before_commit, "line_id override_id finding") == rows(
        (1, 2, "paid_though_ineligible"), (2, 2, "paid_though_ineligible")
    )


def test_reversals_are_counted_in_timestamp_and_id_order(case):
    for day, eligible, actor_id in [
        (3, True, 1),
        (1, True, 2),
        (2, None, 3),
        (None, False, 3),
        (3, False, None),
    ]:
        case.override("a", day, eligible, actor_id=actor_id)
    for student, eligible in [("b", True), ("b", True), (None, True), (None, False)]:
        case.override(student, eligible=eligible)
    assert case.run(conflicting_overrides) == rows(("T_a", 3, 1, 2, 5, False))


def test_orphan_references_report_null_and_dangling_keys_without_duplicates(case):
    case.term_line("sound")
    case.state(99, "Created", 0, id=7)
    case.state(99, "Created", 0, id=7)
    case.override("a", actor_id=None, academic_partner_id=98)
    case.flag("a", academic_partner_id=None, deleted_at=1)
    case.charge("a", invoice=97)
    assert case.run(orphan_references) == rows(
        ("line_item_states", "student_term_line_item_id", 7, 99, "dangling"),
        ("tuition_eligibility_overrides", "actor_id", 1, None, "unset"),
        ("tuition_eligibility_overrides", "academic_partner_id", 1, 98, "dangling"),
        ("payor_control_flags", "academic_partner_id", 1, None, "unset"),
        ("student_line_items", "invoice_id", 1, 97, "dangling"),
    )


def test_profile_distinguishes_null_blank_and_padded_values(case):
    case.permit("a", "a", "A", " a", "a\t", "", "  ", None, None)
    assert ("permitted_keys", "permitted_key", 9, 2, 2, 6, 2, 1) in case.run(
        source_validation
    )


def test_latest_line_is_ambiguous_on_conflicting_ties_or_when_null_date_masks_others(
    case,
):
    case.term_line("tied", [10, 10], PAID)
    case.term_line("tied", [10], None)
    case.term_line("hidden", [None, 4, 6])
    case.term_line("repeated", [10, 10])
    case.term_line("undated", [None, None])
    case.term_line("settled", [5, 10], PAID)
    case.term_line("settled", [5], REFUSED)
    assert case.run(ambiguous_latest_lines) == rows(
        ("T_tied", 10, 3, 2, None), ("T_hidden", None, 1, 1, 6)
    )


def test_key_collisions_detect_multiple_members_and_ambiguous_delimiters(case):
    case.term_line("shared", [1, 2])
    case.legacy_line("shared", member_uuid="other")
    for member in ("mx", "MX", None):
        case.legacy_line("cased", member_uuid=member)
    case.legacy_line("b_c")
    case.override("c", term_code="T_b")
    case.legacy_line(None, member_uuid="one")
    case.legacy_line(None, member_uuid="two")
    assert case.run(student_key_collisions) == rows(
        ("T_shared", 1, 2, 3, 0), ("T_b_c", 2, 1, 1, 1)
    )


def test_key_collisions_count_distinct_members_and_term_student_pairs(case):
    for member in ("one", "ONE", "two", "two", "", None):
        case.legacy_line("a_b_c", member_uuid=member)
    case.legacy_line("b_c", term_code="T_a", member_uuid="one")
    for _ in range(2):
        case.override("c", term_code="T_a_b")
        case.override("_", term_code="")
        case.override("", term_code="_")
        case.override("c", term_code=None)
    assert case.run(student_key_collisions) == rows(
        ("T_a_b_c", 3, 3, 7, 2), ("__", 2, 0, 0, 4)
    )


def test_stored_state_is_compared_with_latest_valid_log_entry(case):
    case.state(case.term_line("claimed"), "Reopened", 10)
    case.term_line("missed", state="Approved")
    case.term_line("unlogged", [], state="Created")
    case.term_line("blank", [], state=None)
    consistent_line_id = case.term_line("sound")
    case.state(consistent_line_id, None, 11)
    case.state(consistent_line_id, "Reopened", None)
    assert case.run(line_state_mismatches) == rows(
        (1, "Committed", "Reopened", 10, "claimed_commit"),
        (2, "Approved", "Committed", 10, "missed_commit"),
        (3, "Created", None, None, "none"),
    )


def test_double_billing_requires_payments_in_two_systems(case):
    case.term_line("twice", [None, 9])
    case.charge("twice", case.invoice(4), funded=30)
    case.legacy_line("twice", 1, funded=0)
    case.legacy_line("same_system")
    case.legacy_line("same_system")
    case.term_line("refused", reason=REFUSED)
    case.legacy_line("refused")
    case.term_line(None)
    case.legacy_line(None)
    assert case.run(cross_system_double_billing) == rows(
        ("T", "mtwice", 2, 1, 0, 30, 4, 9)
    )


def test_duplicates_match_on_all_columns_except_id(case):
    for comment in (None, "", None, None):
        case.override("a", comment=comment)
    for cents in (5, 6, 5):
        case.flag(None, cents=cents)
    assert case.run(duplicate_entries) == rows(
        ("override", 3, 1, 3), ("override", 4, 1, 3), ("flag", 3, 1, 2)
    )


def test_flags_overlap_only_if_intervals_intersect(case):
    for start, end, cents in [
        (3, None, 10),
        (1, 5, 10),
        (5, None, None),
        (4, 4, 10),
        (None, None, 10),
    ]:
        case.flag("a", start, cents, deleted_at=end)
    case.flag(None, 1)
    case.flag(None, 1)
    assert case.run(overlapping_flags) == rows(
        (1, 2, 3, 5, True), (1, 3, 5, None, False)
    )
    periods = case.run(
        overlapping_flag_periods, "member_uuid valid_from valid_to flags approved_cents"
    )
    assert periods == rows(("ma", 3, 5, 2, 20), ("ma", 5, None, 2, 10))


def test_each_rule_variant_reclassifies_only_affected_overrides(case):
    case.legacy_line("capped", funded=40)
    case.override("capped", 11, True)
    case.legacy_line("edited")
    case.override("edited", 11, created_at=9)
    case.legacy_line(None)
    case.override(None)
    case.term_line("undated", [None, 12])
    case.override("undated")
    case.term_line("recommitted", [10, 12])
    case.override("recommitted")
    actual = case.run(rule_variant_impact)
    assert sum(row[3] for row in actual) == 5 * 5
    assert {row for row in actual if row[1] != row[2]} == {
        ("derived_cap_agrees", "late", "suppressed", 1),
        ("use_created_at", "late", "on_time", 1),
        ("null_keys_unmatched", "late", "unmatched", 1),
        ("null_dates_last", "incomparable", "on_time", 1),
        ("first_commit", "incomparable", "on_time", 1),
        ("first_commit", "on_time", "late", 1),
    }


def test_allow_list_checks_classify_usage_and_suggest_corrections(case):
    case.permit("T_a", "T_a", "T_b", "t c, approved", "", None)
    for student in "abc":
        case.legacy_line(student)
    for student, day in [("a", 11), ("a", 9), ("c", 11), ("c", 9)]:
        case.override(student, day)
    case.override("b", 12, True)
    assert case.run(permitted_key_usage) == rows(
        ("T_a", 2, 1, 11, "hiding"),
        ("T_b", 1, 0, 12, "idle"),
        ("t c, approved", 0, 0, None, "unused"),
        ("", 0, 0, None, "unused"),
    )
    assert case.run(allow_list_corrections) == rows(("t c, approved", "T_c", 2, 1))


def test_identity_resolution_links_accounts_by_student_id_within_partner(case):
    case.term_line("old", [4, None], member_uuid="b")
    case.term_line("new", [], state="Created", member_uuid="b", term_code="U")
    case.charge("new", case.invoice(6), member_uuid="Z", term_code="U")
    case.charge("third", case.invoice(8), member_uuid="Z")
    case.term_line("old", [], member_uuid="elsewhere", academic_partner_id=2)
    case.term_line(None, [], member_uuid="alone")
    assert case.run(member_identity_clusters) == rows(
        ("b", "Z", 2, 3),
        ("Z", "Z", 2, 3),
        ("elsewhere", "elsewhere", 1, 1),
        ("alone", "alone", 1, 0),
    )
    for day in (8, 8 + MICROSECOND_IN_DAYS, None):
        case.override("new", day)
    case.override("new", academic_partner_id=2)
    case.override("new", term_code="V")
    case.override("old")
    assert case.run(overrides_matched_by_identity) == rows(
        (1, "Z", 2, 8, False), (2, "Z", 2, 8, True), (3, "Z", 2, 8, None)
    )


def test_near_misses_are_within_one_edit_in_same_term(case):
    for student in ("AB1", "AB", "AB12", "AÉ1", "BA1", "A"):
        case.legacy_line(student)
    case.legacy_line("AB1")
    case.legacy_line("AB1", term_code="U")
    case.override(" ab1", term_code="t ")
    case.override("AB")
    assert case.run(near_miss_student_ids) == rows(
        (1, "T", "AB1", 0), (1, "T", "AB", 1), (1, "T", "AB12", 1), (1, "T", "AÉ1", 1)
    )


def test_near_misses_cover_only_unmatched_overrides_and_preserve_duplicates(case):
    case.legacy_line("A0")
    case.legacy_line(None)
    case.term_line("A1", commits=[None], reason=None, created_at=None)
    case.permit("T_A2", None)
    for student in ("A1", "A2", None):
        case.override(student)
    for _ in range(2):
        case.override("A3", None, id=4)
    assert case.run(near_miss_student_ids) == rows(
        *[(4, "T", "A0", 1), (4, "T", "A1", 1)] * 2
    )
