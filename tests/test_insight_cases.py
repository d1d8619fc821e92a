"""Tests for rates, financial metrics and sampling against hand-computed expected rows."""

from datetime import date, timedelta
from hashlib import sha256

import pytest

from afterbill.plans.insights.cases import support_case_summary
from afterbill.plans.insights.money import (
    annual_cap_breaches,
    flag_amount_reconciliation,
    invoices_to_reopen,
    late_flag_exposure,
)
from afterbill.plans.insights.rates import (
    late_rate_rollup,
    lateness_aging,
    staff_late_ranking,
    weekly_late_spikes,
)
from afterbill.plans.models.forecast import late_volume_forecast
from afterbill.plans.sketches.samples import monetary_unit_sample, review_sample
from tests.cases import SECONDS_PER_DAY, MICROSECOND_IN_DAYS, rows


@pytest.fixture
def billed(case):
    """Return a test case with a line for student "a" committed on day 0."""
    case.legacy_line("a", 0)
    return case


def test_late_rate_excludes_unclassifiable_overrides(billed):
    billed.permit("T_b")
    for day, eligible in [(1, False), (1, True), (0, False), (-1, False), (None, True)]:
        billed.override("a", day, eligible)
    billed.override("b")
    billed.override("a", term_code=None, academic_partner_id=2)
    assert billed.run(late_rate_rollup) == rows(
        ("term", 1, "T", 6, 1, 1, 2, 0, 1, 1, 0.25),
        ("partner", 1, None, 6, 1, 1, 2, 0, 1, 1, 0.25),
        ("term", 2, None, 1, 0, 0, 0, 1, 0, 0, None),
        ("partner", 2, None, 1, 0, 0, 0, 1, 0, 0, None),
        ("total", None, None, 7, 1, 1, 2, 1, 1, 1, 0.25),
    )


def test_boundary_values_fall_in_next_aging_bucket(billed):
    for day in (1 - MICROSECOND_IN_DAYS, 1, 7, 30, 90, 91, 0):
        billed.override("a", day)
    billed.flag("a", 2, academic_partner_id=2)
    assert billed.run(lateness_aging) == rows(
        ("override", 1, 6, 1, 1, 1, 1, 2, 18.5 * SECONDS_PER_DAY, 91 * SECONDS_PER_DAY),
        ("flag", 2, 1, 0, 1, 0, 0, 0, 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY),
    )


def test_tied_staff_have_equal_rank_and_share_denominator_includes_all_staff(billed):
    actor_ids = [
        1,
        2,
        3,
        *(billed.add("staff_users", last_name="Roe") for _ in range(4)),
    ]
    for actor_id in actor_ids[:6] * 2 + actor_ids[6:] + [1] * 7:
        billed.override("a", 91 - MICROSECOND_IN_DAYS, actor_id=actor_id)
    billed.override("a", 0)
    billed.override("a", 91, actor_id=3)
    billed.override("a", 91, True)
    assert billed.run(
        staff_late_ranking, "quarter_start actor_id overrides late place late_share"
    ) == rows(
        (date(2024, 1, 1), 1, 10, 9, 1, 0.45),
        *[(date(2024, 1, 1), actor_id, 2, 2, 2, 0.1) for actor_id in range(2, 7)],
        (date(2024, 4, 1), 3, 1, 1, 1, 1),
    )


def test_spike_requires_full_window_and_count_above_three_times_baseline(billed):
    weekly_counts = {1: [8, 0, 0, 0, 0, 0, 0, 0, 3, 3], 2: [1, 0, 0, 0, 0, 0, 0, 0, 2]}
    for partner_id, counts in weekly_counts.items():
        for week in (week for week, count in enumerate(counts) for _ in range(count)):
            billed.override(
                "a", 7 * week + 7 - MICROSECOND_IN_DAYS, academic_partner_id=partner_id
            )
    spike_results = {(1, 8): (1, False), (1, 9): (0.375, True), (2, 8): (0.125, False)}
    expected = [
        (
            partner_id,
            date(2024, 1, 1) + timedelta(weeks=week),
            count,
            *spike_results.get((partner_id, week), (None, False)),
        )
        for partner_id, counts in weekly_counts.items()
        for week, count in enumerate(counts)
    ]
    assert billed.run(weekly_late_spikes) == rows(*expected)


def test_forecast_fills_missing_months_and_clamps_at_zero(billed):
    for partner_id, day in [(1, 1), (1, 1), (2, 31), (2, 60), (2, 60)]:
        billed.override("a", day, academic_partner_id=partner_id)
    assert billed.run(late_volume_forecast) == rows(
        *[(1, date(2024, month, 1), -1, 0) for month in (4, 5, 6)],
        *[(2, date(2024, month, 1), 1, month - 1) for month in (4, 5, 6)],
    )


def test_late_flag_exposure_accumulates_year_to_date(billed):
    for day, cents in [(0, 1), (1, 20), (60, -5), (60, None), (366, 7), (None, 100)]:
        billed.flag("a", day, cents)
    billed.flag("b", 1, 300)
    assert billed.run(late_flag_exposure) == rows(
        (1, date(2024, 1, 1), 3, 321, 1, 20, 300, 20),
        (1, date(2024, 3, 1), 2, -5, 2, -5, 0, 15),
        (1, date(2025, 1, 1), 1, 7, 1, 7, 0, 7),
    )


def test_charge_matching_multiple_late_entries_is_counted_once(case):
    invoice = case.invoice(10)
    for student, funded in [
        ("both", 1),
        ("flagged", None),
        ("punctual", 20),
        (None, 300),
    ]:
        case.charge(student, invoice, funded=funded)
    case.charge("both", case.invoice(2), funded=-4)
    case.charge("both", case.invoice(state="DRAFT"))
    case.charge("punctual", case.invoice(10))
    for student, day in [("both", 11), ("both", 12), ("punctual", 10), (None, 11)]:
        case.override(student, day)
    case.flag("both")
    case.flag("flagged")
    assert case.run(invoices_to_reopen) == rows((1, 4, 321, 2, 1), (2, 1, -4, 1, -4))


def test_annual_cap_check_aggregates_lines_with_same_timestamp(case):
    for day, funded in [(1, 525_000), (2, 10), (2, -10), (366, 525_000), (None, 9)]:
        case.legacy_line("a", day, funded=funded)
    case.charge("a", case.invoice(3), funded=1)
    case.legacy_line("refunded", 1, funded=600_000)
    case.legacy_line("refunded", 2, funded=-75_000)
    case.legacy_line(None, funded=600_000)
    assert case.run(annual_cap_breaches) == rows(("ma", 2024, 525_001, 1, 2, 3))


def test_approved_amounts_are_reconciled_with_funding_gap_of_priced_lines(case):
    for student, cents in [
        ("over", 61),
        ("equal", 60),
        ("under", 59),
        ("unpriced", 1),
        ("equal", None),
        (None, 1),
    ]:
        case.flag(student, cents=cents)
    case.flag("equal", deleted_at=12)
    for student in ("over", "equal", "under") * 2:
        case.legacy_line(student, funded=70)
    case.legacy_line("unpriced", cost=None)
    case.term_line("unpriced")
    assert case.run(flag_amount_reconciliation) == rows(
        ("T_mover", 1, 61, 2, 60, "over"),
        ("T_mequal", 2, 60, 2, 60, "equal"),
        ("T_munder", 1, 59, 2, 60, "under"),
        ("T_munpriced", 1, 1, 0, None, "unpriced"),
    )


def test_entry_is_counted_once_per_valid_support_case_id(billed):
    first_url = "/case/C0000000001/view"
    second_url = "/case/C0000000002/view"
    billed.override("a", 1, comment=f"{first_url}{first_url}\n{second_url}")
    billed.override("a", 3, comment=first_url, actor_id=99)
    billed.override(
        "a",
        1,
        comment="/case/c0000000003/view /case/C000000004/view /case/C00000000055/view",
    )
    billed.flag("a", 2, description=second_url)
    billed.flag("a", 5, description=second_url, deleted_at=6)
    assert billed.run(support_case_summary) == rows(
        ("C0000000001", 2, 0, 1, 0, 1, 3), ("C0000000002", 1, 2, 1, 1, 1, 5)
    )


def test_review_sample_selects_lowest_hashes_per_stratum(billed):
    late_ids = [billed.override("a") for _ in range(15)]
    on_time_id = billed.override("a", 0)
    other_partner_override_id = billed.override("a", academic_partner_id=2)
    sampled_ids = sorted(
        late_ids,
        key=lambda override_id: sha256(f"review:{override_id}".encode()).hexdigest(),
    )[:10]
    assert billed.run(review_sample) == rows(
        *[(override_id, 1, "late", 15, 1.5) for override_id in sampled_ids],
        (on_time_id, 1, "on_time", 1, 1),
        (other_partner_override_id, 2, "late", 1, 1),
    )


def test_monetary_unit_sample_includes_selection_point_at_upper_bound(case):
    case.flag("a", cents=999_999, deleted_at=12)
    for cents in (124_999, 1, None, -7, 499_999, 500_001, 1):
        case.flag("a", cents=cents)
    assert case.run(monetary_unit_sample) == rows(
        (3, 1, 125_000, 1), (7, 500_001, 1_125_000, 2)
    )
