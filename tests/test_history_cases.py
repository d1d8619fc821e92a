"""Tests for line and decision histories against hand-computed expected rows."""

from datetime import date

import pytest

from afterbill.plans.history import states
from afterbill.plans.history.decisions import (
    decision_changes_after_commit,
    member_employer_history,
)
from afterbill.plans.history.overrides import (
    late_key_timelines,
    line_state_at_override,
    recommits_after_override,
)
from afterbill.plans.history.states import (
    daily_lines_by_state,
    line_state_intervals,
    state_transition_stats,
    sync_delay_profile,
)
from afterbill.plans.history.survival import time_to_commit_curve
from afterbill.streaming.line_states import stream_current_line_state
from afterbill.streaming.races import stream_overrides_near_commit
from tests.cases import SECONDS_PER_DAY, PAID, REFUSED, MICROSECOND_IN_DAYS, rows


@pytest.fixture
def log(case):
    """Add out-of-order state changes for two lines, with a duplicate, a timestamp tie and three invalid rows."""
    changes = [
        (4, 1, "Committed", 3),
        (1, 1, "Created", 0),
        (2, 1, "Created", 1),
        (3, 1, "On Hold", 3),
    ]
    changes += [(2, 1, "Created", 1), (5, 2, "Created", 1), (6, 2, "Created", 1.5)]
    changes += [(7, None, "Created", 9), (8, 1, None, 9), (9, 1, "Cancelled", None)]
    for change_id, *change in changes:
        case.state(*change, id=change_id)
    return case


def test_intervals_merge_consecutive_equal_states_and_keep_zero_length_intervals(log):
    assert log.run(line_state_intervals) == rows(
        (1, 1, "Created", 2, 0, 3),
        (1, 2, "On Hold", 1, 3, 3),
        (1, 3, "Committed", 1, 3, None),
        (2, 1, "Created", 2, 1, None),
    )


def test_transition_stats_include_self_transitions(log):
    assert log.run(state_transition_stats) == rows(
        (
            "Created",
            "Created",
            2,
            2,
            0.75 * SECONDS_PER_DAY,
            0.75 * SECONDS_PER_DAY,
            SECONDS_PER_DAY,
        ),
        (
            "Created",
            "On Hold",
            1,
            1,
            2 * SECONDS_PER_DAY,
            2 * SECONDS_PER_DAY,
            2 * SECONDS_PER_DAY,
        ),
        ("On Hold", "Committed", 1, 1, 0, 0, 0),
    )


def test_daily_counts_cover_every_date_and_state(log):
    counts = {
        "Created": [1, 2, 2, 1],
        "On Hold": [0, 0, 0, 0],
        "Committed": [0, 0, 0, 1],
    }
    expected = [
        (date(2024, 1, day), state, n)
        for state, daily_counts in counts.items()
        for day, n in enumerate(daily_counts, 1)
    ]
    assert log.run(daily_lines_by_state) == rows(*expected)


@pytest.mark.parametrize("hot", [[], [1], [1, 2]])
def test_daily_counts_are_independent_of_hot_key_detection(log, monkeypatch, hot):
    monkeypatch.setattr(states, "_hot_lines", lambda _: hot)
    log.state(2, "", 1.25)
    counts = {
        "Created": [1, 2, 2, 1],
        "On Hold": [0, 0, 0, 0],
        "": [0, 0, 0, 0],
        "Committed": [0, 0, 0, 1],
    }
    expected = [
        (date(2024, 1, day), state, n)
        for state, daily_counts in counts.items()
        for day, n in enumerate(daily_counts, 1)
    ]
    assert log.run(daily_lines_by_state) == rows(*expected)


def test_current_state_is_latest_by_timestamp_and_id(log):
    assert log.run(stream_current_line_state) == rows(
        (1, "Committed", 3, 4, 1, 3, 3), (2, "Created", 1.5, 2, 0, None, None)
    )


def test_sync_delay_and_out_of_order_checks_use_strict_comparisons(case):
    changes = [
        (1, 1, 4, 5),
        (1, 1, 4, 5),
        (2, 1, 4 - MICROSECOND_IN_DAYS, 5),
        (3, 1, 3, 6),
        (4, 1, 4, 6),
        (5, 1, None, 7),
    ]
    for change_id, line_id, day, sync_day in [
        *changes,
        (6, None, 5, 5),
        (7, None, 4, 6),
    ]:
        case.state(line_id, "Created", day, id=change_id, synced_at=sync_day)
    assert case.run(sync_delay_profile) == rows(
        (date(2024, 1, 6), 4, 3, 0, 1, 0, SECONDS_PER_DAY),
        (date(2024, 1, 7), 3, 3, 0, 3, 1, 3 * SECONDS_PER_DAY),
        (date(2024, 1, 8), 1, 1, 1, 0, 0, None),
    )


def test_state_as_of_override_includes_changes_at_same_timestamp(case):
    line_id = case.term_line("a", [10], state="Cancelled")
    case.state(line_id, "Reopened", 10)
    case.state(line_id, None, 11)
    case.decision(line_id, None, 11)
    case.term_line(None)
    for day in (-1, 10, 11, None):
        case.override("a", day)
    case.override(None)
    assert case.run(line_state_at_override) == rows(
        (1, 1, None, None, None),
        (2, 1, "Reopened", 10, PAID),
        (3, 1, "Reopened", 10, None),
    )


def test_recommit_interval_excludes_start_and_includes_end(case):
    case.term_line("a", [2, 2, 4, None])
    case.legacy_line("a", 8)
    case.term_line(None, [2, 8])
    for day in (2, 4, 5, 9, None):
        case.override("a", day)
    case.override(None, 5)
    assert case.run(recommits_after_override) == rows(
        (2, "T_a", 2, 4, 1, 0), (3, "T_a", 4, 8, 2, 3 * SECONDS_PER_DAY)
    )


def test_race_window_is_inclusive_and_prefers_earlier_commit(case):
    case.term_line(
        "a",
        [9 - MICROSECOND_IN_DAYS, 9, 11, 11 + MICROSECOND_IN_DAYS, 20],
        state="Reopened",
    )
    case.state(1, "Committed", 9, id=2)
    case.term_line(None)
    for day in (10, 20, 15, None):
        case.override("a", day)
    case.override(None, 10)
    assert case.run(stream_overrides_near_commit) == rows(
        (1, "T_a", 1, 1, 9), (2, "T_a", 0, 1, 20)
    )


def test_timeline_breaks_timestamp_ties_and_aggregates_duplicates(case):
    case.term_line("a", [10, 10])
    case.legacy_line("a", 10)
    for day in (10, 11, 11, None):
        case.override("a", day)
    case.legacy_line("punctual")
    case.override("punctual", 9)
    case.legacy_line(None)
    case.override(None)
    assert case.run(late_key_timelines) == rows(
        ("T_a", 1, 0, "line_created", "term", 2),
        ("T_a", 2, 10, "line_created", "legacy", 1),
        ("T_a", 3, 10, "line_committed", "legacy", 1),
        ("T_a", 4, 10, "line_committed", "term", 2),
        ("T_a", 5, 10, "override", "on_time", 1),
        ("T_a", 6, 11, "override", "late", 2),
    )


def test_decision_change_requires_different_reason_after_first_commit(case):
    for line_id, (reason, day) in enumerate(
        [(REFUSED, 11), (None, 11), (PAID, 11), (REFUSED, 10), (REFUSED, None)], 1
    ):
        case.term_line(
            "a",
            [10, 12],
            current_payment_decision_id=case.decision(line_id, reason, day),
        )
    case.term_line("a", [-1], current_payment_decision_id=case.decision(6, REFUSED, 11))
    assert case.run(decision_changes_after_commit) == rows(
        (1, 10, PAID, REFUSED, 11), (2, 10, PAID, None, 11)
    )


def test_returning_to_an_employer_starts_a_new_period(case):
    first_id = case.term_line("a")
    second_id = case.term_line("a")
    for line_id, day, employer in [
        (second_id, 2, "y"),
        (first_id, 3, "unknown"),
        (first_id, None, "y"),
        (first_id, 4, "x"),
    ]:
        case.decision(line_id, day=day, employer=employer)
    case.term_line(None)
    assert case.run(member_employer_history) == rows(
        ("ma", 1, "x", 2, 0, 2), ("ma", 2, "y", 1, 2, 4), ("ma", 3, "x", 1, 4, None)
    )


def test_uncommitted_lines_are_censored_at_cutoff(case):
    case.term_line("same_day", [-1, 1 - MICROSECOND_IN_DAYS, 7])
    case.term_line("fifth_day", [5])
    case.term_line("at_cutoff", [366])
    case.term_line("young", [], created_at=364)
    case.term_line("too_young", [367], created_at=366)
    case.term_line("schoolless", academic_partner_id=None)
    assert case.run(time_to_commit_curve) == rows(
        (1, 0, 4, 1, 0.75), (1, 5, 2, 1, 0.375)
    )
