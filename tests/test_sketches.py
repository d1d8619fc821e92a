"""Tests comparing estimates with exact results on the largest sample tables and edge-case data."""

from pathlib import Path

import pytest

from afterbill import Journal, Tables
from afterbill.definitions import load_sql_definitions
from afterbill.plans.sketches.estimates import (
    approx_distinct_members,
    approx_hot_lines,
    approx_key_screen,
    approx_system_overlap,
    estimate_members_by_period,
    screen_overrides,
)
from afterbill.plans.sketches.samples import monetary_unit_sample
from tests.compare import assert_same_rows, run_sql

COMMITTED_LINES_SQL = f"({load_sql_definitions()['committed_lines']})"
VERDICTS_SQL = f"({load_sql_definitions()['judged_overrides']})"


@pytest.fixture(params=["large", "odd", "empty"])
def source(request, data_root, odd_dir, empty_dir):
    return {"large": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def query_exact_rows(source, sql):
    return [tuple(row.values()) for row in run_sql(source, sql).to_pylist()]


def test_distinct_member_estimates_are_within_five_percent(spark, source, tmp_path):
    periods_sql = "unnest([strftime(commit_date, '%Y-%m'), strftime(commit_date, '%Y'), 'all']) AS period"
    exact_rows = query_exact_rows(
        source,
        f"""SELECT source, period, count(*), count(DISTINCT member_uuid)
            FROM (SELECT *, {periods_sql} FROM {COMMITTED_LINES_SQL} WHERE member_uuid IS NOT NULL AND commit_date IS NOT NULL)
            GROUP BY ALL ORDER BY ALL""",
    )
    estimates_df = approx_distinct_members(spark, source, tmp_path)
    for estimate, exact in zip(sorted(estimates_df.collect()), exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.members == pytest.approx(exact[3], rel=0.05, abs=2)
    sketches_df = spark.read.parquet(
        Journal(spark, tmp_path).current("monthly_sketches")
    )
    assert_same_rows(estimate_members_by_period(sketches_df), estimates_df)


def test_system_overlap_is_within_four_percent(spark, source):
    members_by_system = dict(
        query_exact_rows(
            source,
            f"SELECT source, list(member_uuid) FROM {COMMITTED_LINES_SQL} WHERE member_uuid IS NOT NULL GROUP BY ALL",
        )
    )
    estimates = sorted(approx_system_overlap(spark, source).collect())
    assert [row[:2] for row in estimates] == [
        ("invoice", "legacy"),
        ("invoice", "term"),
        ("legacy", "term"),
    ]
    for row in estimates:
        members_a, members_b = (
            set(members_by_system.get(system, [])) for system in row[:2]
        )
        tolerance = max(0.04 * len(members_a | members_b), 2)
        assert row.in_either == pytest.approx(len(members_a | members_b), abs=tolerance)
        assert row.in_both == pytest.approx(len(members_a & members_b), abs=tolerance)


def assert_heavy_hitters(estimates, exact_counts):
    estimates_by_key = {row[:2]: row for row in estimates}
    assert len(estimates_by_key) == len(estimates)
    for month, line_id, line_rows, month_rows in exact_counts:
        row = estimates_by_key.pop((month, line_id), None)
        if row is None:
            assert line_rows < 0.01 * month_rows
        else:
            assert line_rows >= 0.005 * month_rows and row.month_rows == month_rows
            assert abs(row.line_rows - line_rows) <= 0.005 * month_rows
    assert not estimates_by_key


LINE_COUNTS_SQL = """
    SELECT date_trunc('month', synced_at)::DATE AS month, student_term_line_item_id, count(*),
           (sum(count(*)) OVER (PARTITION BY month))::BIGINT
    FROM line_item_states WHERE student_term_line_item_id IS NOT NULL GROUP BY 1, 2"""


def test_hot_lines_include_heavy_hitters_and_exclude_infrequent_lines(spark, source):
    assert_heavy_hitters(
        approx_hot_lines(spark, source).collect(),
        query_exact_rows(source, LINE_COUNTS_SQL),
    )


def test_hot_lines_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    line_id_sql = "CASE WHEN id % 100 < 20 THEN -(id % 100) WHEN id % 1000 IN (20, 21, 22, 23) THEN -99 ELSE id END"
    other_columns = [
        "'Created' AS name",
        "timestamp_seconds(0) AS set_on",
        "timestamp_seconds(0) AS synced_at",
    ]
    states_df = spark.range(300_000).selectExpr(
        "id", f"{line_id_sql} AS student_term_line_item_id", *other_columns
    )
    states_df.write.parquet(str(tmp_path / "line_item_states.parquet"))
    estimates = approx_hot_lines(spark, tmp_path).collect()
    assert len(estimates) == 20
    assert_heavy_hitters(estimates, query_exact_rows(tmp_path, LINE_COUNTS_SQL))


def test_key_filter_is_compact_and_has_no_false_negatives(spark, source, tmp_path):
    committed_keys = {
        key
        for (key,) in query_exact_rows(
            source, f"SELECT term_code || '_' || student_id FROM {COMMITTED_LINES_SQL}"
        )
    }
    override_keys_sql = """SELECT id, term_code || '_' || student_external_id AS key
               FROM tuition_eligibility_overrides WHERE key IS NOT NULL"""
    screened_df = approx_key_screen(spark, source, tmp_path)
    rows = screened_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        query_exact_rows(source, override_keys_sql)
    )
    assert all(row.maybe_committed for row in rows if row.key in committed_keys)
    false_positive_by_key = {
        row.key: row.maybe_committed for row in rows if row.key not in committed_keys
    }
    assert sum(false_positive_by_key.values()) <= 0.02 * len(false_positive_by_key) + 3

    filter_path = Journal(spark, tmp_path).current("key_filter")
    assert (
        sum(file.stat().st_size for file in Path(filter_path).iterdir())
        <= 4 * len(committed_keys) + 65_536
    )
    overrides_df = Tables(spark, source)["tuition_eligibility_overrides"]
    assert_same_rows(
        screen_overrides(overrides_df, spark.read.parquet(filter_path)), screened_df
    )


def test_monetary_unit_sample_includes_all_flags_at_or_above_interval(spark, odd_dir):
    sample = monetary_unit_sample(
        spark, odd_dir, start_cents=1, interval_cents=300_000
    ).collect()
    large_flags = query_exact_rows(
        odd_dir,
        "SELECT id FROM payor_control_flags WHERE deleted_at IS NULL AND approved_amount >= 300000",
    )
    assert {flag_id for (flag_id,) in large_flags} <= {row.flag_id for row in sample}
