"""Tests for physical plan properties that determine how the audit scales."""

import re

import pytest
from pyspark.sql import functions as F

from afterbill import Tables
from afterbill.jobs import JOBS
from afterbill.operators.edits import join_within_one_edit
from afterbill.operators.runs import collapse_value_runs
from afterbill.plans.history.states import build_state_sequences
from afterbill.plans.quality.sources import FOREIGN_KEYS
from afterbill.sources.schemas import SCHEMAS
from afterbill.storage import scratch


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and lower the skew thresholds so test data exceeds them."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_override_verdicts_push_down_commit_filter_and_prune_text_columns(
    spark, odd_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(JOBS["override_verdicts"](spark, odd_dir))
    (state_scan,) = re.findall(r"FileScan.*line_item_states.*", plan)
    assert "EqualTo(name,Committed)" in state_scan
    assert (
        "ReadSchema: struct<student_term_line_item_id:bigint,name:string,set_on:timestamp>"
        in state_scan
    )
    assert not re.search("comment|supporting_information|Python|Window", plan)


def test_flag_verdicts_avoid_sorting_lines_and_prune_unused_columns(spark, odd_dir):
    plan = get_physical_plan(JOBS["flag_verdicts"](spark, odd_dir))
    assert not re.search("SortAggregate|Window|payment_reason|_cents|description", plan)


def test_jobs_on_shared_tables_reuse_materialized_verdicts(spark, odd_dir):
    tables = Tables(spark, odd_dir, shared=True)
    files = JOBS["override_verdicts"](spark, tables).inputFiles()
    assert files == JOBS["late_rate_rollup"](spark, tables).inputFiles()
    assert not any(odd_dir in file for file in files)


def test_review_sample_applies_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(JOBS["review_sample"](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name", ["monetary_unit_sample", "overlapping_flags", "near_miss_student_ids"]
)
def test_avoids_nested_loop_and_cartesian_joins(spark, odd_dir, as_if_huge, name):
    assert not re.search(
        "NestedLoop|Cartesian", get_physical_plan(JOBS[name](spark, odd_dir))
    )


def test_override_verdicts_split_skewed_key_across_partitions(
    spark, sample_dir, like_a_cluster
):
    tables = Tables(spark, sample_dir)
    late_verdict = (
        JOBS["override_verdicts"](spark, tables)
        .where("status = 'late' AND key IS NOT NULL")
        .first()
    )
    template = (
        tables["tuition_eligibility_overrides"]
        .where(f"id = {late_verdict.override_id}")
        .first()
        .asDict()
    )
    column_types = SCHEMAS["tuition_eligibility_overrides"]
    columns = {
        name: F.lit(value).cast(column_types[name]) for name, value in template.items()
    } | {
        "id": F.xxhash64("id"),
        "student_external_id": F.when(
            F.expr("id % 3 = 0"), template["student_external_id"]
        ).otherwise(F.hex("id")),
    }
    overrides_df = spark.range(240_000, numPartitions=24).withColumns(columns)
    verdicts_df = JOBS["override_verdicts"](
        spark, tables.replacing(tuition_eligibility_overrides=overrides_df)
    )
    partition_counts_df = verdicts_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(status = 'late' AND override_id != 0) AS hot")
    )
    total, largest = partition_counts_df.selectExpr("sum(hot)", "max(hot)").first()
    assert total == 80_000
    assert largest <= total / 8


def test_employer_lookup_splits_skewed_student_id_across_partitions(
    spark, sample_dir, like_a_cluster
):
    tables = Tables(spark, sample_dir)
    person = JOBS["committed_people"](spark, tables).dropna().first()
    template = tables["tuition_eligibility_overrides"].dropna().first().asDict()
    template |= {
        "academic_partner_id": person.academic_partner_id,
        "actor_id": tables["staff_users"].first().id,
    }
    column_types = SCHEMAS["tuition_eligibility_overrides"]
    columns = {
        name: F.lit(value).cast(column_types[name]) for name, value in template.items()
    } | {
        "id": F.xxhash64("id"),
        "student_external_id": F.when(
            F.expr("id % 3 = 0"), person.student_id
        ).otherwise(F.expr("'none' || id")),
    }
    overrides_df = spark.range(240_000, numPartitions=24).withColumns(columns)
    df = JOBS["override_employer_by_partner"](
        spark, tables.replacing(tuition_eligibility_overrides=overrides_df)
    )
    hot_count = F.expr(
        "count_if(employers > 0 AND listing_rows > 0 AND override_id != 0) AS hot"
    )
    total, largest = (
        df.groupBy(F.spark_partition_id())
        .agg(hot_count)
        .selectExpr("sum(hot)", "max(hot)")
        .first()
    )
    assert total == 80_000
    assert largest <= total / 8


def get_exchange_columns(node) -> set[str]:
    """Return the names of all columns that a physical plan shuffles or broadcasts."""
    children, output = node.children(), node.output()
    columns = (
        {output.apply(i).name() for i in range(output.size())}
        if "Exchange" in node.nodeName()
        else set()
    )
    return columns.union(
        *(get_exchange_columns(children.apply(i)) for i in range(children.size()))
    )


@pytest.mark.parametrize("name", ["committed_people", "override_listing"])
def test_exchanges_exclude_payload_column(
    spark, odd_dir, like_a_cluster, settings, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    exchange_columns = get_exchange_columns(
        JOBS[name](spark, odd_dir)._jdf.queryExecution().executedPlan()
    )
    assert (
        "employer_uuid" in exchange_columns
        and "supporting_information" not in exchange_columns
    )


def test_sliced_intervals_scan_log_once_after_materializing_skewed_rows(
    spark, odd_dir, as_if_huge, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        collapse_value_runs(
            build_state_sequences(Tables(spark, odd_dir)), "state", "set_on"
        )
    )
    assert "_slice" in plan
    assert len(re.findall("FileScan.*line_item_states", plan)) == 1


def test_null_foreign_keys_are_filtered_before_join(spark, odd_dir, like_a_cluster):
    plan = get_physical_plan(JOBS["orphan_references"](spark, odd_dir))
    pushed_filters = re.findall(
        r"LeftAnti.*?FileScan[^\n]*PushedFilters: \[(\w*)", plan, re.DOTALL
    )
    assert pushed_filters == ["IsNotNull"] * len(FOREIGN_KEYS)


def rows_sent(node) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    children = node.children()
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        rows_sent(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def shuffled_rows(monkeypatch, like_a_cluster, settings):
    """Return a function that counts rows shuffled for a DataFrame and everything the test has materialized."""
    settings({"spark.sql.adaptive.enabled": "false"})
    materialized_dfs = []
    original_write_table = scratch.write_table

    def write_table_spy(df, *args):
        materialized_dfs.append(df)
        return original_write_table(df, *args)

    def count_shuffled_rows(result_df) -> int:
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (*materialized_dfs, result_df)
        ]
        for plan in plans:
            plan.execute().count()
        return sum(map(rows_sent, plans))

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    return count_shuffled_rows


def test_one_edit_join_shuffles_one_row_per_segment_and_rejoins_only_matches(
    spark, shuffled_rows
):
    reference_df = spark.range(5_000).selectExpr(
        "'T' AS term", "string(100000000 + id * 7919) AS stored"
    )
    typos_df = spark.range(10).selectExpr(
        "'T' AS term", "(100000000 + id * 7919) || 'x' AS typed"
    )
    matches_df = join_within_one_edit(typos_df, reference_df, "term", "typed", "stored")
    assert matches_df.count() == 10
    assert 0 < shuffled_rows(matches_df) < 3.2 * 5_000


def test_key_collisions_shuffle_each_line_at_most_twice_without_collecting_members(
    spark, empty_dir, shuffled_rows
):
    columns = {
        name: F.col("id").cast(data_type)
        for name, data_type in SCHEMAS["legacy_line_items"].items()
    }
    tables = Tables(
        spark, empty_dir, legacy_line_items=spark.range(1_000).withColumns(columns)
    )
    collisions_df = JOBS["student_key_collisions"](spark, tables)
    assert 0 < shuffled_rows(collisions_df) <= 2 * 1_000
    assert not re.search(
        r"Expand|collect_\w+\(member", get_physical_plan(collisions_df)
    )


def test_daily_counts_shuffle_regular_changes_once_and_preaggregate_hot_key(
    spark, shuffled_rows
):
    states_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id",
        "least(id div 4, 2500) AS student_term_line_item_id",
        "string(id % 4) AS name",
        "timestamp_seconds(id) AS set_on",
        "timestamp_seconds(id) AS synced_at",
    )
    counts_df = JOBS["daily_lines_by_state"](
        spark, Tables(spark, line_item_states=states_df)
    )
    assert dict(counts_df.select("state", "line_count").collect()) == {
        "0": 0,
        "1": 0,
        "2": 0,
        "3": 2_501,
    }
    assert 0 < shuffled_rows(counts_df) < 1.1 * 10_000
