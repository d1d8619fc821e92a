"""Tests for joining annotations to wide rows. All rows are synthetic."""

from collections import Counter

import pytest

from afterbill.llm.frames import MAX_BROADCAST_ROWS, join_annotations
from afterbill.operators import pruning
from tests.llm.corpus import to_multiset, collect_dicts, create_df


@pytest.mark.parametrize("count", [3, MAX_BROADCAST_ROWS + 1])
@pytest.mark.parametrize("bitmap_words", [1, pruning.SCREEN_WORDS])
def test_each_row_gets_matching_annotation_or_null(
    spark, monkeypatch, count, bitmap_words
):
    monkeypatch.setattr(pruning, "SCREEN_WORDS", bitmap_words)
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, "a"),
        *((doc_id, "a") for doc_id in range(300)),
    ]
    annotations = {(None, "a"): 1, (1, None): 2, (2, "a"): 3}
    annotations_df = create_df(
        spark,
        [(*key, value) for key, value in annotations.items()],
        "doc_id long, text string, note long",
    )
    result_rows = collect_dicts(
        join_annotations(
            create_df(spark, rows), annotations_df, ["doc_id", "text"], count
        )
    )
    assert to_multiset(result_rows, "doc_id", "text", "note") == Counter(
        (*row, annotations.get(row)) for row in rows
    )


def test_unmatched_rows_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_df = spark.range(1_000, numPartitions=4).selectExpr(
        "id", "id div 250 AS home"
    )
    annotations_df = spark.range(0, 1_000, 100).selectExpr("id", "true AS noted")
    annotated_df = join_annotations(
        input_df, annotations_df, ["id"], MAX_BROADCAST_ROWS + 1
    )
    result_rows = collect_dicts(
        annotated_df.selectExpr("*", "spark_partition_id() AS task")
    )
    partition_pairs = to_multiset(
        [row for row in result_rows if not row["noted"]], "home", "task"
    )
    assert (
        len(partition_pairs)
        == len({partition_id for _, partition_id in partition_pairs})
        == 4
    )
