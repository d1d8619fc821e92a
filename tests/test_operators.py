"""Tests for operators against brute-force references on skewed data."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from afterbill.operators import sequences
from afterbill.operators.bloom import build_bloom_filter, probe_bloom_filter
from afterbill.operators.components import connected_components
from afterbill.operators.edits import join_within_one_edit
from afterbill.operators.intervals import find_overlapping_pairs
from afterbill.operators.joins import lookup_join, mark_matches, repeat_rows
from afterbill.operators.medians import exact_median
from afterbill.operators.pruning import filter_by_bitmap, build_range_predicate
from afterbill.operators.runs import collapse_value_runs
from afterbill.operators.sequences import (
    Sequences,
    following,
    key_total,
    position,
    preceding,
    running_max,
    running_sum,
)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="module")
def events():
    """Return sorted (key, time, id, value) rows grouped by key. There are two hot keys, one of which is null."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(150)}"]),
            rng.choice([5, 5, rng.randrange(40)]),
            event_id,
            None if 300 < event_id < 900 else rng.choice([None, 1, 1, 2, -7, 30]),
        )
        for event_id in range(1500)
    ]
    return {
        key: sorted(row for row in rows if row[0] == key)
        for key in {row[0] for row in rows}
    }


def create_events_df(spark, events):
    rows = sorted(itertools.chain(*events.values()), key=lambda row: row[2])
    return spark.createDataFrame(rows, "key string, time int, id int, value int")


def test_scans_match_sequential_reference_per_key(spark, events, either_way):
    scanned = Sequences.of(
        create_events_df(spark, events), ["key"], ["time", "id"]
    ).scan(
        before=preceding("value"),
        after=following("value"),
        place=position(),
        added=running_sum("coalesce(value, 0)"),
        peak=running_max("value"),
        total=key_total("value"),
    )
    expected = {}
    for rows in events.values():
        values = [row[3] for row in rows]
        for index, row in enumerate(rows):
            preceding_values, running_values, following_values, non_null_values = (
                [value for value in frame if value is not None]
                for frame in (
                    values[:index],
                    values[: index + 1],
                    values[index + 1 :],
                    values,
                )
            )
            expected[row[2]] = (
                *row,
                preceding_values[-1] if preceding_values else None,
                following_values[0] if following_values else None,
                index + 1,
                sum(running_values),
                max(running_values, default=None),
                sum(non_null_values) if non_null_values else None,
            )
    assert {row.id: tuple(row) for row in scanned.rows().collect()} == expected


def test_hot_key_is_split_across_partitions_despite_equal_timestamps(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(1_000_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "0 AS time", "id"
    )
    numbered_df = (
        Sequences.of(df, ["key"], ["time", "id"]).scan(place=position()).rows()
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count(1) AS size"),
        F.expr("count_if(place != if(key < 0, id div 2 + 1, 1)) AS wrong"),
    )
    max_partition_size, mismatch_count = partition_stats_df.selectExpr(
        "max(size)", "sum(wrong)"
    ).first()
    assert mismatch_count == 0
    assert max_partition_size < 150_000


def test_running_sum_is_correct_across_thousands_of_slices(
    spark, settings, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sequences, "_SLICES_PER_PARTITION", 2000)
    totals_df = (
        Sequences.of(spark.range(50_000), [], ["id"])
        .scan(total=running_sum("id"))
        .rows()
    )
    assert (
        totals_df.selectExpr("count_if(total = id * (id + 1) div 2)").first()[0]
        == 50_000
    )


def test_value_runs_merge_across_slice_boundaries(spark, events, either_way):
    runs_df = collapse_value_runs(
        Sequences.of(
            create_events_df(spark, events).fillna(0), ["key"], ["time", "id"]
        ),
        "value",
        "time",
    )
    runs_df = runs_df.select(
        "key", "seq", "value", "run_rows", "valid_from", "valid_to"
    )
    expected = set()
    for key, rows in events.items():
        groups = [
            (value, list(run))
            for value, run in itertools.groupby(rows, lambda row: row[3] or 0)
        ]
        starts = [run[0][1] for _, run in groups] + [None]
        expected |= {
            (key, n + 1, value, len(run), starts[n], starts[n + 1])
            for n, (value, run) in enumerate(groups)
        }
    assert set(map(tuple, runs_df.collect())) == expected


def test_medians_are_exact(spark, events, either_way):
    df = create_events_df(spark, events).selectExpr("key", "value * (id % 97) AS value")
    values = {
        key: [row[3] * (row[2] % 97) for row in group if row[3] is not None]
        for key, group in events.items()
    }
    expected = {key: statistics.median(group) for key, group in values.items() if group}
    assert dict(exact_median(df, ["key"], "value").collect()) == expected


def test_overlapping_pairs_match_brute_force(spark, either_way):
    rng = random.Random(2)
    rows = []
    for interval_id in range(700):
        start = rng.randrange(300)
        end = rng.choice(
            [None, start, start - 1, start + 200] + [start + rng.randrange(1, 9)] * 12
        )
        rows.append(
            (
                rng.choice(["hot", "hot", None, str(interval_id % 9)]),
                interval_id,
                rng.choice([start] * 30 + [None]),
                end,
            )
        )
    actual_df = find_overlapping_pairs(
        spark.createDataFrame(rows, "key string, id int, opens int, closes int"),
        ["key"],
        "id",
        "opens",
        "closes",
    )
    points_by_id = {
        row[1]: set(range(row[2], 999 if row[3] is None else row[3]))
        for row in rows
        if row[0] and row[2] is not None
    }
    expected = [
        (a, b)
        for a, b in itertools.combinations(points_by_id, 2)
        if rows[a][0] == rows[b][0] and points_by_id[a] & points_by_id[b]
    ]
    assert (
        sorted(
            tuple(sorted((row.earlier.id, row.later.id))) for row in actual_df.collect()
        )
        == expected
    )


def test_one_edit_join_matches_brute_force(spark):
    alphabet = "aé😀"
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in itertools.product(alphabet, repeat=size)
    ]

    def generate_one_edit_variants(text):
        splits = [
            (text[:n], text[n + num_deleted :])
            for n in range(len(text) + 1)
            for num_deleted in (0, 1)
        ]
        return {
            prefix + middle + suffix
            for prefix, suffix in splits
            for middle in ["", *alphabet]
        }

    left_df = spark.createDataFrame(
        [(1, text) for text in [*texts, None]], "scope int, typed string"
    )
    right_df = spark.createDataFrame(
        [(scope, text) for text in texts for scope in (1, 2)],
        "scope int, stored string",
    )
    expected = sorted(
        (1, a, b, int(a != b))
        for a in texts
        for b in generate_one_edit_variants(a) & set(texts)
    )
    assert (
        sorted(
            map(
                tuple,
                join_within_one_edit(
                    left_df, right_df, "scope", "typed", "stored"
                ).collect(),
            )
        )
        == expected
    )


def test_one_edit_join_matches_edits_anywhere_in_long_strings_and_preserves_duplicates(
    spark,
):
    texts = ["ab😀aab é_ba"[:size] for size in range(12)]
    splits = [
        (text[:n], text[n + num_deleted :])
        for text in texts
        for n in range(len(text) + 1)
        for num_deleted in (0, 1, 2)
    ]
    variants = sorted(
        {
            prefix + middle + suffix
            for prefix, suffix in splits
            for middle in ("", "a", "é", "ba")
        }
    )

    def create_df(values, schema):
        rows = [
            (scope, value)
            for value in [*values, *values[::3], None]
            for scope in (1, None)
        ]
        return spark.createDataFrame(rows, schema)

    left_df = create_df(variants, "scope int, typed string")
    right_df = create_df(texts, "scope int, stored string")
    pairs_df = left_df.join(right_df, "scope").withColumn(
        "distance", F.levenshtein("typed", "stored")
    )
    actual_df = join_within_one_edit(left_df, right_df, "scope", "typed", "stored")
    assert sorted(actual_df.collect()) == sorted(
        pairs_df.where("distance <= 1").collect()
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1200, leaf) for leaf in range(1000, 1400)),
        *[
            (2000, 2001),
            (2001, 2002),
            (2002, 2000),
            (2001, 2000),
            (3000, 3000),
            (3001, None),
        ],
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(1000, 1400), 1000)
        | dict.fromkeys(range(2000, 2003), 2000)
    )
    assert sorted(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    ) == sorted(expected.items())


def test_connected_components_is_empty_with_only_self_loops(spark):
    actual_df = connected_components(
        spark.createDataFrame([("a", "a")], "a string, b string")
    )
    assert (actual_df.dtypes, actual_df.count()) == (
        [("node", "string"), ("component", "string")],
        0,
    )


@pytest.mark.parametrize("wanted", [0, 3, 5_000])
def test_pruning_retains_all_matches_with_few_false_positives(spark, wanted):
    df = spark.range(100_000)
    keys_df = df.where(f"id % 2 = 0 AND id < {2 * wanted}")
    for pruned_df in (
        df.where(build_range_predicate(keys_df)("id")),
        filter_by_bitmap(df, "id", keys_df),
    ):
        assert pruned_df.join(keys_df, "id").count() == wanted
        assert pruned_df.count() <= 2 * wanted


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id < 100000 AS stored", "string(id) AS key"
    )
    bloom_df = build_bloom_filter(keys_df.where("stored"), "key")
    hit_rates = dict(
        probe_bloom_filter(keys_df, "key", bloom_df, "found")
        .groupBy("stored")
        .agg(F.expr("avg(int(found))"))
        .collect()
    )
    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.003
    assert bloom_df.count() * len(bloom_df.columns) * 8 < 3 * 100_000


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert dict(lookup_join(df, lookup_df, ["key"]).collect()) == {
        "": None,
        "a": 1,
        None: None,
    }
    assert dict(lookup_join(df, lookup_df, ["key"], match_nulls=True).collect()) == {
        "": None,
        "a": 1,
        None: 2,
    }
    assert dict(mark_matches(df, lookup_df.select("key"), "found").collect()) == {
        "": False,
        "a": True,
        None: False,
    }


def test_lookup_join_allows_aqe_skew_handling_unlike_plain_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "xxhash64(id) AS load"
    )
    lookup_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        joined_df.toArrow()
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup_join(df, lookup_df, ["key"]))
    assert not uses_skew_join(df.join(lookup_df, "key", "left"))


def test_rows_are_repeated_across_blocks(spark):
    df = spark.createDataFrame([(None,), (1,), (4096,), (10_000,)], "times bigint")
    copy_stats_df = (
        repeat_rows(df, "times", "copy")
        .groupBy("times")
        .agg(F.count("*"), F.count_distinct("copy"), F.max("copy"))
    )
    assert {row[0]: set(row[1:]) for row in copy_stats_df.collect()} == {
        None: {1},
        1: {1},
        4096: {4096},
        10_000: {10_000},
    }


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(spark.sql("SELECT 2000000L AS times"), "times", "copy")
    assert (
        repeated_df.groupBy(F.spark_partition_id()).count().count()
        > spark.sparkContext.defaultParallelism / 2
    )
