"""Tests for versioned publishing, table storage and the CSV dialect."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from afterbill import Journal
from afterbill.storage.csv_reports import read_report, write_report
from afterbill.storage.files import Folder
from afterbill.storage.scratch import materialize, create_scratch_folder
from afterbill.storage.tables import (
    KeyedTable,
    AppendOnlyTable,
    PeriodPartitionedTable,
    id_zone_expr,
    term_zone_expr,
)
from tests.builders import at
from tests.compare import assert_same_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    with Journal(spark, tmp_path).new_version("first") as first:
        first.add("report")
    with pytest.raises(InterruptedError), Journal(spark, tmp_path).new_version(
        "second"
    ) as second:
        second.add("report")
        raise InterruptedError
    journal = Journal(spark, tmp_path)
    assert journal.current("report") == first.path("report")
    assert journal.has("first") and not journal.has("second")


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Journal(spark, tmp_path).new_version("slow"):
        with Journal(spark, tmp_path).new_version("quick"):
            pass
    journal = Journal(spark, tmp_path)
    assert (journal.count, journal.has("quick"), journal.has("slow")) == (
        1,
        True,
        False,
    )


def test_current_manifest_points_to_latest_published_outputs(
    spark, tmp_path, stop_before_publishing
):
    def publish(*names):
        with Journal(spark, tmp_path).new_version() as version:
            return {name: version.add(name) for name in names}

    expected = publish("flags", "overrides") | publish("overrides")
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        publish("flags")
    manifest = json.loads((tmp_path / "CURRENT.json").read_text())
    assert {
        name: str(tmp_path / relative_path) for name, relative_path in manifest.items()
    } == expected


def test_opening_journal_reads_only_latest_entry(spark, tmp_path, monkeypatch):
    for batch_id in range(37):
        with Journal(spark, tmp_path).new_version(f"batch-{batch_id}"):
            pass
    read_text, files_read = Folder.read_text, []
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name) or read_text(folder, name),
    )
    journal = Journal(spark, tmp_path)
    assert files_read == ["00000037.json"]
    assert journal.has("batch-0") and not journal.has("batch-37")
    assert len(files_read) == 3


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(
    spark, tmp_path, as_if_huge
):
    schema = "key string, value int"
    steps = [
        ({"a": 1, None: 1, "b": 1}, []),
        ({"a": 2}, ["a", None]),
        ({"c": 3}, ["b"]),
        ({None: 4}, []),
        ({}, ["c"]),
    ]
    expected = {}
    for changes, replaced_keys in steps:
        journal = Journal(spark, tmp_path)
        table = KeyedTable(journal, "table", schema, ["key"], term_zone_expr("key"))
        with journal.new_version() as version:
            replaced_keys_df = spark.createDataFrame(
                [(key,) for key in replaced_keys], "key string"
            )
            upserted_df = table.upsert(
                version,
                spark.createDataFrame(list(changes.items()), schema),
                replaced_keys_df,
            )
        expected = {
            key: value for key, value in expected.items() if key not in replaced_keys
        } | changes
        assert dict(upserted_df.collect()) == changes
        assert dict(table.read().collect()) == expected
        assert dict(table.read(upserted_df.select("key")).collect()) == changes
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


@pytest.mark.parametrize("wanted", [3, 900])
def test_keyed_table_pushes_down_zone_filter_for_any_zone_count(
    spark, tmp_path, settings, wanted
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    ids_df = spark.range(0, 1000 * 10**7, 10**7)
    journal = Journal(spark, tmp_path)
    table = KeyedTable(journal, "table", "id bigint", ["id"], id_zone_expr("id"))
    with journal.new_version() as version:
        table.upsert(version, ids_df)
    result_df = table.read(ids_df.where(f"id < {wanted * 10**7}"))
    assert result_df.count() == wanted
    assert (
        "GreaterThanOrEqual(_zone"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_append_only_table_prunes_files_outside_time_range(spark, tmp_path):
    def make_df(*days):
        return spark.createDataFrame(
            [(day, at(day)) for day in days], "day int, time timestamp"
        )

    journal = Journal(spark, tmp_path)
    table = AppendOnlyTable(journal, "log", "day int, time timestamp", "time")
    for days in [(1, 2), (), (10, 11, 12), (20,)]:
        with journal.new_version() as version:
            table.append(version, make_df(*days))
    in_range_df = table.around(make_df(10), margin_micros=86_400_000_000)
    assert sorted(row.day for row in in_range_df.collect()) == [10, 11]
    assert len({Path(file).parent for file in in_range_df.inputFiles()}) == 1
    assert table.read().count() == 6


def test_append_only_table_compaction_preserves_all_rows(spark, tmp_path, as_if_huge):
    journal = Journal(spark, tmp_path)
    schema = "day int, time timestamp"
    table = AppendOnlyTable(journal, "log", schema, "time")
    for day in range(9):
        with journal.new_version() as version:
            appended_df = table.append(
                version, spark.createDataFrame([(day, at(day))], schema)
            )
    assert sorted(row.day for row in table.read().collect()) == list(range(9))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert sorted(
        row.day
        for row in table.around(appended_df, margin_micros=86_400_000_000).collect()
    ) == [7, 8]


def test_overwriting_partition_with_no_rows_clears_it(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    table = PeriodPartitionedTable(journal, "table", "value int, period string")
    for value, input_periods, replaced_periods in [
        (1, "abc", None),
        (2, "ac", ["a", "b"]),
    ]:
        with journal.new_version() as version:
            df = spark.createDataFrame(
                [(value, period) for period in input_periods],
                "value int, period string",
            )
            table.replace(version, df, replaced_periods)
    assert sorted(table.read().collect()) == [(1, "c"), (2, "a")]


def test_report_round_trips_edge_case_text_with_spark_and_stdlib_csv(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "a\nb",
        " 007 ",
        '"',
        'x\\"',
        "\\",
        "#",
        "\t",
        "a,b",
        "é😀",
        "long " * 50_000,
        None,
    ]
    column_types = {"text": "string", "agreed": "boolean", "time": "timestamp"}
    df = spark.createDataFrame(
        [(text, True, at(2, seconds=0.5)) for text in texts], list(column_types)
    ).coalesce(1)
    headers = {"text": "SOME TEXT", "agreed": "OK", "time": "AT"}
    write_report(df, str(tmp_path / "report"), headers)
    assert_same_rows(read_report(spark, tmp_path / "report", column_types, headers), df)

    csv.field_size_limit(1_000_000)
    (file,) = (tmp_path / "report").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        expected_rows = [
            [text or "", "True", "2024-01-03 00:00:00.500000+00:00"] for text in texts
        ]
        assert list(csv.reader(csv_file)) == [list(headers.values()), *expected_rows]


def test_read_report_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("B,A\n1,2\n")
    report_df = read_report(
        spark, tmp_path, {"a": "string", "b": "string"}, {"a": "A", "b": "B"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        report_df.select(F.max("a"), F.max("b")).collect()
