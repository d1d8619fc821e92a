"""Tests for reading and validating the source tables and the allow-list."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterbill import Journal, SchemaError, Tables
from afterbill.plans.audit.flags import active_control_flags
from afterbill.plans.audit.overrides import override_verdicts
from afterbill.plans.loads.files import load_allow_list
from afterbill.plans.loads.payloads import decision_payload_extract
from afterbill.plans.quality import payloads
from afterbill.plans.quality.payloads import payload_field_drift
from afterbill.plans.quality.sources import source_validation
from afterbill.sources.allow_list import read_allow_list
from afterbill.sources.schemas import SCHEMAS
from tests.builders import at, payload, write_tables
from tests.compare import assert_same_rows


def test_schema_error_lists_all_invalid_columns(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    invalid_tables = tables.replacing(
        invoices=tables["invoices"].drop("state"),
        partners=tables["partners"]
        .withColumn("id", F.col("id").cast("string"))
        .withColumn("extra", F.lit(1)),
    )
    with pytest.raises(
        SchemaError,
        match="^partners.id is string, expected bigint; invoices.state is missing$",
    ):
        source_validation(spark, invalid_tables)


def test_tables_raise_on_missing_column_or_file(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "staff_users.parquet"))
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="staff_users.last_name is missing"):
        tables["staff_users"]
    with pytest.raises(SchemaError, match="invoices cannot be read"):
        tables["invoices"]


def test_job_called_with_path_raises_on_missing_column_instead_of_reading_nulls(
    spark, odd_dir, tmp_path
):
    for name in ("partners", "payor_control_flags"):
        Tables(spark, odd_dir)[name].drop("deleted_at").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with pytest.raises(SchemaError, match="payor_control_flags.deleted_at is missing"):
        active_control_flags(spark, tmp_path)


def test_overwritten_table_is_revalidated(spark, tmp_path):
    file = tmp_path / "staff_users.parquet"
    pq.write_table(pa.table({"id": [1], "last_name": ["Doe"]}), file)
    assert Tables(spark, str(tmp_path))["staff_users"].count() == 1
    pq.write_table(pa.table({"id": [1]}), file)
    with pytest.raises(SchemaError, match="last_name is missing"):
        Tables(spark, str(tmp_path))["staff_users"]


def test_external_session_forces_skew_join_optimization_unless_configured(
    spark, settings
):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({config_key: "false"})
    assert Tables(spark).spark.conf.get(config_key) == "false"
    spark.conf.unset(config_key)
    assert Tables(spark).spark.conf.get(config_key) == "true"


def test_empty_tables_are_profiled_with_zero_counts(spark, empty_dir):
    actual = sorted(map(tuple, source_validation(spark, empty_dir).collect()))
    assert actual == sorted(
        (table, column, 0, 0, 0, 0, 0, 0)
        for table in SCHEMAS
        for column in SCHEMAS[table]
    )


def test_reads_tables_from_catalog(spark, odd_dir):
    for name in SCHEMAS:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").createOrReplaceGlobalTempView(
            name
        )
    assert_same_rows(
        override_verdicts(spark, Tables.from_catalog(spark, "global_temp")),
        override_verdicts(spark, odd_dir),
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_allow_list_entries_are_read_verbatim(spark, tmp_path, newline):
    # Synthetic keys formatted like a spreadsheet CSV export.
    lines = [
        "\ufeffKEY",
        "T_007",
        "",
        " T_1 ",
        '"T_2, ""ok"""',
        '"T\n_3"',
        "T_4,remark",
        "T_5\\",
        "#_6",
        " ",
        "KEY",
        "T_007",
        "",
        "",
    ]
    path = tmp_path / "keys.csv"
    path.write_bytes(newline.join(lines).encode())
    expected = [
        "T_007",
        " T_1 ",
        'T_2, "ok"',
        "T\n_3",
        "T_4,remark",
        "T_5\\",
        "#_6",
        " ",
        "KEY",
        "T_007",
    ]
    assert [
        row.permitted_key for row in read_allow_list(spark, path).collect()
    ] == expected


def test_read_allow_list_raises_on_file_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "_keys.csv").write_text("KEY\nT_1\n")
    with pytest.raises(FileNotFoundError):
        read_allow_list(spark, tmp_path / "_keys.csv")


def test_load_allow_list_retains_suspect_entries_and_flags_them_for_review(
    spark, tmp_path
):
    (tmp_path / "keys.csv").write_text("KEY\nT_1\nT_1\nT2 \nT_3 \n")
    allow_list_df = load_allow_list(spark, tmp_path / "keys.csv", tmp_path / "out")
    suspect_rows = [("T2 ", 1, "no_separator"), ("T_3 ", 1, "padded")]
    assert sorted(allow_list_df.collect()) == sorted([*suspect_rows, ("T_1", 2, None)])
    assert (
        sorted(
            spark.read.parquet(
                Journal(spark, tmp_path / "out").current("review")
            ).collect()
        )
        == suspect_rows
    )


def test_malformed_payloads_are_quarantined_with_raw_text(spark, tmp_path):
    # The second payload is intentionally truncated.
    raw_payloads = [payload("E1", "u1"), '{"user":', None, ""]
    source = write_tables(
        tmp_path,
        payment_decisions=[
            dict(id=i, supporting_information=text)
            for i, text in enumerate(raw_payloads)
        ],
    )
    decision_payload_extract(spark, source, tmp_path / "out")
    quarantine_df = spark.read.parquet(
        Journal(spark, tmp_path / "out").current("quarantine")
    )
    assert sorted(quarantine_df.collect()) == [(1, '{"user":'), (3, "")]


def test_field_drift_counts_paths_once_per_payload_and_accepts_duplicate_keys(
    spark, tmp_path
):
    raw_payloads = [
        '{"a.b":1,"a":{"b":2.5}}',
        '{"a":{"b":"3"},"a":{"b":"4"}}',
        '{"a":1},"x":2',
        '{"a":NaN}',
    ]
    rows = [
        dict(id=i, supporting_information=text, created_at=at(i))
        for i, text in enumerate(raw_payloads)
    ]
    drift_df = payload_field_drift(
        spark, write_tables(tmp_path, payment_decisions=rows)
    )
    assert sorted(row[:3] for row in drift_df.collect()) == [
        ("a", "object", 2),
        ("a.b", "number", 1),
        ("a.b", "string", 1),
    ]


def test_field_drift_filters_malformed_payloads_before_python_udf(
    spark, tmp_path, monkeypatch
):
    def echo_payload(column):
        return F.array(
            F.struct(F.col(column).alias("path"), F.lit("text").alias("json_type"))
        )

    monkeypatch.setattr(payloads, "_field_lister", lambda: echo_payload)
    valid_json = ['{"a":1}', '{"a":1,"a":2}']
    # The last three payloads are intentionally malformed.
    rows = [
        dict(id=i, supporting_information=text)
        for i, text in enumerate([*valid_json, "", '{"a":', '{"a":1}x'])
    ]
    drift_df = payload_field_drift(
        spark, write_tables(tmp_path, payment_decisions=rows)
    )
    assert sorted(row.path for row in drift_df.collect()) == sorted(valid_json)
