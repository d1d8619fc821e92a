"""Test the corpus jobs on sample tables, on empty tables and under executor loss."""

import pytest

from afterbill import Journal
from afterbill.definitions import load_sql_definitions
from afterbill.llm import jobs
from afterbill.llm.cli import main
from afterbill.llm.warc import read_warc
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import write_corpus
from tests.test_executor_loss import simulate_executor_loss, losing_executors

SQL_DEFINITIONS = load_sql_definitions()
# Jobs with a reference SQL definition, covering either the full result or the columns expressible in SQL.
SQL_NAME_BY_JOB = {
    jobs.near_duplicate_classes: "near_duplicate_classes",
    jobs.document_quality: "document_word_counts",
    jobs.document_likelihood: "word_count_scores",
    jobs.benchmark_contamination: "benchmark_contamination",
    jobs.archived_pages: "archived_pages",
    jobs.texts_without_repeated_runs: "texts_without_repeated_runs",
}


@pytest.mark.parametrize("job", SQL_NAME_BY_JOB)
def test_results_match_sql_under_executor_loss(spark, sample_dir, job):
    expected = run_sql(sample_dir, SQL_DEFINITIONS[SQL_NAME_BY_JOB[job]])
    with losing_executors(spark):
        result = job(spark, sample_dir).select(expected.column_names)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", [jobs.token_file_checksums, jobs.packed_pieces])
def test_results_are_independent_of_partition_count_and_executor_loss(
    spark, sample_dir, settings, job
):
    expected = job(spark, sample_dir).toArrow()
    settings({"spark.sql.shuffle.partitions": "3"})
    with losing_executors(spark):
        assert_same_rows(job(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        *SQL_NAME_BY_JOB,
        jobs.token_file_checksums,
        jobs.packed_pieces,
        jobs.document_toxicity,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_quality_predictions_match_held_out_labels(spark, data_root, monkeypatch):
    source = str(data_root / "sf0.1")
    labels = jobs.read_table(spark, source, "labels")
    monkeypatch.setattr(
        jobs,
        "trusted_documents",
        lambda *_: labels.where("quality = 1 AND doc_id % 2 = 0"),
    )
    held_out = (
        jobs.document_quality(spark, source)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1 AND n_words >= 20")
    )
    keep_rate_by_label = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.02


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    source = str(data_root / "sf0.1")
    held_out = jobs.document_toxicity(spark, source).where("held_out")
    labelled = held_out.join(jobs.read_table(spark, source, "labels"), "doc_id")
    positive_rate_by_label = dict(labelled.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_cli_publishes_result_and_output_files(spark, tmp_path, capsys):
    source = write_corpus(
        tmp_path, pages=[(1, "http://example.invalid/", "<p>made up</p>")]
    )
    main(["archived_pages", source, str(tmp_path / "out")], spark)
    journal = Journal(spark, tmp_path / "out")
    assert (
        spark.read.parquet(journal.current("archived_pages")).first().record_type
        == "response"
    )
    assert (
        read_warc(spark, journal.current("files")).first().payload == b"<p>made up</p>"
    )
    assert capsys.readouterr().out.count("Published") == 2
