"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage takes a Spark session, the previous stage's output documents, and the corpus table directory.
All stages but the last preserve the input columns, regardless of column names or null values. Texts are
never truncated, null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.llm.decontamination import decontaminate
from afterbill.llm.frames import (
    WORD_PATTERN,
    with_doc_key,
    restore_columns,
    write_and_reload,
)
from afterbill.llm.jaccard import drop_near_duplicates
from afterbill.llm.jobs import read_documents, read_table, trusted_documents
from afterbill.llm.line_runs import remove_repeated_runs
from afterbill.llm.packing import tokenize_into_pieces, pack_pieces
from afterbill.llm.quality import fit_log_ratios, judge_quality
from afterbill.llm.tokens import tokenizer_path
from afterbill.session import build_session
from afterbill.storage.files import Folder
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or dissimilar to the trusted documents.

    Empty texts count as too short. The filter depends only on text, so duplicate rows are kept or dropped together.
    """
    scored_df = judge_quality(
        with_doc_key(docs), fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )
    return restore_columns(scored_df.where("kept"), docs, [])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines, and drop documents left with no words as a result.

    The occurrence with the lowest id is kept (nulls last). Duplicate rows are not deduplicated against each
    other, and texts that were already empty are kept.
    """
    deduplicated_df = remove_repeated_runs(with_doc_key(docs))
    return _restore_and_recount_chars(
        deduplicated_df.where(f"n_lines_removed = 0 OR text RLIKE {WORD_PATTERN}"), docs
    )


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps the document with the lowest id (nulls last). Duplicate rows are reduced to one, but all
    empty texts are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that are mostly contaminated.

    Rows are processed independently regardless of id, and empty texts are kept.
    """
    return _restore_and_recount_chars(
        decontaminate(with_doc_key(docs), read_table(spark, sf_dir, "benchmark")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces with 16-bit token ids, and assign each a position in a 2048-token sequence.

    Every row is packed regardless of id. An empty text yields one piece containing only the end-of-text token.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path("word_bpe_49k.json"), id_bytes=2)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_kind),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is published as Parquet under the stage name in ``output_dir`` (a scratch directory by
    default) and read back. A stage's intermediate data is deleted as soon as it finishes. An interrupted run
    resumes after its last completed stage when given the same directories; resuming with a different corpus
    directory raises ``ValueError``.
    """
    journal = Journal(spark, output_dir or create_scratch_folder(spark))
    docs = read_documents(spark, sf_dir)
    source_uri = Folder(spark, sf_dir).uri()
    if journal.last and journal.last.notes.get("source") != source_uri:
        raise ValueError(f"{output_dir} holds results that do not stem from {sf_dir}")
    for name, stage in STAGES:
        if not journal.newest(name):
            with scratch_scope(), journal.new_version() as version:
                write_and_reload(stage(spark, docs, sf_dir), version.add(name))
                version.notes["source"] = source_uri
        docs = spark.read.parquet(journal.current(name))
    return docs


def _restore_and_recount_chars(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns after ``with_doc_key``, recomputing ``n_chars`` (if present) for changed texts."""
    if "n_chars" in docs.columns:
        n_chars_col = keyed_df.columns[docs.columns.index("n_chars")]
        keyed_df = keyed_df.withColumn(
            n_chars_col,
            F.expr(f"if(xxhash64(text) = text_hash, {n_chars_col}, length(text))"),
        )
    return restore_columns(keyed_df, docs, [])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "sf_dir",
        metavar="INPUT_DIR",
        help="folder of documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "output_dir",
        metavar="OUTPUT_DIR",
        help="folder that gets a table per stage, or has some",
    )
    options = parser.parse_args()
    run(build_session(), options.sf_dir, options.output_dir)
