"""Jobs that run the corpus operators, with standard settings, on the tables in a source folder.

Tables are stored as ``NAME.parquet``: ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and
``chat_events`` (conv_id, seq, message_id, kind, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.chat import format_conversations, render_conversations
from afterbill.llm.decontamination import find_contamination
from afterbill.llm.frames import write_and_reload
from afterbill.llm.jaccard import jaccard_classes
from afterbill.llm.lattice import read_pieces
from afterbill.llm.likelihood import fit_language_model, score_documents
from afterbill.llm.line_runs import remove_repeated_runs
from afterbill.llm.packing import tokenize_into_pieces, pack_pieces
from afterbill.llm.quality import fit_log_ratios, judge_quality
from afterbill.llm.token_files import read_token_files, write_token_files
from afterbill.llm.tokens import tokenizer_path
from afterbill.llm.toxicity import fit_toxicity_model, score_toxicity
from afterbill.llm.warc import payload_digest, read_warc, write_warc
from afterbill.operators.joins import lookup_join
from afterbill.storage.scratch import create_scratch_folder

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read ``documents``. A single small file is repartitioned across cores, as only one task can read a row group."""
    docs = read_table(spark, source, "documents")
    file_metadata = (
        docs.select("_metadata.file_size").first()
        if len(docs.inputFiles()) == 1
        else None
    )
    is_single_small_file = (
        file_metadata is not None and file_metadata.file_size <= _ROW_GROUP_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_single_small_file
        else docs
    )


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids of documents labeled as high quality."""
    return read_table(spark, source, "labels").where("quality = 1").select("doc_id")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.9 on 3-word shingles)."""
    return jaccard_classes(
        _read_texts(spark, source), shingle_words=3, threshold=0.9
    ).drop("text")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word counts, similarity to the trusted documents, and whether it passes the filter."""
    docs = _read_texts(spark, source)
    return judge_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, source))
    ).drop("text")


def token_file_checksums(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    folder = output_dir or create_scratch_folder(spark)
    write_token_files(
        _read_texts(spark, source), folder, tokenizer_path("byte_bpe_50k.json")
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a subword model trained on 80% of the corpus."""
    docs = _read_texts(spark, source).withColumn("held_out", _in_fold(1))
    model = fit_language_model(
        docs.where("NOT held_out"), read_pieces(tokenizer_path("piece_bpe_32k.model"))
    )
    return score_documents(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's number of contaminated words and a digest of the matched benchmark item ids."""
    scanned_docs = find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    summary_columns = named_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return scanned_docs.select("doc_id", "n_words", "n_hit", *summary_columns)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack document pieces into 2048-token training sequences, and return the position of each piece."""
    return pack_pieces(
        tokenize_into_pieces(
            _read_texts(spark, source), tokenizer_path("word_bpe_49k.json")
        ).drop("ids")
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with 20% of the labels held out."""
    docs = _read_texts(spark, source).withColumn("held_out", _in_fold(0))
    model = fit_toxicity_model(
        docs, read_table(spark, source, "labels").where(~_in_fold(0))
    )
    return score_toxicity(docs, model).drop("text")


def archived_pages(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read back each page's record type, payload size and payload digest.

    A revisit record reports the payload of the response record that it refers to.
    """
    folder = output_dir or create_scratch_folder(spark)
    write_warc(read_table(spark, source, "pages"), folder)
    payload_columns = [
        *named_exprs(payload_bytes="bigint(length(payload))"),
        payload_digest("payload").alias("payload_digest"),
    ]
    response_id = F.coalesce("refers_to", "record_id").alias("holder")
    records = write_and_reload(
        read_warc(spark, folder).select(
            "page_id", "record_type", response_id, *payload_columns
        )
    )
    responses = (
        records.where("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    return lookup_join(
        records.select("page_id", "record_type", "holder"),
        responses.distinct(),
        ["holder"],
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        *named_exprs(refers_to="if(record_type = 'revisit', original, NULL)"),
    )


def texts_without_repeated_runs(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the sequences of three lines or fifty words that occur earlier in the corpus."""
    return remove_repeated_runs(_read_texts(spark, source))


def rendered_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation's completed turns as training text, with a loss mask over the assistant's messages."""
    return render_conversations(read_table(spark, source, "conversations"))


def formatted_chat_logs(spark: SparkSession, source: str) -> DataFrame:
    """Apply the event log's edits and regenerations, and render each conversation as training text with a loss mask."""
    return format_conversations(read_table(spark, source, "chat_events"))


JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_classes,
        document_quality,
        token_file_checksums,
        document_likelihood,
        benchmark_contamination,
        packed_pieces,
        document_toxicity,
        archived_pages,
        texts_without_repeated_runs,
        rendered_conversations,
        formatted_chat_logs,
    )
}


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_documents(spark, source).select("doc_id", "text")


def _in_fold(fold: int) -> Column:
    """Return a predicate for membership in one of five folds, assigned by hashing ``doc_id``. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % 5 <=> {fold}")
