"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) files.

A folder contains ``part-NNNNNN.pfor`` files, which hold the documents by ascending id when read in name
order, and an ``index`` Parquet table with one row per page. The index is written last, so a folder without
it is incomplete. Each file is a sequence of pages of whole documents. The page layout is:

    header    "PFOR", u32 document count, u64 body length in bytes, u32 CRC-32 of the body
    entries   per document: i64 id, u8 null-id flag, u32 token count
    ids       the concatenated token ids of the page's documents, encoded with ``afterbill.llm.pfor``
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.llm import pfor
from afterbill.llm.files import create_file, open_file
from afterbill.llm.frames import (
    broadcast_with_code,
    with_doc_key,
    map_texts,
    get_shuffle_partitions,
    write_and_reload,
)
from afterbill.llm.tokens import Encoder
from afterbill.llm.words import binary_array, iter_chunks, lengths_to_offsets
from afterbill.operators.sequences import Sequences, running_sum
from afterbill.storage.files import Folder

_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_PAGE_COLUMNS = "file string, offset long, first_doc_id long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    percentile: int = 90,
    files: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new folder in ascending ``doc_id`` order.

    A null or empty text yields only ``end_id``. Null ids sort last, ties are broken by text hash, and
    duplicate rows are all written. Other columns are ignored. Writes at most ``files`` files, by default
    one per shuffle partition. Empty input produces only an empty index.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    # Salt with the source partition id: it spreads heavily duplicated rows across files and is stable on task retry.
    sort_order = [F.asc_nulls_last("doc_id"), F.asc("text_hash"), F.asc("origin")]
    sorted_docs = (
        with_doc_key(docs)
        .selectExpr(
            "doc_id",
            "text_hash",
            "make_valid_utf8(text) AS text",
            "spark_partition_id() AS origin",
        )
        .repartitionByRange(files or get_shuffle_partitions(spark), *sort_order)
        .sortWithinPartitions(*sort_order)
    )
    write_partition = partial(
        _write_file,
        target.uri(),
        broadcast_with_code(spark, Encoder(tokenizer_file, end_id)),
        percentile,
    )
    pages = write_and_reload(map_texts(sorted_docs, write_partition, _PAGE_COLUMNS))
    running_totals = (
        Sequences.of(pages, [], ["file", "offset"])
        .scan(stop=running_sum("n_tokens"))
        .rows()
    )
    running_totals.selectExpr(*pages.columns, "stop - n_tokens AS start").write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into one row per document. A corrupt page fails the job.

    ``start`` is the document's offset in the token stream, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers.
    """
    pages = read_page_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "file", "offset"
    )
    read_partition = partial(_read_pages, Folder(spark, folder).uri())
    return pages.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each page's ``file``, byte ``offset``, ``first_doc_id``, ``n_tokens`` and ``start`` in the token stream."""
    return spark.read.parquet(f"{folder}/index")


def read_ids(
    path: str, offset: int, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Read a slice of token ids from the page at byte ``offset``, for use by a training data loader."""
    return pfor.decode(_load_page(path, offset)[1], start, stop)


def _write_file(
    folder: str, encoder: Broadcast, percentile: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a single file, one page per chunk. Task retries write identical bytes."""
    chunks = iter_chunks(batches, "text")
    if (first_chunk := next(chunks, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.pfor"
    with create_file(folder, file_name) as stream:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.value.encode(chunk["text"])
            entries = np.zeros(chunk.num_rows, _ENTRY_DTYPE)
            entries["doc_id"] = chunk["doc_id"].fill_null(0)
            entries["no_id"] = chunk["doc_id"].is_null()
            entries["n_tokens"] = np.diff(offsets)
            body = entries.tobytes() + pfor.encode(ids, percentile)
            page = {
                "file": [file_name],
                "offset": [stream.tell()],
                "first_doc_id": chunk["doc_id"][:1],
            }
            stream.write(
                struct.pack(
                    _HEADER_FORMAT, _MAGIC, len(entries), len(body), zlib.crc32(body)
                )
                + body
            )
            yield pa.record_batch(page | {"n_tokens": [len(ids)]})


def _read_pages(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page in chain.from_iterable(batch.to_pylist() for batch in batches):
        entries, encoded_ids = _load_page(f"{folder}/{page['file']}", page["offset"])
        offsets = lengths_to_offsets(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["no_id"].copy()
                ),
                "start": page["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(pfor.decode(encoded_ids), 4 * offsets).cast(
                    pa.binary()
                ),
            }
        )


def _load_page(path: str, offset: int) -> tuple[np.ndarray, bytes]:
    """Return a page's entries and encoded token ids after validating its magic bytes and checksum."""
    with open_file(path) as file:
        header = file.read_at(_HEADER_BYTES, offset).ljust(_HEADER_BYTES)
        magic, n_docs, length, checksum = struct.unpack(_HEADER_FORMAT, header)
        body = (
            file.read_at(min(length, file.size()), offset + _HEADER_BYTES)
            if magic == _MAGIC
            else None
        )
    if body is None or zlib.crc32(body) != checksum:
        raise ValueError(f"{path} has a damaged page at offset {offset}")
    return (
        np.frombuffer(body, _ENTRY_DTYPE, n_docs),
        body[n_docs * _ENTRY_DTYPE.itemsize :],
    )
