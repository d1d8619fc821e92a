"""Pack documents into training sequences of bounded length, splitting only those that exceed it."""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.best_fit import Placement, best_fit_decreasing
from afterbill.llm.frames import (
    broadcast_with_code,
    with_doc_key,
    map_texts,
    write_and_reload,
)
from afterbill.llm.tokens import Encoder
from afterbill.llm.words import binary_array, iter_chunks, concat_ranges
from afterbill.operators.sequences import Sequences, position

_PIECE_COLUMNS = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
# Approximate number of buckets used to rank pieces. They stay evenly sized even when piece lengths are skewed.
_RANK_BUCKETS = 1 << 16


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` ids; the last may be shorter.

    Each row has a ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length`` and
    its ``ids`` as little-endian unsigned integers, which must fit in ``id_bytes`` bytes each. ``ids_crc32`` is
    the checksum of the ids as 32-bit integers. A null or empty text yields one piece containing only ``end_id``.
    Rows are processed independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenize = partial(
        _tokenize_and_split,
        broadcast_with_code(docs.sparkSession, Encoder(tokenizer_file, end_id)),
        capacity,
        id_bytes,
    )
    return map_texts(
        with_doc_key(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text"),
        tokenize,
        _PIECE_COLUMNS,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and ``offset`` using best-fit decreasing.

    Packing is global rather than per partition. Only the length histogram is collected to the driver, and the
    size of the resulting plan is also bounded by ``capacity``. Each piece looks up its placement by its rank
    among pieces of the same length, which is independent of partitioning and row order. Sequence ids and
    offsets start at 0 and leave no gaps. Duplicate pieces are placed separately, and empty input gives empty
    output. ``ids`` is optional. Other columns pass through unless they share a name with an output column.
    """
    pieces = write_and_reload(pieces.drop("sequence_id", "offset"))
    valid_length = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = np.array(
        list(best_fit_decreasing(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plans = (
        pieces.sparkSession.createDataFrame(
            pa.table(dict(zip(Placement._fields, placements.T)))
        )
        .groupBy("length")
        .agg(
            *named_exprs(
                plan="collect_list(struct(first_piece, first_bin, per_bin, first_offset))"
            )
        )
    )

    return (
        _rank_within_length(pieces, length_counts, capacity)
        .join(F.broadcast(plans), "length")
        .selectExpr(
            "row",
            "rank",
            "array_max(filter(plan, it -> it.first_piece <= rank)) AS place",
        )
        .selectExpr(
            "row.*",
            "place.first_bin + (rank - place.first_piece) div place.per_bin AS sequence_id",
            "place.first_offset + (rank - place.first_piece) % place.per_bin * row.length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output by ``sequence_id`` into ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    pieces = named_exprs(
        pieces="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    sequences = packed.groupBy("sequence_id").agg(*pieces)
    return sequences.select(
        "sequence_id",
        *named_exprs(
            doc_ids="pieces.doc_id", lengths="pieces.length", ids=concatenated_ids
        ),
    )


def _rank_within_length(
    pieces: DataFrame, length_counts: dict[int, int], capacity: int
) -> DataFrame:
    """Return each stored piece as a ``row`` struct, with its ``length`` and zero-based ``rank`` within that length.

    Each length gets buckets in proportion to its count, so at most ``_RANK_BUCKETS + capacity`` rows are collected.
    Duplicate pieces hash to the same bucket. A bucket skewed by duplicates is split by file name and row index.
    """
    total = max(sum(length_counts.values()), 1)
    buckets_per_length = ", ".join(
        str(length_counts.get(length, 0) * _RANK_BUCKETS // total + 1)
        for length in range(capacity + 1)
    )
    bucket = f"pmod(xxhash64(doc_id, piece, ids_crc32), array({buckets_per_length})[int(length)])"
    file_metadata = pieces.metadataColumn("_metadata")
    tiebreaker = F.hash(file_metadata.file_name, file_metadata.row_index).alias("copy")
    key_columns = ["doc_id", "piece", "ids_crc32"]
    bucketed = pieces.select(
        "length", *key_columns, tiebreaker, *named_exprs(lane=bucket, row="struct(*)")
    )
    bucket_sizes = bucketed.groupBy("length", "lane").count().toArrow().sort_by("lane")
    rank_offsets = (
        bucket_sizes.to_pandas().groupby("length")["count"].cumsum()
        - bucket_sizes["count"].to_numpy()
    )
    offsets_df = pieces.sparkSession.createDataFrame(
        bucket_sizes.append_column("before", pa.array(rank_offsets))
    )
    bucket_scan = Sequences.of(
        bucketed, ["length", "lane"], [*key_columns, "copy"], at_most=total
    ).scan(number=position())
    numbered = bucket_scan.rows().join(F.broadcast(offsets_df), ["length", "lane"])
    return numbered.selectExpr("length", "row", "before + number - 1 AS rank")


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        ids, offsets = encoder.value.encode(chunk["text"])
        if int(ids.max()) >> 8 * id_bytes:
            raise ValueError(f"the id {ids.max()} does not fit into {id_bytes} bytes")
        pieces_per_doc = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(chunk.num_rows), pieces_per_doc)
        piece_indices = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc)
        bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)
                ],
                "ids": binary_array(
                    ids.astype(f"<u{id_bytes}"), id_bytes * bounds
                ).cast(pa.binary()),
            }
        )
