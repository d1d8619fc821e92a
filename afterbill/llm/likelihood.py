"""Text likelihood under a subword unigram model, marginalized over all segmentations.

A text is modeled as its lower-cased words, each prefixed with a space, followed by an end-of-text (EOS) token.
The model samples pieces from an existing vocabulary, or EOS, independently. Pieces never cross word boundaries,
so a text's lattice is the concatenation of its word lattices, and training needs each distinct word only once.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.frames import (
    extend_schema,
    with_doc_key,
    map_texts,
    restore_columns,
    get_shuffle_partitions,
    write_and_reload,
)
from afterbill.llm.lattice import Lattice, PieceTrie
from afterbill.llm.words import iter_chunks, segment_sums, split_words
from afterbill.operators.joins import lookup_join

# Tasks receive a lookup table of short words with relative frequency >= 1 / MAX_COMMON_WORDS, which bounds its size.
MAX_COMMON_WORDS = 1 << 21
_MAX_COMMON_WORD_BYTES = 32
_LATTICE_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Natural log probabilities of the pieces and EOS, with the training counts they were estimated from."""

    trie: PieceTrie
    piece_scores: np.ndarray
    end_score: float
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    pieces: Mapping[bytes, float],
    iterations: int = 2,
    prior_weight: float = 10_000.0,
) -> LanguageModel:
    """Re-estimate the probabilities of ``pieces``, as returned by ``read_pieces``, on all texts in ``docs``.

    The vocabulary is fixed. Each expectation-maximization (EM) iteration weights every segmentation of every
    word by the current probabilities; with ``iterations=0`` they are used as given. The input probabilities
    also act as a prior worth ``prior_weight`` pseudo-counts, which prevents zero probabilities and preserves
    them on an empty corpus. Duplicate rows are all counted, and a null text contributes only EOS.
    """
    texts = with_doc_key(docs).select("text")
    counts_df = (
        map_texts(texts, _count_words, "word binary, count long")
        .groupBy("word")
        .agg(*named_exprs(count="sum(count)"))
    )
    word_counts = write_and_reload(counts_df)
    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(1)"
    ).first()
    n_documents = texts.count()

    trie = PieceTrie.of(list(pieces))
    prior = prior_weight * np.array(list(pieces.values()))
    piece_counts = prior * (1 + n_words / prior_weight)
    repartitioned = word_counts.repartition(
        get_shuffle_partitions(docs.sparkSession), "word"
    )
    for _ in range(iterations):
        e_step = partial(
            _compute_expected_counts,
            trie,
            np.log(piece_counts / (piece_counts.sum() + n_documents + 1)),
        )
        expected_counts = (
            repartitioned.mapInArrow(e_step, "piece long, uses double")
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        piece_counts = prior + np.bincount(
            expected_counts[0].to_numpy(), expected_counts[1].to_numpy(), len(prior)
        )
    total = piece_counts.sum() + n_documents + 1
    return LanguageModel(
        trie,
        piece_scores=np.log(piece_counts / total),
        end_score=math.log((n_documents + 1) / total),
        word_counts=word_counts,
        n_documents=n_documents,
        n_tokens=n_words + n_documents,
        n_distinct=n_distinct + (n_documents > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's ``text`` with its scores. Tokens are the words plus EOS; a null text has only EOS.

    - ``n_tokens``, ``n_known``: the total number of tokens, and the number seen in training.
    - ``base_score``: baseline log10 probability under a word unigram model with add-0.5 smoothing.
    - ``score``: log10 probability under the subword model.

    Common words use a map-side lookup. Only the remaining words need a shuffle join to get their counts.

    Rows are scored independently, including duplicates and rows with a null id. Long texts are not truncated.
    Other columns pass through unless they share a name with an output column. Empty input gives empty output.
    """
    common = model.word_counts.where(
        f"count >= {-(-model.n_tokens // MAX_COMMON_WORDS)} AND length(word) <= {_MAX_COMMON_WORD_BYTES}"
    )
    add_scores = partial(_add_word_scores, model.trie, model.piece_scores)
    common = (
        common.mapInArrow(add_scores, extend_schema(common, "score double"))
        .toArrow()
        .combine_chunks()
    )

    keyed_docs = with_doc_key(docs)
    sums_schema = "n_words long, n_common long, common_gain double, word_score double, rare array<binary>"
    doc_sums = map_texts(
        keyed_docs,
        partial(_sum_word_scores, add_scores, common),
        extend_schema(keyed_docs.drop("text"), sums_schema),
    )
    doc_sums = write_and_reload(
        doc_sums.withColumn("row", F.monotonically_increasing_id())
    )
    known_rare_words = lookup_join(
        doc_sums.selectExpr("row", "explode(rare) AS word"),
        model.word_counts,
        ["word"],
        "inner",
    )
    rare_sums = known_rare_words.groupBy("row").agg(
        *named_exprs(n_rare="count(1)", rare_gain="sum(log10(2 * count + 1))")
    )

    # Every token starts at the out-of-vocabulary score; known tokens add a gain based on their count.
    oov_score = math.log10(0.5 / (model.n_tokens + 0.5 * (model.n_distinct + 1)))
    end_gain = math.log10(2 * model.n_documents + 1)
    output_exprs = {
        "n_tokens": "n_words + 1",
        "n_known": f"n_common + coalesce(n_rare, 0) + {int(model.n_documents > 0)}",
        "base_score": f"(n_words + 1) * {oov_score}D + common_gain + coalesce(rare_gain, 0) + {end_gain}D",
        "score": f"(word_score + {model.end_score}D) / ln(10)",
    }
    scored = lookup_join(doc_sums.drop("rare"), rare_sums, ["row"]).select(
        "*", *named_exprs(text="NULL", **output_exprs)
    )
    return restore_columns(scored, docs, output_exprs).drop("text")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = split_words(chunk["text"])
        yield pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.binary()),
                "count": np.bincount(words.ids),
            }
        )


def _compute_expected_counts(
    trie: PieceTrie, scores: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(scores))
    for chunk in iter_chunks(batches, "word", _LATTICE_CHUNK_BYTES):
        counts += Lattice(chunk["word"], trie).expected_uses(
            scores, chunk["count"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def _add_word_scores(
    trie: PieceTrie, scores: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "word", _LATTICE_CHUNK_BYTES):
        yield chunk.append_column(
            "score", pa.array(Lattice(chunk["word"], trie).log_probabilities(scores))
        )


def _sum_word_scores(
    add_scores: partial, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, sum all word lattice scores and the common words' count gains, and list the rare words."""
    # Append a zero sentinel for words missing from the lookup table, which get index -1.
    common_gains = np.append(np.log10(2 * common["count"].to_numpy() + 1), 0)
    common_scores = np.append(common["score"].to_numpy(), 0)
    for chunk in iter_chunks(batches, "text"):
        words = split_words(chunk["text"])
        vocabulary = words.vocabulary.cast(pa.binary())
        common_indices = (
            pc.index_in(vocabulary, common["word"]).fill_null(-1).to_numpy()
        )
        scores = common_scores[common_indices]
        rare_batches = add_scores(
            [pa.record_batch({"word": vocabulary.filter(common_indices < 0)})]
        )
        scores[common_indices < 0] = np.concatenate(
            [[], *(batch["score"] for batch in rare_batches)]
        )

        rare_positions = np.flatnonzero((common_indices < 0)[words.ids])
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        sums = {
            "n_words": words.counts,
            "n_common": words.counts - np.diff(rare_offsets),
            "common_gain": segment_sums(
                common_gains[common_indices][words.ids], words.offsets
            ),
            "word_score": segment_sums(scores[words.ids], words.offsets),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, vocabulary.take(words.ids[rare_positions])
            ),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in chunk.column_names if name != "text"} | sums
        )
