"""Detect and remove benchmark contamination in training documents.

Benchmark items are hash-partitioned into shards of bounded size. One task per shard builds a suffix automaton
and writes it to shared storage, and the tasks that scan the corpus load a few automata at a time. The corpus
is read once and never shuffled, and no single machine is a bottleneck, however large the benchmark is.
"""

import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.llm.automaton import SuffixAutomaton
from afterbill.llm.files import create_file, open_file
from afterbill.llm.frames import extend_schema, with_doc_key, map_texts, restore_columns
from afterbill.llm.words import (
    LETTER_OR_DIGIT,
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    segment_sums,
    split_words,
    to_utf8_buffer,
)
from afterbill.storage.files import Folder
from afterbill.storage.scratch import create_scratch_folder

SHARD_BYTES = 2 << 20
_SHARDS_IN_MEMORY = 6
_RESULT_TYPES = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "spans": "array<struct<start: long, stop: long>>",
    "clean_text": "string",
}


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 1.0
) -> DataFrame:
    """Find word sequences that documents share with benchmark items (``item_id``, ``text``).

    A shared sequence is a match if it has at least ``window`` words, or covers at least the fraction ``coverage``
    of an item's words. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    Adds these columns to ``docs``:

    - ``n_words``, ``n_hit``: the total number of words, and the number that are part of a match.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. A null id becomes the empty string.
    - ``spans``: the UTF-8 byte offsets of each contiguous span of matched words.
    - ``clean_text``: the text with those spans removed, along with any new matches that the removal creates;
      null if nothing matches.

    A null text has no words, and an item without words matches nothing. Items may be duplicated or share an id.
    Each row of ``docs`` is scanned independently, even if it is a duplicate or has a null id.
    Long texts are not truncated. Other columns pass through unless their names collide with a result column.
    Empty input returns an empty result.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "a window needs a word, and the coverage must be above 0 and at most 1"
        )
    keyed_docs = with_doc_key(docs)
    schema = extend_schema(
        keyed_docs,
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()),
    )
    return restore_columns(
        map_texts(
            keyed_docs,
            partial(_scan_batches, _build_shards(benchmark, window, coverage)),
            schema,
        ),
        docs,
        _RESULT_TYPES,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from each text, leaving other rows and columns unchanged.

    A document is dropped entirely if its fraction of matched words exceeds ``max_hit_share``.
    """
    scanned_docs = find_contamination(with_doc_key(docs), benchmark, window, coverage)
    retained_docs = scanned_docs.where(
        F.col("n_hit") <= max_hit_share * F.col("n_words")
    )
    return restore_columns(
        retained_docs.withColumn("text", F.coalesce("clean_text", "text")), docs, []
    )


def _build_shards(benchmark: DataFrame, window: int, coverage: float) -> list[str]:
    """Write one suffix automaton per shard of roughly ``SHARD_BYTES`` of items, and return the file paths."""
    items = (
        benchmark.selectExpr("coalesce(string(item_id), '') AS name", "text")
        .where("text != ''")
        .distinct()
    )
    total_bytes = items.selectExpr(
        "sum(octet_length(text) + octet_length(name))"
    ).first()[0]
    if not total_bytes:
        return []
    spark = benchmark.sparkSession
    n_shards = -(-total_bytes // SHARD_BYTES)
    folder = Folder(spark, create_scratch_folder(spark)).uri()

    def write_automaton(shard: pa.Table) -> pa.Table:
        words = split_words(shard["text"].combine_chunks(), LETTER_OR_DIGIT)
        file_name = f"automaton-{shard['shard'][0]}"
        with create_file(folder, file_name) as file:
            SuffixAutomaton.build(
                words, shard["name"].combine_chunks(), window, coverage
            ).save(file)
        return pa.table({"path": [f"{folder}/{file_name}"]})

    sharded_items = items.selectExpr(
        "*", f"pmod(xxhash64(name, text), {n_shards}) AS shard"
    ).repartition(n_shards, "shard")
    return sorted(
        row.path
        for row in sharded_items.groupBy("shard")
        .applyInArrow(write_automaton, "path string")
        .collect()
    )


def _scan_batches(
    paths: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_SHARDS_IN_MEMORY)
    def load_automaton(path: str) -> SuffixAutomaton:
        with open_file(path) as file:
            return SuffixAutomaton.load(io.BytesIO(file.read()))

    def match(texts: pa.Array) -> _Matches:
        # Alternate the scan direction so that each pass starts with the shards still in the LRU cache.
        paths.reverse()
        return _Matches(texts, map(load_automaton, paths))

    for chunk in iter_chunks(batches, "text"):
        matches = match(chunk["text"])
        item_ids = [sorted(matches.items.get(row, ())) for row in range(chunk.num_rows)]
        result_columns = [
            pa.array(matches.n_words),
            pa.array(matches.n_hit),
            pa.array(item_ids, pa.list_(pa.string())),
            matches.spans(),
            _remove_contaminated_spans(matches, match),
        ]
        yield pa.record_batch(
            [*chunk.columns, *result_columns],
            names=[*chunk.column_names, *_RESULT_TYPES],
        )


class _Matches:
    """Benchmark matches for a chunk of texts, merged across automata."""

    def __init__(self, texts: pa.Array, automata: Iterable[SuffixAutomaton]):
        words = split_words(texts, LETTER_OR_DIGIT)
        hit_mask = np.zeros(len(words.ids), bool)
        self.items: dict[int, set[str]] = defaultdict(set)
        for automaton in automata:
            for row, item_ids in automaton.find(words, hit_mask).items():
                self.items[row].update(item_ids)

        run_starts, run_stops = run_bounds(hit_mask, words.offsets)
        self._data, self._offsets = to_utf8_buffer(texts)
        self._starts = words.starts[run_starts]
        self._ends = words.ends[run_stops - 1]
        self._span_offsets = np.searchsorted(run_starts, words.offsets)
        self.n_words, self.n_hit = words.counts, segment_sums(
            run_stops - run_starts, self._span_offsets
        )

    def spans(self) -> pa.Array:
        text_starts = np.repeat(self._offsets[:-1], np.diff(self._span_offsets))
        spans = pa.StructArray.from_arrays(
            [self._starts - text_starts, self._ends - text_starts], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(self._span_offsets, spans)

    def remainders(self) -> pa.Array:
        """Return only the texts that have a match, with the matched spans removed."""
        span_lengths = self._ends - self._starts
        remaining_bytes = np.delete(
            np.frombuffer(self._data, np.uint8),
            concat_ranges(self._starts, span_lengths),
        )
        return binary_array(
            remaining_bytes,
            self._offsets - lengths_to_offsets(span_lengths)[self._span_offsets],
        ).filter(self.n_hit > 0)


def _remove_contaminated_spans(
    matches: _Matches, match: Callable[[pa.Array], _Matches]
) -> pa.Array:
    clean_texts = np.full(len(matches.n_hit), None)
    row_indices = np.arange(len(matches.n_hit))
    while len(row_indices := row_indices[matches.n_hit > 0]):
        remaining_texts = matches.remainders()
        clean_texts[row_indices] = remaining_texts.to_numpy(zero_copy_only=False)
        matches = match(remaining_texts)
    return pa.array(clean_texts, pa.binary()).view(pa.string())
