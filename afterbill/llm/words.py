"""Whole batches of text cut into words at once, for use inside tasks."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
# Patterns for one byte of a word, after A-Z is lower-cased. Both take every character outside ASCII.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in one sequence; those of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    # Where each word lies in the bytes of all the texts in a row.
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def spellings(self) -> np.ndarray:
        """The vocabulary as ``bytes`` objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.vocabulary),
        )


def split_words(texts: pa.Array, word_byte: bytes = NOT_SPACE) -> TokenizedTexts:
    """Lower-case A-Z and cut each text into its longest runs of ``word_byte``. A null text has no words."""
    data, offsets = to_utf8_buffer(texts)
    data, table = data.lower(), byte_table(word_byte)
    starts, ends = run_bounds(np.frombuffer(data.translate(table), bool), offsets)
    letters = data.translate(
        None, bytes(byte for byte in range(256) if not table[byte])
    )
    words = binary_array(letters, lengths_to_offsets(ends - starts)).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into chunks with about ``size`` bytes in a column, which bounds the working memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        numbers = lengths_to_offsets(lengths)[:-1] // size
        for start, end in pairwise(
            np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between them. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The values between consecutive byte offsets, without copying them."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_table(pattern: bytes) -> bytes:
    """A table for ``bytes.translate`` that gives 1 for the bytes that match a pattern and 0 for others."""
    matching = set(b"".join(re.findall(pattern, bytes(range(256)))))
    return bytes(byte in matching for byte in range(256))


def run_bounds(marked: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of marked places. No run crosses one of the ``breaks``."""
    continues = np.zeros(len(marked) + 1, bool)
    continues[1:-1] = marked[1:] & marked[:-1]
    continues[breaks] = False
    return (
        np.flatnonzero(marked & ~continues[:-1]),
        np.flatnonzero(marked & ~continues[1:]) + 1,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths begin when laid end to end, and where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, all in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, and 0 for an empty one. A sum does not depend on the other segments."""
    filled = np.diff(offsets) > 0
    totals = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), totals.dtype)
    sums[filled] = totals
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that hashes can be chained."""
    hashes = hashes * _GOLDEN_RATIO
    return hashes ^ (hashes >> np.uint64(32))
