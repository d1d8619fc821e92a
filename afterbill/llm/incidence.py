"""Blocks of the document-by-n-gram incidence matrix and their products, for use on executors."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from afterbill.llm.words import (
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Column ids are 63-bit hashes, so they sort the same as signed or unsigned integers.
MAX_COLUMN_ID = 2**63 - 1

_CELLS_AT_ONCE = 1 << 21
# Use dense multiplication for columns that contribute to more than 1 / _DENSE_THRESHOLD of the product's cells.
_DENSE_THRESHOLD = 256


@dataclass(frozen=True)
class Block:
    """A binary CSR matrix: row ``i`` has ones in ``columns[offsets[i]:offsets[i + 1]]``, in ascending order."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "Block":
        list_array = rows.combine_chunks()
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.columns)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def up_to(self, last_column: int) -> "Block":
        """Return the same rows restricted to columns up to and including ``last_column``."""
        indices = np.flatnonzero(self.columns <= last_column)
        return Block(self.columns[indices], np.searchsorted(indices, self.offsets))


def build_shingle_block(texts: pa.Array, width: int) -> Block:
    """Build a block with one row per text and one column per distinct shingle of ``width`` words.

    A text with fewer words is treated as a single shingle, and a text without words gives an empty row.
    """
    words = split_words(texts)
    padded_hashes = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], width - 1), 0
    )
    shingles = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles = mix_hashes(shingles + padded_hashes[shift : shift + len(shingles)])

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    columns = (shingles[concat_ranges(starts, counts)] >> np.uint64(1)).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        columns[start:end].sort()
    is_first_occurrence = np.diff(columns, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return Block(columns[unique_indices], np.searchsorted(unique_indices, offsets))


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    a, b = _Transposed.of(left), _Transposed.of(right)
    _, a_indices, b_indices = np.intersect1d(
        a.columns, b.columns, assume_unique=True, return_indices=True
    )
    product = np.zeros((a.height, b.height), np.int64)
    cells = a.counts[a_indices] * b.counts[b_indices]
    is_dense = cells * _DENSE_THRESHOLD > product.size

    dense_columns = np.flatnonzero(is_dense)
    for panel in _split_into_panels(
        dense_columns, np.full(len(dense_columns), max(product.shape))
    ):
        product += (a.dense(a_indices[panel]).T @ b.dense(b_indices[panel])).astype(
            np.int64
        )
    for panel in _split_into_panels(np.flatnonzero(~is_dense), cells[~is_dense]):
        repeated_b_indices = np.repeat(b_indices[panel], a.counts[a_indices[panel]])
        flat_indices = np.repeat(
            a.rows_of(a_indices[panel]), b.counts[repeated_b_indices]
        ) * b.height + b.rows_of(repeated_b_indices)
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component.

    Nodes are numbered from 0, and edge ``i`` connects ``a[i]`` and ``b[i]``.
    """
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _split_into_panels(columns: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
    """Split columns into panels, each with a bounded number of cells."""
    panel_ids = lengths_to_offsets(cells)[:-1] // _CELLS_AT_ONCE
    return [
        columns[start:end]
        for start, end in pairwise(
            np.flatnonzero(np.diff(panel_ids, prepend=-1, append=-1))
        )
    ]


@dataclass(frozen=True)
class _Transposed:
    """A block in column-major form: ``columns[i]`` has ones in ``rows[starts[i]:starts[i] + counts[i]]``."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Transposed":
        order = np.argsort(block.columns)
        height = len(block.sizes)
        columns = block.columns[order]
        rows = np.repeat(np.arange(height), block.sizes)[order]
        starts = np.flatnonzero(np.diff(columns, prepend=-1))
        return cls(
            height, rows, columns[starts], starts, np.diff(starts, append=len(columns))
        )

    def rows_of(self, column_indices: np.ndarray) -> np.ndarray:
        return self.rows[
            concat_ranges(self.starts[column_indices], self.counts[column_indices])
        ]

    def dense(self, column_indices: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(column_indices), self.height), np.float32)
        panel[
            np.repeat(np.arange(len(column_indices)), self.counts[column_indices]),
            self.rows_of(column_indices),
        ] = 1
        return panel
