"""Vectorized lattice of all subword segmentations of a batch of words, for use on executors."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from afterbill.llm.words import concat_ranges, to_utf8_buffer

# End-of-word sentinel, which never occurs in a piece. All other lattice symbols are byte values.
_STOP = 256


def read_pieces(model_file: str) -> dict[bytes, float]:
    """Load a SentencePiece model and return the probabilities of the pieces that can occur in a lowercased word.

    A unigram model's scores are log probabilities. A BPE model only has merge ranks, which are converted
    to probabilities using Zipf's law. Every byte is included as a fallback piece, so any word can be segmented.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    scores_are_ranks = np.array_equal(scores, scores.round())
    weights = (
        1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        if scores_are_ranks
        else np.exp(scores)
    )

    piece_weights = {bytes([byte]): weights.min() for byte in range(256)}
    for piece_id, weight in zip(piece_ids, weights):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        if b" " not in piece[1:] and piece == piece.lower():
            piece_weights[piece] = weight
    total_weight = sum(piece_weights.values())
    return {
        piece: float(weight / total_weight) for piece, weight in piece_weights.items()
    }


@dataclass(frozen=True)
class PieceTrie:
    """A byte-level trie of vocabulary pieces.

    Edge ``i`` leads to node ``i + 1``. ``piece_at[node]`` is the index of the piece that ends there, or -1.
    """

    edges: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        children, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * (_STOP + 1) + byte, len(children) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(children) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(np.array(list(children), np.int64), piece_at)

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or 0 if there is none."""
        return self._index.get_indexer(nodes * (_STOP + 1) + symbols) + 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.edges)


class Lattice:
    """A segmentation lattice over space-prefixed words, with a node per byte boundary and an arc per piece match."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_utf8_buffer(words)
        delimiters = np.tile([ord(" "), _STOP], len(words))
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int64),
            np.repeat(offsets, 2)[1:-1],
            delimiters,
        )
        bounds = offsets + 2 * np.arange(len(offsets))
        self._nodes = len(symbols)
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1

        depths = concat_ranges(np.zeros(len(words), np.int64), np.diff(bounds))
        starts = np.argsort(depths, kind="stable")
        ends = starts
        trie_nodes = np.zeros_like(starts)
        arc_batches = [np.zeros((3, 0), np.int64)]
        while len(starts):
            trie_nodes = trie.step(trie_nodes, symbols[ends])
            active = np.flatnonzero(trie_nodes)
            starts = starts[active]
            ends = ends[active] + 1
            trie_nodes = trie_nodes[active]
            matched = np.flatnonzero(trie.piece_at[trie_nodes] >= 0)
            arc_batches.append(
                np.stack(
                    [starts[matched], ends[matched], trie.piece_at[trie_nodes[matched]]]
                )
            )

        # Arcs that start at the same offset within their words are independent, so process them in one step.
        arcs = np.concatenate(arc_batches, axis=1)
        self._starts, self._ends, self._pieces = arcs.take(
            np.argsort(depths[arcs[0]], kind="stable"), axis=1
        )
        step_bounds = np.flatnonzero(
            np.diff(depths[self._starts], prepend=-1, append=-1)
        ).tolist()
        self._steps = [slice(start, end) for start, end in pairwise(step_bounds)]

    def log_probabilities(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all of its segmentations."""
        return self._forward(piece_log_probs[self._pieces])[self._lasts]

    def expected_uses(
        self, piece_log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = piece_log_probs[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self._lasts, self._ends, self._starts, self._steps[::-1]
        )
        word_indices = np.repeat(
            np.arange(len(self._firsts)), self._lasts - self._firsts + 1
        )[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + weights
            + backward[self._ends]
            - forward[self._lasts][word_indices]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(piece_log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self._firsts, self._starts, self._ends, self._steps)

    def _sweep(
        self,
        weights: np.ndarray,
        initial_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its word's initial node."""
        log_totals = np.full(self._nodes, -np.inf)
        log_totals[initial_nodes] = 0
        for step in steps:
            np.logaddexp.at(
                log_totals, targets[step], log_totals[sources[step]] + weights[step]
            )
        return log_totals
