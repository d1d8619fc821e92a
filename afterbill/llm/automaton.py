"""A generalised suffix automaton over the words of test items, for use inside tasks.

It accepts exactly the runs of words that occur in some item. A text is streamed through it a word at a time,
falling back along suffix links, so that the state and length of the longest match ending at each word are
always known. A state that holds a *window*, a run of an item that is long enough to count, carries a mark.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from afterbill.llm.words import (
    TokenizedTexts,
    binary_array,
    lengths_to_offsets,
    run_bounds,
    to_utf8_buffer,
)


class _AutomatonBuilder:
    """The automaton while it grows. State 0 is the start, and a state's length is that of its longest run."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, item: list[int]) -> None:
        state = 0
        for word in item:
            state = (
                self._exact_child(state, word)
                if word in self.edges[state]
                else self._append(state, word)
            )

    def window_states(self, item: list[int], width: int) -> Iterator[int]:
        """The state of each run of ``width`` words of an item that was added."""
        state = 0
        for seen, word in enumerate(item, start=1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if seen >= width:
                yield state

    def _append(self, state: int, word: int) -> int:
        new = self._new_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._exact_child(state, word)
        return new

    def _exact_child(self, state: int, word: int) -> int:
        """The state whose longest run is this state's and the word. It is split off a longer one if need be."""
        child = self.edges[state][word]
        if self.lengths[child] == self.lengths[state] + 1:
            return child
        clone = self._new_state(
            dict(self.edges[child]), self.links[child], self.lengths[state] + 1
        )
        self.links[child] = clone
        while state >= 0 and self.edges[state].get(word) == child:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1


@dataclass(frozen=True)
class SuffixAutomaton:
    """The finished automaton in flat arrays. Each ``*_offsets`` divides the arrays that follow it."""

    word_offsets: np.ndarray
    word_bytes: np.ndarray
    name_offsets: np.ndarray
    name_bytes: np.ndarray
    # Per state: its suffix link, its length, and the longest window in it or along its suffix links, or -1.
    links: np.ndarray
    lengths: np.ndarray
    first_marks: np.ndarray
    edge_offsets: np.ndarray
    edge_words: np.ndarray
    edge_targets: np.ndarray
    # Per mark: the length of its window, the next shorter window that ends with it, and the items that have it.
    mark_widths: np.ndarray
    next_marks: np.ndarray
    item_offsets: np.ndarray
    mark_items: np.ndarray

    @classmethod
    def build(
        cls, items: TokenizedTexts, names: pa.Array, window: int, coverage: float
    ) -> "SuffixAutomaton":
        """An item's windows have ``window`` words, or the share ``coverage`` of its words if that is less."""
        sequences = [
            items.ids[start:end].tolist() for start, end in pairwise(items.offsets)
        ]
        builder = _AutomatonBuilder()
        for item in sequences:
            builder.add(item)
        windows = defaultdict(lambda: defaultdict(list))
        for number, item in enumerate(sequences):
            width = min(window, math.ceil(round(coverage * len(item), 9)))
            for state in set(builder.window_states(item, width)):
                windows[state][width].append(number)

        first_marks = [-1] * len(builder.links)
        widths = []
        next_marks = []
        holders = []
        for state in sorted(
            range(1, len(first_marks)), key=builder.lengths.__getitem__
        ):
            first_marks[state] = first_marks[builder.links[state]]
            for width, numbers in sorted(windows.pop(state, {}).items()):
                next_marks.append(first_marks[state])
                first_marks[state] = len(widths)
                widths.append(width)
                holders.append(numbers)

        (word_bytes, word_offsets), (name_bytes, name_offsets) = to_utf8_buffer(
            items.vocabulary
        ), to_utf8_buffer(names)
        return cls(
            word_offsets=word_offsets,
            word_bytes=np.frombuffer(word_bytes, np.uint8),
            name_offsets=name_offsets,
            name_bytes=np.frombuffer(name_bytes, np.uint8),
            links=np.array(builder.links, np.int32),
            lengths=np.array(builder.lengths, np.int32),
            first_marks=np.array(first_marks, np.int32),
            edge_offsets=lengths_to_offsets(
                np.fromiter(map(len, builder.edges), np.int64)
            ),
            edge_words=np.fromiter(
                chain.from_iterable(map(sorted, builder.edges)), np.int32
            ),
            edge_targets=np.fromiter(
                (edges[word] for edges in builder.edges for word in sorted(edges)),
                np.int32,
            ),
            mark_widths=np.array(widths, np.int32),
            next_marks=np.array(next_marks, np.int32),
            item_offsets=lengths_to_offsets(np.fromiter(map(len, holders), np.int64)),
            mark_items=np.fromiter(chain.from_iterable(holders), np.int32),
        )

    @classmethod
    def load(cls, file: BinaryIO) -> "SuffixAutomaton":
        return cls(*(np.load(file) for _ in fields(cls)))

    def save(self, file: BinaryIO) -> None:
        for field in fields(self):
            np.save(file, getattr(self, field.name))

    def find(self, texts: TokenizedTexts, hit: np.ndarray) -> dict[int, list[str]]:
        """Set ``hit`` for each word inside an occurrence of a window, and name the items found in each text."""
        known = pc.index_in(
            texts.vocabulary, binary_array(self.word_bytes, self.word_offsets)
        )
        ids = known.fill_null(-1).to_numpy().astype(np.int64)[texts.ids]
        starts, ends = self._promising_runs(ids, texts.offsets)
        owners = np.searchsorted(texts.offsets, starts, side="right") - 1
        marks = defaultdict(set)
        for owner, start, end in zip(owners.tolist(), starts.tolist(), ends.tolist()):
            for stop, width, mark in self._stream(ids[start:end].tolist()):
                hit[start + stop - width : start + stop] = True
                marks[owner].add(mark)
        return {owner: self._items_with(found) for owner, found in marks.items()}

    def _promising_runs(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The stretches worth streaming: no match crosses two words that follow each other in no item."""
        if not len(self.mark_widths):
            return offsets[:0], offsets[:0]
        seconds = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0)) + 1
        unseen = self._word_pairs.get_indexer(ids[seconds - 1] << 32 | ids[seconds]) < 0
        starts, ends = run_bounds(ids >= 0, np.concatenate([offsets, seconds[unseen]]))
        long_enough = ends - starts >= self.mark_widths.min()
        return starts[long_enough], ends[long_enough]

    @cached_property
    def _word_pairs(self) -> pd.Index:
        """Every path of two words from the start. All edges into one state carry the same word."""
        entered_by = np.full(len(self.links), -1, np.int64)
        entered_by[self.edge_targets[: self.edge_offsets[1]]] = self.edge_words[
            : self.edge_offsets[1]
        ]
        firsts = np.repeat(entered_by, np.diff(self.edge_offsets))
        return pd.Index((firsts << 32 | self.edge_words)[firsts >= 0])

    def _stream(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """The end, width and mark of each window in a run of words, all of which occur in some item."""
        offsets, labels, targets = map(
            memoryview, (self.edge_offsets, self.edge_words, self.edge_targets)
        )
        links, lengths, first_marks = map(
            memoryview, (self.links, self.lengths, self.first_marks)
        )
        widths = memoryview(self.mark_widths)
        next_marks = memoryview(self.next_marks)
        state = length = 0
        for stop, word in enumerate(words, start=1):
            while True:
                edge = bisect_left(labels, word, offsets[state], offsets[state + 1])
                if edge < offsets[state + 1] and labels[edge] == word:
                    break
                state = links[state]
                length = lengths[state]
            state, length = targets[edge], length + 1
            mark = first_marks[state]
            while mark >= 0:
                if widths[mark] <= length:
                    yield stop, widths[mark], mark
                mark = next_marks[mark]

    def _items_with(self, marks: set[int]) -> list[str]:
        holders = [
            self.mark_items[self.item_offsets[mark] : self.item_offsets[mark + 1]]
            for mark in marks
        ]
        names = binary_array(self.name_bytes, self.name_offsets).take(
            np.unique(np.concatenate(holders))
        )
        return [name.decode() for name in names.to_pylist()]
