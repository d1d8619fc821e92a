"""Encoding with a ready-made tokenizer, for use inside tasks."""

import os
from itertools import islice, pairwise, repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from afterbill.llm.words import (
    binary_array,
    byte_table,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_FRAGMENTS_PER_BATCH = 64
# First bytes of characters that are certainly not white space: printable ASCII, and UTF-8 lead bytes
# other than those under which Unicode has spaces.
_VISIBLE_BYTE_TABLE = byte_table(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER_BYTE_TABLE = byte_table(rb"[A-Za-z]")
_PROBE_TEXT = "It's one,  two.three. 4,5 \t\n six  \n\nÉté (中文) x... end "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Texts are cut where the tokenizer would cut them anyway, so that a fragment that recurs is encoded
    only once. A tokenizer whose ids those cuts would change on a probe is given whole texts instead.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._entries: dict[bytes, int] = {}
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)
        self._key_bytes = 0
        self._may_cut = True
        whole = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == whole

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between them. A null text has just the end id."""
        while (
            self._key_bytes + self._ids.nbytes + _BYTES_PER_ENTRY * len(self._entries)
            > _CACHE_BYTES
        ):
            self._halve_cache()
        data, offsets = to_utf8_buffer(texts)
        cuts = _fragment_starts(data, offsets) if self._may_cut else np.unique(offsets)
        fragments = binary_array(data, cuts).dictionary_encode()
        entries = self._entries_of(fragments.dictionary)
        starts = self._offsets[entries]
        in_order = fragments.indices.to_numpy()
        lengths = (self._offsets[entries + 1] - starts)[in_order]
        bounds = lengths_to_offsets(lengths)[np.searchsorted(cuts, offsets)]
        ids = np.insert(
            self._ids[concat_ranges(starts[in_order], lengths)],
            bounds[1:],
            self._end_id,
        )
        return ids, bounds + np.arange(len(bounds))

    def _halve_cache(self) -> None:
        """Keep the fragments that came first, as the common ones do."""
        kept = len(self._entries) // 2
        self._entries = dict(islice(self._entries.items(), kept))
        self._ids, self._offsets = (
            self._ids[: self._offsets[kept]],
            self._offsets[: kept + 1],
        )
        self._key_bytes = sum(map(len, self._entries))

    def _entries_of(self, fragments: pa.Array) -> np.ndarray:
        """The place of each distinct fragment in the cache, to which new ones are added."""
        keys = fragments.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, keys, repeat(-1)), np.int64, len(keys)
        )
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self._entries) + np.arange(len(new))
        self._entries.update(zip(keys[new], entries[new].tolist()))

        data, offsets = to_utf8_buffer(fragments.take(new))
        ids, bounds = self._encode_each(data, offsets)
        self._offsets = np.concatenate([self._offsets, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])
        self._key_bytes += len(data)
        return entries

    def _encode_each(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of fragments that lie end to end, and the offsets between them.

        A fragment that starts a word gets the same ids whatever stands before it. So several go through
        the tokenizer as one text, which halves the cost, and the places of the tokens tell them apart again.
        """
        joins = _word_starts(data)[offsets] & self._may_cut
        joins[::_FRAGMENTS_PER_BATCH] = False
        firsts = np.flatnonzero(~joins)
        characters = lengths_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            offsets
        ]
        ids, places, counts = [], [], []
        for start, end in pairwise(offsets[firsts].tolist()):
            encoded = self._tokenizer.encode(
                data[start:end].decode(), add_special_tokens=False
            )
            ids += encoded.ids
            places += map(itemgetter(0), encoded.offsets)
            counts.append(len(encoded))
        origins, lengths = (
            np.repeat(each, counts)
            for each in (characters[firsts[:-1]], np.diff(characters[firsts]))
        )
        # A token of white space can have its place trimmed to the very end of its text.
        places = origins + np.minimum(np.array(places, np.int64), lengths - 1)
        return np.array(ids, "<u4"), np.searchsorted(places, characters)


def _word_starts(data: bytes) -> np.ndarray:
    """For each offset, the end included, whether a space and then a visible character follow."""
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & np.frombuffer(
        data.translate(_VISIBLE_BYTE_TABLE), bool
    )[1:]
    return starts


def _fragment_starts(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Cut between texts, before the space that leads a word, and before a stop or comma after a letter."""
    codes = np.frombuffer(data, np.uint8)
    letter = np.frombuffer(data.translate(_LETTER_BYTE_TABLE), bool)
    cut = _word_starts(data)
    cut[1:-1] |= letter[:-1] & ((codes[1:] == ord(".")) | (codes[1:] == ord(",")))
    cut[offsets] = True
    return np.flatnonzero(cut)
