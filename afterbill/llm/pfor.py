"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Values are split into blocks of 256. Each block's minimum is subtracted, and the residuals are bit-packed at
the width required by a chosen percentile. Residuals that do not fit keep their low bits in place, and
their high bits go to an exception list. All numbers are little-endian, and the sections are, in order:

    header       u32 value count, u32 bit width of the exceptions' high bits
    minima       u32 per block
    word index   u32 per block plus an end offset: start of its packed words, which also gives its bit width
    patch index  u32 per block plus an end offset: start of its exceptions
    words        8 * width u32 per block, packed least significant bit first
    high bits    for all exceptions, packed like the words and padded to groups of 32
    positions    u8 per exception: its index within its block
"""

import struct

import numpy as np

from afterbill.llm.words import lengths_to_offsets

BLOCK_SIZE = 256

_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# A group of this size packs into a whole number of 32-bit words at any bit width.
_GROUP_SIZE = 32
_GROUPS_PER_BLOCK = BLOCK_SIZE // _GROUP_SIZE


def encode(values: np.ndarray, percentile: int = 90) -> bytes:
    """Encode values so that at least ``percentile`` percent of each block fits without exceptions."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    blocks = _pad_and_reshape(values.astype("<u4"), BLOCK_SIZE)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    widths = _bit_lengths(
        np.sort(blocks, axis=1)[:, (BLOCK_SIZE * percentile - 1) // 100]
    )

    low_masks = ((1 << widths) - 1).astype("<u4")[:, None]
    exception_blocks, positions = np.divmod(
        np.flatnonzero(blocks > low_masks), BLOCK_SIZE
    )
    high_bits = (
        blocks[exception_blocks, positions] >> widths[exception_blocks]
    ).astype("<u4")
    high_width = int(high_bits.max(initial=0)).bit_length()
    blocks &= low_masks

    word_index = lengths_to_offsets(widths * _GROUPS_PER_BLOCK)
    patch_index = np.searchsorted(exception_blocks, np.arange(len(blocks) + 1))
    words = np.zeros(word_index[-1], "<u4")
    for width in np.unique(widths).tolist():
        block_indices = np.flatnonzero(widths == width)
        words[_word_indices(word_index[block_indices], width)] = _pack(
            blocks[block_indices].reshape(-1, _GROUP_SIZE), width
        )
    sections = [
        minima,
        word_index,
        patch_index,
        words,
        _pack(_pad_and_reshape(high_bits, _GROUP_SIZE), high_width),
    ]
    body = b"".join(section.astype("<u4").tobytes() for section in sections)
    return (
        struct.pack(_HEADER_FORMAT, len(values), high_width)
        + body
        + positions.astype(np.uint8).tobytes()
    )


def decode(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start:stop]``, using the index to unpack only the blocks that contain them."""
    count, high_width = struct.unpack_from(_HEADER_FORMAT, data)
    start, stop, _ = slice(start, stop).indices(count)
    if stop <= start:
        return np.zeros(0, "<u4")
    n_blocks = -(-count // BLOCK_SIZE)
    body = np.frombuffer(data, "<u4", (len(data) - _HEADER_BYTES) // 4, _HEADER_BYTES)
    minima, word_index, patch_index, words = np.split(
        body, np.cumsum([n_blocks, n_blocks + 1, n_blocks + 1])
    )
    high_words = words[word_index[-1] :]
    positions = np.frombuffer(data, np.uint8)[len(data) - int(patch_index[-1]) :]

    first_block = start // BLOCK_SIZE
    end_block = -(-stop // BLOCK_SIZE)
    word_index, patch_index = (
        index[first_block : end_block + 1].astype(np.int64)
        for index in (word_index, patch_index)
    )
    widths = np.diff(word_index) // _GROUPS_PER_BLOCK
    blocks = np.empty((end_block - first_block, BLOCK_SIZE), "<u4")
    for width in np.unique(widths).tolist():
        block_indices = np.flatnonzero(widths == width)
        packed = words[_word_indices(word_index[block_indices], width)]
        blocks[block_indices] = _unpack(
            packed, len(block_indices) * _GROUPS_PER_BLOCK, width
        ).reshape(-1, BLOCK_SIZE)

    exception_indices = np.arange(patch_index[0], patch_index[-1])
    first_group = patch_index[0] // _GROUP_SIZE
    end_group = -(-patch_index[-1] // _GROUP_SIZE)
    high_bits = _unpack(
        high_words[first_group * high_width : end_group * high_width],
        end_group - first_group,
        high_width,
    )
    exception_blocks = np.repeat(np.arange(len(blocks)), np.diff(patch_index))
    blocks[exception_blocks, positions[exception_indices]] |= (
        high_bits[exception_indices - first_group * _GROUP_SIZE]
        << widths[exception_blocks]
    ).astype("<u4")
    blocks += minima[first_block:end_block, None]
    return blocks.ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]


def _pad_and_reshape(values: np.ndarray, length: int) -> np.ndarray:
    """Reshape into rows of ``length`` values, padding the last row with the final value."""
    return np.concatenate(
        [values, np.repeat(values[-1:], -len(values) % length)]
    ).reshape(-1, length)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return (starts[:, None] + np.arange(width * _GROUPS_PER_BLOCK)).ravel()


def _pack(groups: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words."""
    words = np.zeros((width + 1, len(groups)), "<u4")
    for position, values in enumerate(np.ascontiguousarray(groups.T)):
        word, shift = divmod(position * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words[:width].T.ravel()


def _unpack(packed: np.ndarray, n_groups: int, width: int) -> np.ndarray:
    values = np.zeros((_GROUP_SIZE, n_groups), "<u4")
    words = np.ascontiguousarray(packed.reshape(n_groups, width).T)
    for position in range(_GROUP_SIZE if width else 0):
        word, shift = divmod(position * width, 32)
        values[position] = words[word] >> shift
        if shift + width > 32:
            values[position] |= words[word + 1] << (32 - shift)
    return (values & np.uint32((1 << width) - 1)).T.ravel()
