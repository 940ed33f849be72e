"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word has a selector in its top four bits that sets how many values are packed into the other 60.
Words never span block boundaries, so any contiguous range of blocks can be decoded from their offsets alone.

Each id is stored as id + 1. Ids too large to pack four per word are escaped to avoid increasing the bit width of
adjacent values: the slot is set to 0, and ``id - ESCAPE_THRESHOLD`` is appended after the block's last slot.
"""

from typing import NamedTuple

import numpy as np

from tablesieve.llm.arrays import concat_ranges, to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

ESCAPE_THRESHOLD = 2**15 - 1
IDS_PER_BLOCK = 1024

# Maps the number of values remaining in a block to the densest selector that packs at most that many.
_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(
    -SELECTOR_COUNTS, -np.arange(SELECTOR_COUNTS[0] + 1)
)


class PackedBlocks(NamedTuple):
    """Packed 64-bit words, with each block's start offset in the word and id arrays."""

    words: np.ndarray
    word_offsets: np.ndarray
    id_offsets: np.ndarray


def encode(ids: np.ndarray, block_size: int = IDS_PER_BLOCK) -> PackedBlocks:
    """Encode unsigned 32-bit ids as Simple-8b blocks."""
    id_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    escaped_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    slots = ids + np.uint32(1)
    slots[escaped_indices] = 0
    values = np.insert(
        slots,
        id_offsets[escaped_indices // block_size + 1],
        ids[escaped_indices] - ESCAPE_THRESHOLD,
    )
    return PackedBlocks(
        *_pack(values, id_offsets + np.searchsorted(escaped_indices, id_offsets)),
        id_offsets
    )


def decode(blocks: PackedBlocks) -> np.ndarray:
    """Decode consecutive blocks into ids. The block offsets need not start at 0."""
    values, value_offsets = _unpack(blocks.words)
    block_offsets = value_offsets[blocks.word_offsets - blocks.word_offsets[0]]
    overflow_starts = block_offsets[:-1] + np.diff(blocks.id_offsets)
    overflow_indices = concat_ranges(
        overflow_starts, block_offsets[1:] - overflow_starts
    )
    slots = np.delete(values, overflow_indices)
    ids = slots - np.uint32(1)
    ids[slots == 0] = values[overflow_indices] + np.uint32(ESCAPE_THRESHOLD)
    return ids


def _pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into words. Vectorized across blocks, advancing each by one word per iteration."""
    selectors = _choose_selectors(values)
    is_word_start = np.zeros(len(values), np.bool_)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        chosen_selectors = np.maximum(
            selectors[positions],
            _DENSEST_SELECTOR_BY_COUNT[
                np.minimum(ends - positions, SELECTOR_COUNTS[0])
            ],
        )
        selectors[positions], is_word_start[positions] = chosen_selectors, True
        positions = positions + SELECTOR_COUNTS[chosen_selectors]
        has_remaining = positions < ends
        positions = positions[has_remaining]
        ends = ends[has_remaining]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        start_offsets = word_starts[word_indices]
        bit_width = SELECTOR_BIT_WIDTHS[selector]
        packed = np.full(len(word_indices), int(selector) << 60, np.uint64)
        for slot in range(SELECTOR_COUNTS[selector] if bit_width else 0):
            packed |= values[slot:][start_offsets].astype(np.uint64) << (
                slot * bit_width
            )
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, block_offsets)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the densest selector whose bit width fits the values of a word starting there."""
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    used_bits = values
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        step = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        used_bits = used_bits[:-step] | used_bits[step:]
        fits = used_bits < 2 ** SELECTOR_BIT_WIDTHS[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and the offset of each word's first value."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        start_offsets = offsets[word_indices]
        bit_width = SELECTOR_BIT_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector] if bit_width else 0):
            values[slot:][start_offsets] = (packed >> (slot * bit_width)) & (
                2**bit_width - 1
            )
    return values, offsets
