"""Search texts for many word sequences at once (Wu and Manber, "A fast algorithm for multi-pattern
searching", 1994). The symbols are words, and a block is the last few words of the search window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from tablesieve.llm.arrays import iter_batch_bounds, changes, concat_ranges
from tablesieve.llm.words import Words, hash_windows_at

_BLOCK_WORDS = 3

# The text is scanned in lanes of this many words. All lanes advance together in one vectorised NumPy step.
_LANE_WORDS = 128
_COMPARISON_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class PatternTable:
    """An index of distinct patterns, each a sequence of ``length`` consecutive words in ``source``.

    ``shifts`` maps a block hash to how far the window can advance without missing a match. ``keys``
    sorts the patterns into buckets by the hash of their suffix block, and within a bucket by the hash of
    their prefix. Pattern ``p`` occurs in ``source`` at positions ``places[offsets[p]:offsets[p + 1]]``.
    """

    source: Words
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, source: Words, starts: np.ndarray, length: int) -> "PatternTable":
        """Build the table for the patterns of ``length`` words that begin at ``starts``."""
        block_size = _get_block_size(length)
        shifts = np.full(64 * len(starts), length - block_size + 1, np.uint8)
        for offset in range(length - block_size + 1):
            shifts[
                hash_windows_at(source.hashes, starts + offset, block_size)
                % len(shifts)
            ] = (length - block_size - offset)

        keys = _bucket_keys(source, starts, length)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        is_new = changes(keys)
        tie_indices = np.flatnonzero(~is_new)
        is_new[tie_indices] = ~_words_equal(
            source, starts[tie_indices], source, starts[tie_indices - 1], length
        )
        return cls(
            source,
            length,
            shifts,
            keys[is_new],
            starts,
            np.append(np.flatnonzero(is_new), len(starts)),
        )

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start word indices, pattern indices). Matches never span texts."""
        starts = self._stops(words.hashes)
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        starts = starts[starts + self.length <= text_ends]
        keys = _bucket_keys(words, starts, self.length)
        lower_bounds = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - lower_bounds
        for low, high in iter_batch_bounds(counts, _COMPARISON_BATCH_SIZE):
            candidates = np.repeat(starts[low:high], counts[low:high])
            patterns = concat_ranges(lower_bounds[low:high], counts[low:high])
            is_match = _words_equal(
                words,
                candidates,
                self.source,
                self.places[self.offsets[patterns]],
                self.length,
            )
            yield candidates[is_match], patterns[is_match]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate window starts that the shift table does not rule out."""
        block_size = _get_block_size(self.length)
        n_starts = len(hashes) - self.length + 1
        starts = np.arange(0, n_starts, _LANE_WORDS)
        lane_ends = np.minimum(starts + _LANE_WORDS, n_starts)
        candidates = [starts[:0]]
        while len(starts):
            shift = self.shifts[
                hash_windows_at(hashes, starts + (self.length - block_size), block_size)
                % len(self.shifts)
            ]
            candidates.append(starts[shift == 0])
            starts = starts + np.maximum(shift, 1)
            is_active = starts < lane_ends
            starts = starts[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)


def _get_block_size(length: int) -> int:
    return min(_BLOCK_WORDS, (length + 1) // 2)


def _bucket_keys(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    prefix_length = length - _get_block_size(length)
    suffix_hash = hash_windows_at(
        words.hashes, starts + prefix_length, length - prefix_length
    )
    return (suffix_hash << 32) | (
        hash_windows_at(words.hashes, starts, prefix_length) >> 32
    )


def _words_equal(
    left: Words,
    left_starts: np.ndarray,
    right: Words,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compare paired sequences of ``length`` words for byte-for-byte equality."""
    is_equal = np.empty(len(left_starts), np.bool_)
    for batch_start in range(0, len(is_equal), _COMPARISON_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COMPARISON_BATCH_SIZE)
        left_words, right_words = (
            words.spelled((starts[batch, None] + np.arange(length)).ravel())
            for words, starts in ((left, left_starts), (right, right_starts))
        )
        is_equal[batch] = (
            pc.equal(left_words, right_words)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, length)
            .all(axis=1)
        )
    return is_equal
