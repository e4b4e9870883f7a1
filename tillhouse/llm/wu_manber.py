"""Vectorized multi-pattern search over bytes.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The text is split into
segments whose windows advance in lockstep, so each shift is one numpy operation over all segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tillhouse.llm.arrays import mix64
from tillhouse.llm.words import LOW_BYTE_MASKS, grams

_SLOT_BITS = 22
_SEGMENT_BYTES = 256
_MAX_WINDOW_BYTES = 63


class PatternSet:
    """A searchable set of patterns, each at least three bytes long.

    The maximum shift is bounded by the length of the shortest pattern. Patterns are therefore
    grouped by similar length, so that one short pattern doesn't slow down the whole search.
    """

    def __init__(self, patterns: Iterable[bytes]):
        length_groups: dict[int, list[bytes]] = {}
        for pattern in patterns:
            length_groups.setdefault(
                min(len(pattern), _MAX_WINDOW_BYTES).bit_length(), []
            ).append(pattern)
        self._classes = [_SearchTables(group) for group in length_groups.values()]

    def occurrences(self, data: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield (start offset, pattern) for every match, including overlapping matches."""
        text, ngrams = data.tobytes(), grams(data, 8)
        for tables in self._classes:
            for start, pattern in tables.candidates(ngrams):
                if text.startswith(pattern, start):
                    yield start, pattern


class _SearchTables:
    """The shift table and hash buckets for the first `window` bytes of a group of patterns."""

    def __init__(self, patterns: list[bytes]):
        self.window = min(_MAX_WINDOW_BYTES, min(map(len, patterns)))
        self.block = min(8, max(3, self.window // 2))
        self.last_block = self.window - self.block
        prefixes = b"".join(pattern[: self.window] for pattern in patterns)
        ngrams = grams(np.frombuffer(prefixes, np.uint8), 8)
        starts = np.arange(len(patterns)) * self.window

        # Minimum shift before a pattern can match, indexed by the hash of the window's last block.
        self.shifts = np.full(2**_SLOT_BITS, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(ngrams[starts + offset])] = self.last_block - offset

        keys = self._keys(ngrams, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = [patterns[i] for i in order]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (mix64(blocks & LOW_BYTE_MASKS[self.block]) >> (64 - _SLOT_BITS)).view(
            np.int64
        )

    def _keys(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's last-block hash (its bucket) and first-block hash into a lookup key."""
        bucket = self._slots(ngrams[starts + self.last_block])
        return bucket << _SLOT_BITS | self._slots(ngrams[starts])

    def candidates(self, ngrams: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield (start offset, pattern) for each zero-shift window and pattern with the same key."""
        starts = self._stops(ngrams)
        keys = self._keys(ngrams, starts)
        lower_bounds = self.keys.searchsorted(keys)
        has_match = self.keys.take(lower_bounds, mode="clip") == keys
        upper_bounds = self.keys.searchsorted(keys[has_match], "right")
        for start, low, high in zip(
            starts[has_match].tolist(), lower_bounds[has_match], upper_bounds
        ):
            for pattern in self.patterns[low:high]:
                yield start, pattern

    def _stops(self, ngrams: np.ndarray) -> np.ndarray:
        end = len(ngrams) - self.window + 1
        starts = np.arange(0, end, _SEGMENT_BYTES)
        limits = np.minimum(starts + _SEGMENT_BYTES, end)
        candidate_starts = [starts[:0]]
        while len(starts):
            shifts = self.shifts[self._slots(ngrams[starts + self.last_block])]
            candidate_starts.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            is_active = starts < limits
            starts = starts[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_starts)
