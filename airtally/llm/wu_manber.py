"""Wu-Manber (1994) multi-pattern matching over bytes."""

from collections.abc import Iterator

import numpy as np

from airtally.llm.arrays import sliding_uint64_view

# Blocks are read as 8 bytes, so every buffer must end with this padding, which is never matched.
PADDING = b"\n" * 8

_LANE_BYTES = 384
_MAX_PREFIX_BYTES = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """Patterns stored as spans of one padded buffer, so overlapping patterns share memory.

    The maximum shift is bounded by the shortest pattern. Patterns are therefore grouped into
    power-of-two length classes, so a few short ones do not slow down the search for the rest.
    """

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts
        self._ends = ends
        lengths = np.minimum(ends - starts, _MAX_PREFIX_BYTES)
        length_classes = np.frexp(lengths)[1]
        groups = (
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        )
        self._tables = [
            _SearchTables(source, ids, starts[ids], lengths[ids].min())
            for ids in groups
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start position and pattern id of every match in a padded text."""
        for tables in self._tables:
            for position, pattern_ids in tables.candidates(text):
                for pattern_id in pattern_ids:
                    pattern = self._source[
                        self._starts[pattern_id] : self._ends[pattern_id]
                    ]
                    if text.startswith(pattern, position):
                        yield position, pattern_id


class _SearchTables:
    """The shift table and suffix hash buckets built from the first `prefix` bytes of each pattern."""

    def __init__(
        self, source: bytes, pattern_ids: np.ndarray, starts: np.ndarray, prefix: int
    ):
        self._prefix = int(prefix)
        block_size = min(8, (self._prefix + 1) // 2)
        self._mask = np.uint64((1 << 8 * block_size) - 1)
        self._reach = self._prefix - block_size
        self._slot_bits = min(max((128 * len(pattern_ids)).bit_length(), 12), 25)

        view = sliding_uint64_view(source)
        self._shifts = np.full(1 << self._slot_bits, self._reach + 1, np.uint8)
        for offset in range(self._reach + 1):
            self._shifts[self._hash(view, starts + offset, self._slot_bits)] = (
                self._reach - offset
            )

        keys = self._bucket_keys(view, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order].astype(np.int32)

    def candidates(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield zero-shift positions with the ids of patterns whose first and last block hashes match.

        The text is split into lanes with one cursor each, and all cursors advance in a single
        vectorized step.
        """
        view = sliding_uint64_view(text)
        limit = len(text) - len(PADDING) - self._prefix + 1
        cursors = np.arange(0, limit, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, limit)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(view, cursors + self._reach, self._slot_bits)
            ]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]

        positions = np.concatenate(positions)
        keys = self._bucket_keys(view, positions)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        for i in np.flatnonzero(bucket_ends > bucket_starts):
            yield int(positions[i]), self._patterns[
                bucket_starts[i] : bucket_ends[i]
            ].tolist()

    def _bucket_keys(self, view: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys from the last block's hash (the bucket) and the first's (the order within it)."""
        return self._hash(view, starts + self._reach, 31) << 32 | self._hash(
            view, starts, 32
        )

    def _hash(
        self, view: np.ndarray, positions: np.ndarray, num_bits: int
    ) -> np.ndarray:
        return (
            (view[positions] & self._mask) * _HASH_MULTIPLIER >> (64 - num_bits)
        ).view(np.int64)
