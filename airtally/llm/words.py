"""Vectorized 64-bit hashing of words and shingles over batches of text.

Words are delimited by ASCII whitespace, and only ASCII letters are lowercased before hashing.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    counts_to_offsets,
    mix64,
    sliding_uint64_view,
    counts_to_run_ids,
    concat_ranges,
    find_run_starts,
    sum_runs,
)

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}{string.whitespace}".encode(),
    f"{string.ascii_lowercase}{' ' * len(string.whitespace)}".encode(),
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored contiguously in `hashes`, each sorted in ascending order."""

    hashes: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, for testing set equality."""
        offsets = counts_to_offsets(self.sizes)
        return np.stack(
            [sum_runs(hashes, offsets) for hashes in (self.hashes, mix64(self.hashes))],
            1,
        )


class Words:
    """A flat word index over a batch of texts. Text `i` has `counts[i]` words from `firsts[i]`."""

    def __init__(self, texts: pa.Array):
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        self._raw = b"\n".join([b"", *encoded_texts, b" " * 8])
        self._text_starts = 1 + counts_to_offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        normalized = self._raw.translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        offsets = np.searchsorted(self._starts, self._text_starts)
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)

        # Polynomial rolling hash: prefix sums give the hash of any word span in constant time.
        hashes = _hash_words(normalized, self._starts, self._ends - self._starts)
        self._sums = np.cumsum(
            np.append(np.uint64(0), hashes * _compute_powers(_HASH_BASE, len(hashes)))
        )
        self._unshift = _compute_powers(_HASH_BASE_INVERSE, len(hashes))

    def __len__(self) -> int:
        return len(self._starts)

    def hash_runs(
        self, span_starts: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return one hash per word span."""
        return mix64(
            (self._sums[span_starts + counts] - self._sums[span_starts])
            * self._unshift[span_starts]
        )

    def locate(
        self, span_starts: np.ndarray, counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word span's text index and its start and end byte offsets in that text."""
        text_idx = np.searchsorted(self.firsts, span_starts, "right") - 1
        text_starts = self._text_starts[text_idx]
        return (
            text_idx,
            self._starts[span_starts] - text_starts,
            self._ends[span_starts + counts - 1] - text_starts,
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - width + 1, 0))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the word count of each line."""
        newlines = np.flatnonzero(np.frombuffer(self._raw, np.uint8) == ord("\n"))
        offsets = np.searchsorted(self._starts, newlines)
        return offsets[:-1], np.diff(offsets)

    def shingle_sets(
        self, span_starts: np.ndarray, counts: np.ndarray, width: int
    ) -> ShingleSets:
        """Return each span's distinct shingles. A non-empty span shorter than `width` yields one."""
        widths = np.minimum(counts, width)
        shingle_counts = np.where(counts > 0, counts - widths + 1, 0)
        span_ids = counts_to_run_ids(shingle_counts)
        hashes = self.hash_runs(
            concat_ranges(span_starts, shingle_counts), widths[span_ids]
        )
        for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        distinct = find_run_starts(span_ids, hashes)
        return ShingleSets(
            hashes[distinct], np.bincount(span_ids[distinct], minlength=len(counts))
        )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the shingle set of each full text."""
    words = Words(texts)
    return words.shingle_sets(words.firsts, words.counts, width)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte blocks. Most words fit in the first block."""
    view = sliding_uint64_view(data)
    hashes = mix64(
        view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_block_counts)
    byte_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        view[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_word_idx] += sum_runs(
        mix64(mix64(blocks) + byte_offsets.astype(np.uint64)),
        counts_to_offsets(extra_block_counts),
    )
    return mix64(hashes)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
