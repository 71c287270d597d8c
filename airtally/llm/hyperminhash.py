"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored in 16 bits.

A hash's top bits select its bucket. Each register encodes the remaining bits of the bucket's
minimum hash as the leading zero count plus one, followed by the ten bits after the first 1. An
empty bucket has register 0.
"""

import math

import numpy as np

from airtally.llm.arrays import mix64, counts_to_run_ids, find_run_starts
from airtally.llm.words import ShingleSets

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Margin allowed below the threshold before a pair is pruned, in standard deviations plus
# registers. The register term matters for small sets.
_MARGIN_STDDEVS = 5
_MARGIN_REGISTERS = 3

# Column b lists the source buckets used to fill empty bucket b, in probe order.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS)).reshape(NUM_BUCKETS, NUM_BUCKETS),
    axis=0,
)


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute a sketch for each shingle set, one per row."""
    set_ids = counts_to_run_ids(shingle_sets.sizes)
    buckets = shingle_sets.hashes >> (64 - BUCKET_BITS)
    min_positions = find_run_starts(set_ids, buckets)
    fraction, exponent = np.frexp(
        ((shingle_sets.hashes[min_positions] << BUCKET_BITS) >> 11) | 1
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(shingle_sets.sizes), NUM_BUCKETS), np.uint16)
    registers[set_ids[min_positions], buckets[min_positions]] = (
        54 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket with a non-empty bucket's register and index, for LSH banding.

    Otherwise all short texts would collide on their empty bands. Every sketch uses the same probe
    order, so the probability that two values match still equals the Jaccard similarity.
    """
    tagged = np.where(
        registers > 0, np.arange(NUM_BUCKETS, dtype=np.uint32) << 16 | registers, 0
    )
    dense = tagged.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = tagged[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, and the values that round to the same register
    as `x` span `x / (2 ln 2) / 2 ** MANTISSA_BITS` on average. The result is the integral over `x`.
    """
    left_rate = left_size / NUM_BUCKETS
    right_rate = right_size / NUM_BUCKETS
    rate = left_rate + right_rate
    overlap = left_rate * right_rate / rate**2 * (1 - np.exp(-rate) * (1 + rate))
    return NUM_BUCKETS * overlap / (2 * math.log(2)) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity of each pair of non-empty sketches."""
    num_matches = np.count_nonzero((left == right) & (left > 0), axis=1)
    num_filled = np.count_nonzero(left | right, axis=1)
    return (num_matches - expected_collisions(left_size, right_size)) / num_filled


def jaccard_lower_bound(
    threshold: float, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the estimate cutoff with a false negative rate near 1e-6 at similarity `threshold`."""
    union_size = (left_size + right_size) / (1 + threshold)
    expected_filled = -NUM_BUCKETS * np.expm1(-union_size / NUM_BUCKETS)
    stddev = np.sqrt(
        threshold
        * (1 - threshold)
        / expected_filled
        * (1 - expected_filled / union_size)
    )
    return threshold - _MARGIN_STDDEVS * stddev - _MARGIN_REGISTERS / expected_filled
