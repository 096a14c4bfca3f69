"""HyperMinHash sketches of word shingles (Yu and Weber, 2020).

The top bits of a shingle's hash select a bucket. Each bucket's minimum hash is stored in a 16-bit
register as a leading-zero count and a mantissa, like a small floating-point number. The fraction of
matching registers estimates Jaccard similarity, after correcting for collisions caused by this rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfcast.llm.batches import distinct

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
EMPTY_REGISTER = 0
REGISTER_DTYPE = np.dtype("<u2")
# Maximum false negative rate of LSH banding at the similarity threshold. The rate falls steeply above it.
MAX_MISS_RATE = 1e-5
# Pairs estimated up to this many standard deviations below the threshold are still verified.
ESTIMATE_MARGIN = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_IDS = np.arange(BUCKETS, dtype=np.uint64)
_RANDOM = np.random.default_rng(0)
_DENSIFICATION_ORDER = _RANDOM.permuted(
    np.tile(np.arange(BUCKETS, dtype=np.uint8)[:, None], BUCKETS), axis=0
)
_BAND_MULTIPLIERS = _RANDOM.integers(1 << 64, size=BUCKETS, dtype=np.uint64) | 1
_LEVELS = 0.5 ** np.arange(1, 33)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def get_shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``shingle_size`` words. Shorter texts give one shingle, or none if they have no words."""
    words = split_words(text)
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of ``get_shingles(text, shingle_size)``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, split_words(text)), np.uint64)
    n_shingles = min(len(word_hashes), max(1, len(word_hashes) - shingle_size + 1))
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        hashes += word_hashes[offset : offset + n_shingles]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return distinct(hashes)


def compute_sketches(
    texts: Sequence[bytes], shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's shingle hashes and a register matrix with one row per text."""
    hash_sets = [shingle_hashes(text, shingle_size) for text in texts]
    bucket_starts = _BUCKET_IDS << (64 - BUCKET_BITS)
    min_hashes = np.tile(~bucket_starts, (len(texts), 1))
    for row, hashes in zip(min_hashes, hash_sets):
        if len(hashes):
            hashes.take(hashes.searchsorted(bucket_starts), mode="clip", out=row)
    fraction, exponent = np.frexp(((min_hashes << BUCKET_BITS) >> 11 | 1).astype(float))
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return hash_sets, np.where(
        min_hashes >> (64 - BUCKET_BITS) == _BUCKET_IDS, registers, EMPTY_REGISTER
    ).astype(REGISTER_DTYPE)


def registers_per_band(threshold: float) -> int:
    """Return the largest LSH band size that satisfies ``MAX_MISS_RATE``, to minimize false positives."""
    band_sizes = range(1, BUCKETS + 1)
    return max(
        (
            size
            for size in band_sizes
            if (1 - threshold**size) ** (BUCKETS // size) <= MAX_MISS_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute an LSH key for each sketch and band of ``band_size`` registers.

    Sketches are densified first so that short texts do not match on their many empty buckets. Each empty
    bucket copies the first non-empty one in its own fixed random probe order (Shrivastava, 2017).
    """
    dense = registers.copy()
    rows, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == EMPTY_REGISTER]
        buckets = buckets[fill_values == EMPTY_REGISTER]
    weighted = (dense * _BAND_MULTIPLIERS)[:, : BUCKETS // band_size * band_size]
    return weighted.reshape(len(registers), -1, band_size).sum(axis=2).view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers a power-of-two
    interval, which the mantissa divides into equal bins. Two minima collide if they fall in the same bin.
    """
    rate = (size + other_sizes[:, None]) / BUCKETS
    survival = np.exp(-rate * _LEVELS)
    weighted_sum = (survival * (1 - survival)) @ _LEVELS
    return (
        size * other_sizes / (size + other_sizes) * weighted_sum / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and non-empty bucket count against each of ``other_registers``."""
    n_filled = np.count_nonzero(other_registers | registers, axis=1)
    n_matches = n_filled - np.count_nonzero(other_registers != registers, axis=1)
    # Only shingles outside the intersection can collide by chance.
    collisions = expected_collisions(size, other_sizes) * (1 - n_matches / n_filled)
    return (n_matches - collisions) / n_filled, n_filled


def may_reach_threshold(
    estimates: np.ndarray, n_filled: np.ndarray, size_sums: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs that may reach ``threshold``, treating non-empty buckets as a sample of the union."""
    unsampled_fraction = np.maximum(0, 1 - n_filled * (1 + threshold) / size_sums)
    std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / n_filled)
    return estimates >= threshold - ESTIMATE_MARGIN * std_error - 1 / n_filled
