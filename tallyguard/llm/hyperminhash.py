"""HyperMinHash sketches of word shingles, based on Yu and Weber (2017).

The leading bits of a shingle's hash select a bucket. Each bucket's register stores its minimum hash
as a leading-zero count and ten mantissa bits, so a sketch takes 512 bytes. Empty buckets are filled
from non-empty ones (Shrivastava, "Optimal densification", 2017) so that LSH banding also works for
short texts. Densified registers are flagged and excluded from estimates.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from tallyguard.llm import arrays
from tallyguard.llm.words import Words

BUCKET_BITS = 8
ZERO_COUNT_BITS = 5
MANTISSA_BITS = 10
NUM_BUCKETS = 1 << BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_MAX_LEADING_ZEROS = (1 << ZERO_COUNT_BITS) - 1
_DENSIFIED_FLAG = 1 << ZERO_COUNT_BITS + MANTISSA_BITS


def shingle_positions(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a layout that pads each text by ``width``, so short texts still form a shingle.

    Returns the word positions, the shingle start positions, and the shingle count per text.
    """
    text_starts = words.offsets[:-1] + width * np.arange(len(words.counts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return (
        arrays.concat_ranges(text_starts, words.counts),
        arrays.concat_ranges(text_starts, counts),
        counts,
    )


def _distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def hashed_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    positions, starts, counts = shingle_positions(words, width)
    padded = np.zeros(len(positions) + width * len(counts), np.uint64)
    padded[positions] = words.hashes()
    combined = padded.copy()
    for step in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined[:-step] += padded[step:]
    return _distinct_per_text(arrays.mix64(combined[starts]), counts)


def exact_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hashed_shingle_sets`, but return small, collision-free IDs local to the batch."""
    positions, starts, counts = shingle_positions(words, width)
    padded = np.zeros(len(positions) + width * len(counts), np.int64)
    padded[positions] = words.strings().dictionary_encode().indices.to_numpy() + 1
    shingle_ids = padded[starts]
    for step in range(1, width):
        shingle_ids = arrays.factorize(shingle_ids << 32 | padded[starts + step])
    return _distinct_per_text(shingle_ids, counts)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each set returned by :func:`hashed_shingle_sets`."""
    sizes = np.diff(offsets)
    bucket_ids = arrays.row_indices(sizes) * NUM_BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    fraction = (
        hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(11) | np.uint64(1)
    ) / 2.0**53
    significand, exponent = np.frexp(fraction)
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    raw_registers = np.full(len(sizes) * NUM_BUCKETS, _DENSIFIED_FLAG, REGISTER_DTYPE)
    raw_registers[bucket_ids[min_indices]] = (
        np.minimum(-exponent, _MAX_LEADING_ZEROS) << MANTISSA_BITS | mantissa
    )

    registers = raw_registers.copy()
    empty = np.flatnonzero(
        (raw_registers == _DENSIFIED_FLAG) & np.repeat(sizes > 0, NUM_BUCKETS)
    )
    for probe_offsets in _densification_offsets():
        if not len(empty):
            break
        probed = raw_registers[empty + probe_offsets[empty % NUM_BUCKETS]]
        registers[empty] = probed | _DENSIFIED_FLAG
        empty = empty[probed == _DENSIFIED_FLAG]
    return registers.reshape(-1, NUM_BUCKETS)


@cache
def _densification_offsets() -> np.ndarray:
    """Return a matrix whose row ``i`` holds the offset from each bucket to its ``i``-th probe."""
    sort_keys = arrays.mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    return sort_keys.reshape(NUM_BUCKETS, NUM_BUCKETS).argsort(0) - np.arange(
        NUM_BUCKETS
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collision count for disjoint, non-empty sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. The product of the two
    densities is integrated over each hash range with the same leading-zero count, within which
    all register values cover intervals of equal width.
    """
    load = size / NUM_BUCKETS
    other_loads = other_sizes / NUM_BUCKETS
    upper_bounds = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 2)
    tail_probs = np.exp(-np.outer(load + other_loads, upper_bounds))
    integral = np.diff(tail_probs) @ upper_bounds[1:] / (1 << MANTISSA_BITS)
    return NUM_BUCKETS * load * other_loads / (load + other_loads) * integral


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for each pair."""
    is_occupied = registers < _DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & is_occupied, axis=1)
    n_occupied = np.count_nonzero(
        (other_registers < _DENSIFIED_FLAG) | is_occupied, axis=1
    )
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied, n_occupied


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sketches are a candidate pair if all ``rows`` registers of a band match."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the longest bands with a false negative rate <= ``miss_rate`` at the threshold."""
        configs = [cls(NUM_BUCKETS // rows, rows) for rows in range(1, NUM_BUCKETS + 1)]
        valid = [
            cfg
            for cfg in configs
            if math.pow(1 - threshold**cfg.rows, cfg.bands) <= miss_rate
        ]
        return valid[-1] if valid else configs[0]

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute a hash key for each band of each sketch."""
        banded = registers[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        return banded @ arrays.mix64(np.arange(1, self.rows + 1, dtype=np.uint64))
