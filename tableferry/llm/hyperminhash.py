"""HyperMinHash sketches (Yu and Weber, 2017) of a text's word shingles.

The top bits of a shingle's hash select a bucket. Each bucket stores its minimum hash in a 16-bit register, keeping only
the leading-zero count and the next `MANTISSA_BITS` bits. A register value of 0 marks an empty bucket.
"""

import numpy as np
import xxhash

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_MISS_RATE = 1e-5

_VALUE_BITS = 48
# Unrelated sets of equal size collide in a bucket with this probability divided by the number of mantissa values.
_COLLISION_FACTOR = 0.169919487159739
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit integers so that every output bit depends on all input bits."""
    for shift in (32, 29):
        values = (values ^ values >> shift) * _ODD_MULTIPLIER
    return values ^ values >> 32


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` words
    is a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(mix64(shingles))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a shingle set returned by `hash_shingles`."""
    registers = np.zeros(BUCKETS, np.uint16)
    buckets = shingles >> (64 - BUCKET_BITS)
    min_hashes = np.append(shingles[:1], shingles[1:][buckets[1:] != buckets[:-1]])
    fraction, exponent = np.frexp((min_hashes << BUCKET_BITS >> (64 - _VALUE_BITS)) | 1)
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) - (1 << MANTISSA_BITS)
    registers[min_hashes >> (64 - BUCKET_BITS)] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of one sketch to many others, given the sizes of their sets.

    Returns the estimates and the number of buckets each is based on. Registers are short enough to collide by chance,
    so the expected number of collisions is subtracted from the match count.
    """
    filled = sketch != 0
    others_filled = other_sketches != 0
    in_both = (filled & others_filled).sum(axis=1)
    in_either = (filled | others_filled).sum(axis=1)
    matches = ((other_sketches == sketch) & filled).sum(axis=1)
    size_factor = 4.0 * size * other_sizes / (size + other_sizes) ** 2
    expected_collisions = (
        in_both * size_factor * _COLLISION_FACTOR / (1 << MANTISSA_BITS)
    )
    return (matches - expected_collisions) / in_either, in_either


def choose_band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at `threshold` within `MAX_MISS_RATE`."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_MISS_RATE
        ),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute one 64-bit LSH key per band of `width` registers for each sketch. Sketches must be non-empty.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own fixed pseudorandom
    order. Otherwise the bands of a short text would depend on one shingle or none.
    """
    priorities = (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(BUCKETS, BUCKETS)
    )
    priorities = (
        priorities << BUCKET_BITS | np.arange(BUCKETS, dtype=np.uint32)[:, None]
    )
    dense = sketches.copy()
    for registers in dense:
        source_buckets = priorities[registers != 0].min(axis=0) % BUCKETS
        np.copyto(registers, registers[source_buckets], where=registers == 0)

    num_bands = BUCKETS // width
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + dense[:, offset * num_bands : (offset + 1) * num_bands])
    return keys.view(np.int64)
