"""Shingle sets and their sketches: one-permutation MinHash with LSH banding, and parity bitmaps."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cohortloom.llm.documents import WORD_PATTERN
from cohortloom.llm.words import combine_hashes, mix64, hash_words

BIN_BITS = 8
NUM_BINS = 1 << BIN_BITS
PARITY_BITS_PER_SHINGLE = 8
MAX_PARITY_BITS = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near-duplicates if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    `miss_rate` bounds the false negative rate: the probability that a pair exactly at the threshold
    shares no LSH bucket. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        if (1 - self.threshold) ** NUM_BINS > self.miss_rate:
            raise ValueError(
                f"{NUM_BINS} bins cannot reach a miss rate of {self.miss_rate} at {self.threshold}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def band_bins(self) -> int:
        """The largest band width that satisfies `miss_rate`, which minimizes false positive candidates."""
        widths = range(1, NUM_BINS + 1)
        return max(
            width
            for width in widths
            if (1 - self.threshold**width) ** (NUM_BINS // width) <= self.miss_rate
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Texts shorter than a shingle yield one, or none if they have no words."""
    words = hash_words(texts, WORD_PATTERN)
    shingles = words.runs(shingle_words)
    shingle_sets = []
    for start, count in zip(
        words.bounds[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if count >= shingle_words:
            sorted_shingles = np.sort(
                shingles[start : start + count - shingle_words + 1]
            )
            shingle_sets.append(
                sorted_shingles[
                    np.concatenate(
                        ([True], sorted_shingles[1:] != sorted_shingles[:-1])
                    )
                ]
            )
        else:
            shingle_sets.append(
                words.runs_at(np.array([start]), count) if count else shingles[:0]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a `NUM_BINS`-value signature per set using one-permutation MinHash with optimal densification (Shrivastava, 2017).

    The top bits of a shingle hash select its bin, and each bin keeps its minimum hash. Each empty
    bin follows its own pseudorandom probe sequence, shared across all sets, and copies the first
    non-empty bin. An empty set has an all-zero signature.
    """
    bins = np.arange(NUM_BINS)
    probe_sort_keys = mix64(
        np.arange(1, NUM_BINS * NUM_BINS + 1, dtype=np.uint64)
    ).reshape(NUM_BINS, NUM_BINS)
    np.fill_diagonal(probe_sort_keys, 0)
    probe_order = np.argsort(probe_sort_keys, axis=1)
    probe_ranks = np.ascontiguousarray(np.argsort(probe_order, axis=1).T, np.uint8)
    bin_lower_bounds = bins.astype(np.uint64) << 64 - BIN_BITS

    signatures = np.zeros((len(shingle_sets), NUM_BINS), np.uint64)
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        if len(shingles):
            bin_starts = shingles.searchsorted(bin_lower_bounds)
            is_filled = np.append(bin_starts[1:], len(shingles)) > bin_starts
            source_bins = probe_order[bins, probe_ranks[is_filled].min(axis=0)]
            signature[:] = shingles[bin_starts[source_bins]]
    return signatures


def compute_lsh_buckets(signatures: np.ndarray, band_bins: int) -> np.ndarray:
    """Hash each signature to one LSH bucket per band of `band_bins` bins. The band index is included to keep bands separate."""
    num_bands = NUM_BINS // band_bins
    band_indices = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(signatures), num_bands)
    )
    return combine_hashes(
        [
            band_indices,
            *np.split(signatures[:, : num_bands * band_bins], band_bins, axis=1),
        ]
    ).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Return a power-of-two-sized bitmap in which a bit is set if an odd number of shingles hash to it.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). This prunes most candidate
    pairs with no false negatives.
    """
    num_bits = min(
        64 << (len(shingles) * PARITY_BITS_PER_SHINGLE // 64).bit_length(),
        MAX_PARITY_BITS,
    )
    return np.packbits(
        np.bincount((shingles & num_bits - 1).view(np.int64), minlength=num_bits) & 1
    ).tobytes()


def fold_bitmaps(bitmaps: list[bytes], num_bytes: int) -> np.ndarray:
    """XOR-fold each bitmap to `num_bytes` bytes, returning one row of 64-bit words each. No bitmap may be shorter than that."""
    chunked_bitmaps = [
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
        for bitmap in bitmaps
    ]
    return np.array(
        [
            chunks[0] if len(chunks) == 1 else np.bitwise_xor.reduce(chunks)
            for chunks in chunked_bitmaps
        ]
    )
