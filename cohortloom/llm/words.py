"""Vectorized word splitting and n-gram hashing for batches of texts, with no per-word Python loop."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cohortloom.llm.batches import get_text_buffer

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class WordHashes:
    """64-bit word hashes for a batch of texts. Those of text i are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, length: int) -> np.ndarray:
        """Hash every n-gram of `length` words, including n-grams that cross text boundaries."""
        n_ngrams = max(len(self.hashes) - length + 1, 0)
        return combine_hashes(
            [self.hashes[offset : offset + n_ngrams] for offset in range(length)]
        )

    def runs_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return `runs(length)[starts]` without hashing the other n-grams."""
        return combine_hashes(
            [self.hashes[starts + offset] for offset in range(length)]
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def hash_words(texts: pa.Array, word_pattern: str) -> WordHashes:
    """Lowercase ASCII letters and hash each match of `word_pattern`, which must have the form `[^ASCII characters]+`."""
    data, offsets = get_text_buffer(texts)
    data = data.lower()
    is_word_byte = re.compile(word_pattern.encode()).match
    in_word = np.frombuffer(
        data.translate(bytes(bool(is_word_byte(bytes([code]))) for code in range(256))),
        bool,
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return WordHashes(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on the order and number of arrays."""
    combined = np.full(hash_arrays[0].shape, len(hash_arrays), np.uint64)
    for hashes in hash_arrays:
        combined *= GOLDEN_GAMMA
        combined += hashes
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * MIX_MULTIPLIER_1
    values = (values ^ values >> 27) * MIX_MULTIPLIER_2
    return values ^ values >> 31


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all spans in vectorized eight-byte steps. The rare spans over `LONG_WORD_BYTES` are hashed individually."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            windows[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
