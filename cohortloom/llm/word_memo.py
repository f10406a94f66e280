"""Batch encoding with a per-word cache, for tokenizers that end a token where whitespace begins.

Most words in a corpus repeat. Splitting texts, deduplicating words and concatenating ids are
vectorized, so Python and the tokenizer library do work per distinct word rather than per occurrence.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_MEMO_BYTES = 64 << 20
# Approximate Python overhead of a dict entry and two objects, excluding their contents.
ENTRY_BYTES = 128
ID_BYTES = np.dtype(np.uint32).itemsize


class WordTokenCache:
    """Caches the 32-bit token ids that `encode` returns for each word. Cleared once it exceeds `MAX_MEMO_BYTES`."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def ids_of_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        data, text_offsets = _concat_with_offsets(texts)
        if not data:
            return [np.empty(0, np.uint32)] * len(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_dict = _pieces(data, word_offsets, pa.large_string()).dictionary_encode()
        encoded = self._looked_up(
            word_dict.dictionary.to_numpy(zero_copy_only=False)
        ).take(word_dict.indices)
        token_offsets = (
            np.cumulative_sum(
                pc.binary_length(encoded).to_numpy(), include_initial=True
            )
            // ID_BYTES
        )
        ids = np.frombuffer(encoded.buffers()[2], np.uint32, token_offsets[-1])
        return np.split(
            ids, token_offsets[word_offsets.searchsorted(text_offsets[1:-1])]
        )

    def _looked_up(self, words: np.ndarray) -> pa.Array:
        if self._bytes > MAX_MEMO_BYTES:
            self._known, self._bytes = {}, 0
        cached = pa.array(list(map(self._known.get, words)), pa.large_binary())
        is_miss = cached.is_null()
        misses = words[is_miss.to_numpy(zero_copy_only=False)].tolist()
        if not misses:
            return cached
        encoded = self._encode(misses)
        self._known.update(zip(misses, encoded, strict=True))
        self._bytes += (
            ENTRY_BYTES * len(misses) + sum(map(len, misses)) + sum(map(len, encoded))
        )
        return pc.replace_with_mask(
            cached, is_miss, pa.array(encoded, pa.large_binary())
        )


def encode_in_runs(
    encode: Callable[[str], np.ndarray], token_bytes: np.ndarray, words: list[str]
) -> list[bytes]:
    """Return the token ids of each word, calling `encode` once per run of words that cannot merge across word boundaries.

    `token_bytes` holds the byte length of each token, which is used to find where each word's ids end.
    """
    data, word_offsets = _concat_with_offsets(words)
    runs = pairwise(word_offsets[~_word_end_mask(data)[word_offsets]].tolist())
    ids = np.concatenate([encode(data[start:end].decode()) for start, end in runs])
    token_offsets = np.cumulative_sum(
        token_bytes[ids], include_initial=True
    ).searchsorted(word_offsets)
    return (
        _pieces(ids.tobytes(), token_offsets * ID_BYTES, pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _word_end_mask(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` that marks each space or line feed after a known non-whitespace character.

    Known characters are printable ASCII and two-byte characters from U+00C0 up. A missed word end only makes a word longer.
    """
    codes = np.frombuffer(data, np.uint8)
    is_non_whitespace = (codes > 0x20) & (codes < 0x7F)
    is_non_whitespace[1:] |= (codes[:-1] >= 0xC3) & (codes[:-1] <= 0xDF)
    return np.pad(
        is_non_whitespace[:-1] & ((codes[1:] == 0x20) | (codes[1:] == 0x0A)), 1
    )


def _concat_with_offsets(texts: Sequence[str]) -> tuple[bytes, np.ndarray]:
    utf8_texts = list(map(str.encode, texts))
    return b"".join(utf8_texts), np.cumsum([0, *map(len, utf8_texts)])


def _pieces(data: bytes, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of `data` between consecutive offsets."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
