"""Exact token counts for texts of any length, computed by merging the encodings of overlapping chunks.

A tokenizer needs about a hundred bytes of memory per token, so very long texts are encoded in chunks.
Splitting a text can change the tokens near the split. However, no token spans a boundary, and the text
after a boundary is encoded independently of the text before it. If two chunks share a boundary far enough
from both chunk edges, the first chunk is correct up to that boundary and the second is correct from there on.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import map_text_batches, lazy_per_task
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.vocabularies import EncodedText, Tokenizer, TokenizerFile


@dataclass(frozen=True)
class ChunkingSettings:
    """Texts longer than `chars` are encoded in chunks of that length, overlapping by `overlap` characters."""

    chars: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < 2 * self.overlap <= self.chars:
            raise ValueError("the overlap must be positive and at most half a chunk")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: TokenizerFile,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Return doc_id, the UTF-8 size `n_bytes` and `n_tokens` per row. Counts match encoding the text unchunked.

    No special tokens are added; those that appear literally in a text are handled as the tokenizer library
    handles them. Null or empty texts have 0 bytes and 0 tokens. Rows with null or duplicate ids are kept,
    extra columns are ignored, and empty input gives an empty result. Does not shuffle.
    """
    get_tokenizer = lazy_per_task(tokenizer_file.load)

    def count_batch(batch: pa.Array) -> tuple[list[int]]:
        return (
            [
                sum(map(len, ids))
                for ids in encode_texts(get_tokenizer(), batch.to_pylist(), chunking)
            ],
        )

    texts = docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        sanitize_text().alias("text"),
    )
    return map_text_batches(texts, count_batch, "n_tokens long")


def encode_texts(
    tokenizer: Tokenizer, texts: Sequence[str], chunking: ChunkingSettings
) -> Iterator[Iterable[np.ndarray]]:
    """Yield the `encode_in_chunks` result for each text. Texts that fit in one chunk are encoded as a batch."""
    short_text_ids = iter(
        tokenizer.ids_of_each([text for text in texts if len(text) <= chunking.chars])
    )
    for text in texts:
        yield (
            [next(short_text_ids)]
            if len(text) <= chunking.chars
            else encode_in_chunks(tokenizer, text, chunking)
        )


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunking: ChunkingSettings = ChunkingSettings()
) -> Iterator[np.ndarray]:
    """Yield the token ids of `text`, one array per chunk.

    The overlap is doubled until it contains a common boundary. Memory use therefore scales with the
    chunk length or the longest span without a boundary, whichever is larger.
    """
    if len(text) <= chunking.chars:
        yield from tokenizer.ids_of_each([text])
        return

    def encode_chunk(start: int, end: int) -> EncodedText:
        chunk = tokenizer.with_boundaries(text[start:end])
        return EncodedText(
            chunk.ids,
            {start + offset: index for offset, index in chunk.boundaries.items()},
        )

    start, end, overlap, first_token = 0, chunking.chars, chunking.overlap, 0
    current_chunk = encode_chunk(start, end)
    while end < len(text):
        next_start = end - overlap
        next_end = next_start + max(chunking.chars, 2 * overlap)
        next_chunk = encode_chunk(next_start, next_end)
        boundary = _find_common_boundary(
            current_chunk,
            next_chunk,
            next_start + tokenizer.reach,
            end - tokenizer.reach,
        )
        if boundary is None:
            end, overlap = end + overlap, 2 * overlap
            current_chunk = encode_chunk(start, end)
        else:
            yield current_chunk.ids[first_token : current_chunk.boundaries[boundary]]
            current_chunk = next_chunk
            first_token = next_chunk.boundaries[boundary]
            start, end, overlap = next_start, next_end, chunking.overlap
    yield current_chunk.ids[first_token:]


def _find_common_boundary(
    left: EncodedText, right: EncodedText, min_offset: int, max_offset: int
) -> int | None:
    """Return the last offset in the inclusive range where both chunks have a boundary before the same token, or None."""
    for offset in range(max_offset, min_offset - 1, -1):
        if offset in left.boundaries and offset in right.boundaries:
            if left.ids[left.boundaries[offset]] == right.ids[right.boundaries[offset]]:
                return offset
    return None
