"""One interface to the three kinds of published tokenizer files. None adds, pads or truncates tokens."""

import base64
import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from cohortloom.llm.word_memo import WordTokenCache, encode_in_runs

# How far a split pattern or a normalizer looks beyond the piece of text that it is deciding on.
LOOKAHEAD_CHARS = 16

# The split pattern of byte-level rank files: contractions, letters, digits, other marks and white space.
SPLIT_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# The last character of a gap goes with the text after it. Cutting texts there spares the pattern a lookahead,
# which would put it on a backtracking engine that is slower and runs out of stack on a huge gap.
WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")


@dataclass(frozen=True)
class EncodedText:
    """Token ids, and for each character offset across which no token can form, the index of the token there."""

    ids: np.ndarray
    boundaries: dict[int, int]


class Tokenizer(Protocol):
    """`size` is the number of ids. A boundary within `reach` characters of a cut may be due to the cut."""

    size: int
    reach: int

    def ids_of_each(self, texts: Sequence[str]) -> list[np.ndarray]: ...

    def with_boundaries(self, text: str) -> EncodedText: ...


class JsonTokenizer:
    """A `tokenizers` file. Its model sees one pre-token at a time, so the start of each is a boundary."""

    def __init__(self, content: bytes) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = self._library.get_vocab_size()
        added = self._library.get_added_tokens_decoder().values()
        self.reach = LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added), default=0
        )
        # A bound method would close a cycle, and keep the memo in the worker's memory after its task.
        self._memo = (
            WordTokenCache(partial(self._encoded, self._library))
            if self._splits_before_white_space()
            else None
        )

    def ids_of_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        if self._memo:
            return self._memo.ids_of_each(texts)
        return [
            np.frombuffer(ids, np.uint32) for ids in self._encoded(self._library, texts)
        ]

    def with_boundaries(self, text: str) -> EncodedText:
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        firsts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        return EncodedText(
            np.array(encoding.ids, np.uint32),
            {offsets[index][0]: index for index in firsts.tolist()},
        )

    @staticmethod
    def _encoded(library: tokenizers.Tokenizer, texts: Sequence[str]) -> list[bytes]:
        encodings = library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _splits_before_white_space(self) -> bool:
        """True of the byte-level pattern, unless a normalizer or an added token reaches across."""
        splitter = self._library.pre_tokenizer
        return (
            self._library.normalizer is None
            and isinstance(splitter, tokenizers.pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                token.rstrip or re.search(r"\s", token.content)
                for token in self._library.get_added_tokens_decoder().values()
            )
        )


class SentencePieceTokenizer:
    """A `sentencepiece` model. There is a boundary between two characters that no piece holds side by side."""

    def __init__(self, content: bytes) -> None:
        self._library = library = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        self.size = library.get_piece_size()
        spelt = [
            piece
            for piece in range(self.size)
            if not library.is_byte(piece) and not library.is_unknown(piece)
        ]
        self._pieces = dict(zip(spelt, library.id_to_piece(spelt), strict=True))
        self._joinable = {
            pair for piece in self._pieces.values() for pair in pairwise(piece)
        }
        self.reach = LOOKAHEAD_CHARS

    def ids_of_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(self._library.encode(text), np.uint32) for text in texts]

    def with_boundaries(self, text: str) -> EncodedText:
        encoding = self._library.encode_as_offset_mapping(text)
        boundaries = {
            encoding["offsets"][index][0]: index
            for index, (before, after) in enumerate(
                pairwise(map(self._pieces.get, encoding["ids"])), start=1
            )
            if before and after and (before[-1], after[0]) not in self._joinable
        }
        return EncodedText(np.array(encoding["ids"], np.uint32), boundaries)


class TiktokenTokenizer:
    """A `tiktoken` rank file, which has no special tokens. `SPLIT_PATTERN` always ends a word at a space."""

    reach = LOOKAHEAD_CHARS

    def __init__(self, content: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._library = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.size = self._library.n_vocab
        self._widths = np.zeros(self.size, np.int64)
        self._widths[list(ranks.values())] = list(map(len, ranks))
        self._memo = WordTokenCache(
            partial(encode_in_runs, partial(self._encoded, self._library), self._widths)
        )

    def ids_of_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        return self._memo.ids_of_each(texts)

    def with_boundaries(self, text: str) -> EncodedText:
        [ids], content = self.ids_of_each([text]), np.frombuffer(
            text.encode(), np.uint8
        )
        ends = np.cumsum(self._widths[ids[:-1]])
        before_space = np.flatnonzero(content[ends] == ord(" "))
        offsets = np.flatnonzero(content & 0xC0 != 0x80).searchsorted(
            ends[before_space]
        )
        spaces = zip(offsets.tolist(), (before_space + 1).tolist(), strict=True)
        return EncodedText(
            ids, {at: index for at, index in spaces if text[at - 1].isalnum()}
        )

    @staticmethod
    def _encoded(library: tiktoken.Encoding, text: str) -> np.ndarray:
        cuts = [
            0,
            *(
                gap.end() - 1
                for gap in WHITESPACE_RUN.finditer(text)
                if gap.end() < len(text)
            ),
            len(text),
        ]
        parts = (text[start:end] for start, end in pairwise(cuts))
        return np.concatenate(
            [library.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )


TOKENIZERS_BY_SUFFIX = {
    ".json": JsonTokenizer,
    ".model": SentencePieceTokenizer,
    ".tiktoken": TiktokenTokenizer,
}


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. They travel with the tasks, so executors need no copy on disk."""

    name: str
    content: bytes

    def load(self) -> Tokenizer:
        return TOKENIZERS_BY_SUFFIX[Path(self.name).suffix](self.content)


def read_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """The local file `name` in `folder`, which defaults to the environment variable `TOKENIZER_DIR`."""
    if Path(name).suffix not in TOKENIZERS_BY_SUFFIX:
        raise ValueError(f"{name} must end in one of {', '.join(TOKENIZERS_BY_SUFFIX)}")
    return TokenizerFile(
        name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
    )
