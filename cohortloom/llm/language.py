"""Compression-based language identification: a text compresses best with a dictionary of its own language.

A model consists of one Zstandard raw-content dictionary (a plain text sample) per language.
"""

import string
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import collect_bounded
from cohortloom.llm.batches import map_text_batches, lazy_per_task
from cohortloom.llm.documents import sanitize_text

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 500
COMPRESSION_LEVEL = 6
# Compress long texts in blocks; otherwise matches within the text itself would outweigh dictionary matches.
BLOCK_BYTES = 2048
# Zstandard leaves a block uncompressed unless it saves enough bytes. Padding ensures a short text's few matches count.
PADDING = bytes(64)

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


def fit_dictionaries(
    labelled_docs: DataFrame, sample_rows: int = 512, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` value from up to `sample_rows` texts, using one excerpt per text.

    Texts are hashed into `sample_rows` buckets, and each bucket keeps the text with the lowest hash.
    The hash also determines the excerpt offset. As a result, row order does not matter, duplicates
    count once, and a dominant language is spread across many tasks. Rows with a null language or no
    letters are skipped. The model holds at most `sample_rows * excerpt_chars` characters per
    language, for up to `MAX_LANGUAGES` languages.
    """
    text = F.col("text")
    text_hash = F.xxhash64("text")
    offset = F.pmod(
        F.hash(text_hash), F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    )
    sample = (
        labelled_docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        .filter(F.col("lang").isNotNull() & text.rlike(LETTER))
        .select(
            "lang",
            text_hash.alias("draw"),
            text.substr(offset + 1, F.lit(excerpt_chars)).alias("excerpt"),
        )
        .groupBy("lang", F.pmod("draw", F.lit(sample_rows)))
        .agg(F.min_by("excerpt", "draw"))
    )
    excerpts = defaultdict(list)
    for language, _, excerpt in sorted(
        collect_bounded(
            sample, MAX_LANGUAGES * sample_rows, "excerpts of all languages"
        )
    ):
        excerpts[language].append(excerpt)
    return {
        language: b" ".join(_normalize_texts(pa.array(texts)))
        for language, texts in excerpts.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return doc_id, the `closest` language, its `margin` (0 to 1), and the accepted `language` for each row.

    The margin is the fraction of bytes saved relative to the second-best language, or to compression
    without a dictionary if that is smaller. Predictions below `min_margin` are rejected and `language`
    is set to "und". Ties are broken by language name. If the text is null or has no letters, or the
    model is empty, both `closest` and `language` are "und" and the margin is 0.

    Predictions depend only on the text. Null and duplicate ids get no special handling, extra columns
    are ignored, and empty input produces empty output. No shuffle is required.
    """
    languages = sorted(dictionaries)
    get_compressors = lazy_per_task(
        lambda: [
            *(_build_compressor(dictionaries[name]) for name in languages),
            _build_compressor(b""),
        ]
    )

    def classify(content: bytes) -> tuple[str, float]:
        blocks = [
            content[start : start + BLOCK_BYTES] + PADDING
            for start in range(0, len(content), BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in get_compressors()
        ]
        best_index = int(np.argmin(sizes[:-1]))
        best_size = sizes.pop(best_index)
        return languages[best_index], max(1 - best_size / min(sizes), 0.0)

    def classify_batch(texts: pa.Array) -> zip:
        inputs = zip(
            _normalize_texts(texts),
            pc.match_substring_regex(texts, LETTER).to_pylist(),
            strict=True,
        )
        return zip(
            *(
                classify(text) if has_letters and languages else (UNDETERMINED, 0.0)
                for text, has_letters in inputs
            )
        )

    predictions = map_text_batches(
        docs.select("doc_id", sanitize_text().alias("text")),
        classify_batch,
        "closest string, margin double",
    )
    accepted_language = F.when(
        F.col("margin") >= min_margin, F.col("closest")
    ).otherwise(UNDETERMINED)
    return predictions.withColumn("language", accepted_language)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 without ASCII digits and punctuation, which reflect the source more than the language."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    return [
        text.translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)
        for text in lowercased.to_pylist()
    ]


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = (
        zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        if sample
        else None
    )
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )
