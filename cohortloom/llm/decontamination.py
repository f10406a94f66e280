"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share
a fingerprint, so a text has far fewer fingerprints than windows, while two texts that share a
window are guaranteed to share its fingerprint. Documents and benchmark items are joined on
fingerprint, each candidate is expanded to its full windows, and matching windows are merged into
passages.

Many items can share a window, such as a common instruction prefix. To avoid join fan-out, documents
are joined to deduplicated windows, and item ids are resolved last, once per document and distinct
set of items.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import broadcast_if_small_by_count
from cohortloom.llm.batches import map_text_batches
from cohortloom.llm.documents import (
    MAX_BROADCAST_ROWS,
    document_key,
    prepare_join_side,
    sanitize_text,
    row_struct,
)
from cohortloom.llm.words import WordHashes, hash_words
from cohortloom.workspace import materialize

# Applied to lowercased text: matches ASCII letters and digits, and all non-ASCII characters.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BLOOM_BITS_PER_WINDOW = 256
MAX_SIEVE_BITS = 1 << 28

_WINDOW_JOIN_KEYS = ["fingerprint", "length", "window"]
_FINGERPRINT_SCHEMA = "n_words long, prints array<struct<fingerprint long, length int, start long, windows array<long>>>"


@dataclass(frozen=True)
class WinnowingSettings:
    """Window and k-gram sizes. Any shared `window_words`-word window is detected via its minimum `gram_words`-gram hash."""

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("windows and grams must have at least one word")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the sorted matching `item_ids`, and `passages` for each row of `docs`.

    `benchmark` must have `item_id` and `text` columns. A window is `window_words` consecutive words
    of an item, or the whole item if it is shorter; case and ASCII punctuation are ignored. A document
    word counts as a hit if it falls inside a matching window. A passage is a maximal run of hits,
    given as word offsets `start` and `end` (exclusive).

    Null texts and texts with no words never match, on either side. Items with a null id produce hits
    but are omitted from `item_ids`, and duplicate ids are listed once. Duplicate documents each get
    an output row, extra columns are ignored, and an empty benchmark produces no hits.
    """
    item_windows = materialize(
        _build_benchmark_windows(benchmark, settings).distinct(), "item-windows"
    )
    item_set_hash = F.bit_xor(F.xxhash64("item_id")).alias("owners")
    windows = materialize(
        item_windows.groupBy(_WINDOW_JOIN_KEYS).agg(item_set_hash), "benchmark-windows"
    )
    item_lookup = (
        item_windows.join(
            broadcast_if_small_by_count(windows, MAX_BROADCAST_ROWS), _WINDOW_JOIN_KEYS
        )
        .select("owners", "item_id")
        .distinct()
    )
    word_counts, matches = _find_window_matches(docs, windows, settings)

    matched_items = (
        matches.select("key", "owners")
        .distinct()
        .join(prepare_join_side(item_lookup, item_windows.count()), "owners")
        .drop("owners")
    )
    matches_by_doc = (
        matches.select("key", F.struct("start", "length").alias("occurrence"))
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.collect_set("occurrence").alias("windows"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_positions = F.transform(
        "windows",
        lambda window: F.sequence(window.start, window.start + window.length - 1),
    )
    contamination = matches_by_doc.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(hit_positions)))
    ).select(
        "key",
        "item_ids",
        F.size("hit").cast("long").alias("n_hit"),
        _group_into_passages(F.col("hit")).alias("passages"),
    )
    return word_counts.join(contamination, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "passages")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` reports no hits, preserving all columns."""
    windows = materialize(
        _build_benchmark_windows(benchmark, settings)
        .select(_WINDOW_JOIN_KEYS)
        .distinct(),
        "benchmark-windows",
    )
    _, matches = _find_window_matches(docs, windows, settings)
    contaminated_keys = broadcast_if_small_by_count(
        materialize(matches.select("key").distinct(), "contaminated"),
        MAX_BROADCAST_ROWS,
    )
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, settings: WinnowingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `key` and `n_words`, and all matches of the materialized `windows` with `key` and `start`."""
    lengths = sorted(
        {
            settings.window_words,
            *(row.length for row in windows.select("length").distinct().collect()),
        }
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows)
    )

    def winnow_documents(texts: pa.Array) -> tuple:
        words = hash_words(texts, NORMALIZED_WORD_PATTERN)
        parts = []
        for length in lengths:
            min_hashes = _min_ngram_hashes(words, length, settings.gram_words)
            parts.append(
                _winnow(
                    words,
                    min_hashes,
                    np.flatnonzero(_might_contain(bloom_filter.value, min_hashes)),
                    length,
                )
            )
        return words.counts, _group_by_text(parts, len(texts))

    keyed_docs = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    doc_fingerprints = materialize(
        map_text_batches(keyed_docs, winnow_documents, _FINGERPRINT_SCHEMA),
        "fingerprints",
    )
    benchmark_windows = broadcast_if_small_by_count(windows, MAX_BROADCAST_ROWS)
    benchmark_fingerprints = broadcast_if_small_by_count(
        windows.select("fingerprint").distinct(), MAX_BROADCAST_ROWS
    )
    candidates = doc_fingerprints.select("key", F.inline("prints")).join(
        benchmark_fingerprints, "fingerprint"
    )
    return doc_fingerprints.select("key", "n_words"), _explode_windows(
        candidates, "key"
    ).join(benchmark_windows, _WINDOW_JOIN_KEYS)


def _build_benchmark_windows(
    benchmark: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Return one row per window of each item, with item_id, fingerprint, length and the `window` hash."""

    def winnow_items(texts: pa.Array) -> tuple:
        words = hash_words(texts, NORMALIZED_WORD_PATTERN)
        window_lengths = np.repeat(
            np.minimum(words.counts, settings.window_words), words.counts
        )
        parts = []
        for length in range(1, settings.window_words + 1):
            min_hashes = _min_ngram_hashes(words, length, settings.gram_words)
            parts.append(
                _winnow(
                    words, min_hashes, np.flatnonzero(window_lengths == length), length
                )
            )
        return words.counts, _group_by_text(parts, len(texts))

    item_fingerprints = map_text_batches(
        benchmark.select("item_id", sanitize_text().alias("text")),
        winnow_items,
        _FINGERPRINT_SCHEMA,
    )
    return _explode_windows(
        item_fingerprints.select("item_id", F.inline("prints")), "item_id"
    ).drop("start")


def _explode_windows(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Explode each fingerprint into one row per window that it represents."""
    exploded = fingerprints.select(
        id_column,
        "fingerprint",
        "length",
        "start",
        F.posexplode("windows").alias("step", "window"),
    )
    return exploded.withColumn("start", F.col("start") + F.col("step")).drop("step")


def _group_into_passages(positions: Column) -> Column:
    """Group a sorted array of positions into [start, end) ranges of consecutive values."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark fingerprints, capped at 32 MB.

    It prunes nearly all fingerprints of clean text before the join. A very large benchmark only
    raises the false positive rate.
    """
    num_bits = min(
        64 << (windows.count() * BLOOM_BITS_PER_WINDOW // 64).bit_length(),
        MAX_SIEVE_BITS,
    )
    bit_positions = windows.select(
        F.pmod("fingerprint", F.lit(num_bits)).cast("int").alias("bit")
    )
    bitmasks = (
        bit_positions.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return (
        bloom_filter[(fingerprints >> 6) & (len(bloom_filter) - 1)]
        >> (fingerprints & 63)
        & 1
    ).astype(bool)


def _min_ngram_hashes(words: WordHashes, length: int, gram_words: int) -> np.ndarray:
    """Return the fingerprint of the `length`-word window at each position. Windows shorter than a k-gram are hashed whole."""
    min_hashes = words.runs(min(length, gram_words)).view(np.int64)
    for _ in range(length - gram_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return min_hashes


def _winnow(
    words: WordHashes, min_hashes: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, pa.Array]:
    """Group adjacent windows at `starts` that share a fingerprint, returning a text index and an entry per run."""
    text_indices = words.text_at(starts)
    in_bounds = starts + length <= words.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    fingerprints = min_hashes[starts]
    windows = words.runs_at(starts, length).view(np.int64)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (np.diff(starts) != 1)
        | (np.diff(text_indices) != 0)
        | (np.diff(fingerprints) != 0)
    )
    run_starts = np.flatnonzero(is_run_start)
    fields = {
        "fingerprint": fingerprints[run_starts],
        "length": np.full(len(run_starts), length, np.int32),
        "start": starts[run_starts] - words.bounds[text_indices[run_starts]],
        "windows": pa.ListArray.from_arrays(
            np.append(run_starts, len(starts)), windows
        ),
    }
    return text_indices[run_starts], pa.StructArray.from_arrays(
        list(fields.values()), list(fields)
    )


def _group_by_text(
    parts: Sequence[tuple[np.ndarray, pa.Array]], n_texts: int
) -> pa.Array:
    """Combine the results of multiple `_winnow` calls into one list of entries per text."""
    text_indices = np.concatenate([indices for indices, _ in parts])
    order = np.argsort(text_indices, kind="stable")
    entries = pa.concat_arrays([entries for _, entries in parts]).take(order)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[order], np.arange(n_texts + 1)), entries
    )
