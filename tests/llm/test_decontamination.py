"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from cohortloom.frames import create_small_dataframe
from cohortloom.llm import decontamination
from cohortloom.llm.decontamination import (
    WinnowingSettings,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
)


def benchmark(spark, items: list[tuple]):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def reference_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    results = []
    for doc_id, words in ((row[0], tokenize(row[1])) for row in rows):
        covered, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    covered.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        spans = zip(
            sorted(i for i in covered if i - 1 not in covered),
            sorted(i + 1 for i in covered if i + 1 not in covered),
        )
        results.append(
            (
                doc_id,
                len(words),
                len(covered),
                sorted(matched_item_ids - {None}),
                list(spans),
            )
        )
    return results


@pytest.mark.parametrize(
    "winnowing", [WinnowingSettings(), WinnowingSettings(7, 1), WinnowingSettings(4, 9)]
)
def test_finds_all_shared_ngrams_with_small_vocabulary(spark, winnowing):
    rng = random.Random(2)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, random_text(rng.choice([5, 6, 7, 9, 10, 11, 25])))
        for item_id in range(14)
    ]
    rows = [(doc_id, random_text(rng.randint(0, 60))) for doc_id in range(300)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), winnowing
    )
    assert_same_rows(
        result_df.collect(),
        reference_contamination(rows, items, winnowing.window_words),
    )


@pytest.mark.parametrize(
    "is_huge", [False, True], ids=["small_benchmark", "huge_benchmark"]
)
def test_handles_edge_case_documents_and_items(spark, monkeypatch, is_huge):
    if is_huge:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr("cohortloom.llm.documents.MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-10:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (3, "ONE."),
        (None, generate_text(8, 12)),
        (5, suffix),
        (6, generate_text(7, 9) + " no"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    expected = reference_contamination(EDGE_CASE_ROWS, items)
    assert_same_rows(
        find_contamination(docs, benchmark(spark, items)).collect(), expected
    )
    clean_rows = [row for row, result in zip(docs.collect(), expected) if not result[2]]
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 4
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark, items)).collect(), clean_rows
    )


def test_instruction_shared_by_all_items_does_not_cause_join_explosion(spark):
    """Joining n-gram occurrences with items would produce two billion rows for the first document."""
    instruction, n_items = generate_text(1, 109), 4000
    items = [
        (item_id, f"{instruction} {generate_text(100 + item_id, 4)}")
        for item_id in range(n_items)
    ]
    suffix = " ".join(items[7][1].split()[-10:])
    docs = documents(
        spark, [(1, f"{instruction} " * 5000), (2, suffix), (3, generate_text(2, 30))]
    )
    expected = [
        (1, 545_000, 545_000, list(range(n_items)), [(0, 545_000)]),
        (2, 10, 10, [7], [(0, 10)]),
        (3, 30, 0, [], []),
    ]
    assert_same_rows(
        find_contamination(docs, benchmark(spark, items)).collect(), expected
    )
    assert [
        row.doc_id for row in drop_contaminated(docs, benchmark(spark, items)).collect()
    ] == [3]


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 10).split()
    docs = documents(
        spark, [(1, " ".join(words[:6])), (2, " ".join(words[6:]))]
    ).coalesce(1)
    assert (
        drop_contaminated(docs, benchmark(spark, [(1, generate_text(1, 10))])).count()
        == 2
    )


def test_finds_no_contamination_with_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert_same_rows(result_df.collect(), [(1, 1, 0, [], [])])
