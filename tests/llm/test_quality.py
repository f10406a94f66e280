"""Tests for the quality rules, with counts checked against a pure Python reference."""

import random
from collections import Counter

import pytest

from cohortloom.llm import queries
from cohortloom.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.test_plans import get_query_plan


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "\n", "\r\n", " ", "é", "#", "😀 ", " "]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
        for n in range(100, 400)
    ]
    rows.append((99, "again and again " * 50_000))
    quality_df = assess_quality(with_clashing_columns(documents(spark, rows)))
    counts_df = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        counts_df.collect(),
        [(row[0], *reference_quality_counts(row[1])) for row in rows],
    )


def test_each_rule_rejects_only_its_target_defect(spark):
    lines = [generate_text(seed, 10) for seed in range(10)]
    text_by_failed_rule = {
        "": generate_text(1, 50),
        "length": generate_text(1, 49),
        "word_length": " ".join(
            word if len(word) < 6 else word * 3 for word in generate_text(1, 60).split()
        ),
        "symbols": generate_text(1, 60) + " " + "#" * 7,
        "stop_words": generate_text(1, 60).upper(),
        "repeated_words": f"{generate_text(1, 26)} {generate_text(2, 48)} {generate_text(1, 26)}",
        "duplicate_lines": "\n".join(f"{line}\nmore\nagain" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    rows = [
        *enumerate(text_by_failed_rule.values()),
        (20, f"{generate_text(1, 24)} {generate_text(2, 48)} {generate_text(1, 24)}"),
    ]
    results = sorted(assess_quality(documents(spark, rows)).collect())
    assert [",".join(row.failed_rules) for row in results] == [*text_by_failed_rule, ""]
    assert [row.doc_id for row in results if row.kept] == [0, 20]


def test_rules_are_configurable(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c d"), (3, None)])
    assert [
        row.doc_id
        for row in drop_low_quality(
            docs, [QualityRule("brief", "n_words", None, 1, 3)]
        ).collect()
    ] == [1]
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="counts"):
        QualityRule("typo", "n_wordz")


def test_filter_preserves_all_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    filtered_df = drop_low_quality(docs)
    assert_same_rows(
        filtered_df.collect(),
        [row for row in docs.collect() if len(split_words(row.text)) >= 50],
    )
    assert drop_low_quality(docs.limit(0)).collect() == []


def test_filter_plan_has_no_shuffle_or_udf_and_splits_text_once(spark, small_dir):
    plan = get_query_plan(
        drop_low_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
    assert plan.count("x0D]+, 0)") == 1


def test_filter_decisions_agree_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labelled_df = (
        queries.quality_rules(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("n_words >= 50")
    )
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05
