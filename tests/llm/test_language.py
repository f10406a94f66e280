"""Tests for compression-based language identification."""

import pytest

from cohortloom.llm import queries
from cohortloom.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic training sentences.
SAMPLES = [
    (
        1,
        "the weather is fine and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das wetter ist schön und die kinder spielen mit ihren freunden im garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (4, "1234 !!!", "digits"),
    (5, None, "nothing"),
    (6, "no language is known for this one", None),
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(with_clashing_columns(documents(spark, SAMPLES)))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    ground_truth_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = (
        queries.language_id(spark, medium_dir)
        .join(ground_truth_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 0.25 < len(rows) / ground_truth_df.count() < 0.4
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    relabel_expr = "if(crc32(binary(string(doc_id))) % 3 = 1, 'leak', lang) AS lang"
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "doc_id", "text", relabel_expr
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    actual, expected = (
        sorted(queries.language_id(spark, folder).collect())
        for folder in (str(tmp_path), small_dir)
    )
    assert actual == expected


def test_low_margins_and_texts_without_letters_are_undetermined(spark, dictionaries):
    assert set(dictionaries) == {"en", "de", "ru"}
    texts = [
        "THE CHILDREN ARE IN THE GARDEN!",
        "Die Kinder spielen.",
        "Дети играют в саду",
    ]
    texts += ["天気がいい", "12 € 😀", "", None]
    predictions = sorted(
        identify_languages(
            documents(spark, list(enumerate(texts))), dictionaries
        ).collect()
    )
    assert [row.language for row in predictions] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [(row.closest, row.margin) for row in predictions[3:]] == [
        ("de", 0),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]


def test_long_text_is_not_truncated(spark, dictionaries):
    text = f"{SAMPLES[0][1]} " * 3_000 + f"{SAMPLES[1][1]} " * 12_000
    assert (
        identify_languages(documents(spark, [(1, text)]), dictionaries).first().language
        == "de"
    )


def test_handles_edge_case_rows_and_empty_inputs(spark, dictionaries):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert identify_languages(docs, dictionaries).count() == len(EDGE_CASE_ROWS)
    assert identify_languages(docs.limit(0), dictionaries).collect() == []
    assert {
        row.closest
        for row in identify_languages(docs, fit_dictionaries(docs.limit(0))).collect()
    } == {"und"}


def test_dictionary_size_is_bounded_regardless_of_corpus_size(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 300), "en") for doc_id in range(200)]
    )
    assert (
        300
        < len(fit_dictionaries(docs, sample_rows=10, excerpt_chars=40)["en"])
        <= 10 * 41
    )
