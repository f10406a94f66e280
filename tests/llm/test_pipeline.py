"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from cohortloom.frames import create_small_dataframe
from cohortloom.storage import exists
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    split_words,
)

BENCHMARK_QUESTION = generate_text(999, 30)
CLEAN_ROWS = [
    (100 + i, generate_text(100 + i, 120), "en", "abc"[i % 3]) for i in range(60)
]
DEFECTIVE_ROWS = [
    (200, "too short", "en", "a"),
    (201, "buy the thing " * 40, "en", "a"),
    (202, CLEAN_ROWS[0][1], "en", "b"),
    (203, replace_random_words(CLEAN_ROWS[1][1], 1, 1), "en", "c"),
    (
        204,
        f"{generate_text(204, 60)} {BENCHMARK_QUESTION.upper()} {generate_text(205, 60)}",
        "en",
        "a",
    ),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs = documents(spark, CLEAN_ROWS + DEFECTIVE_ROWS)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs.append(docs.collect())
    *filtered, mixed, sharded = outputs
    clean_ids = [row[0] for row in CLEAN_ROWS]
    expected = [clean_ids + [202, 203, 204], clean_ids + [204], clean_ids]
    assert [sorted(row.doc_id for row in rows) for rows in filtered] == expected
    word_counts = {
        source: sum(len(split_words(row.text)) for row in mixed if row.source == source)
        for source in "abc"
    }
    assert word_counts == {
        "a": 4800,
        "b": pytest.approx(2000, abs=60),
        "c": pytest.approx(4000, abs=60),
    }
    assert sorted(row[:4] for row in sharded) == sorted(mixed)
    assert sorted(8 * row.slot + row.shard for row in sharded) == list(
        range(len(mixed))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_run_handles_edge_case_rows_and_preserves_clashing_columns(
    spark, data_dir, rows
):
    docs = with_clashing_columns(documents(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert {row[:4] for row in result.collect()} == {
        row for i, row in enumerate(rows) if i in (6, 8, 10, 12)
    }


def test_intermediate_tables_are_deleted_after_next_write_and_on_failure(
    spark, data_dir, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def spy_stage(session, docs, input_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([exists(session, path) for path in input_paths])
        if len(input_paths) == 4:
            raise RuntimeError("stopped")
        return docs

    documents(spark, CLEAN_ROWS).write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 5)
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir)
    assert exists_by_stage == [
        [True],
        [True, True],
        [True, False, True],
        [True, False, False, True],
    ]
    assert [exists(spark, path) for path in input_paths] == [True, False, False, False]


def test_cli_writes_shards_and_refuses_to_overwrite_output(
    spark, data_dir, out, monkeypatch
):
    documents(spark, CLEAN_ROWS).write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([data_dir, "--out", out])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([data_dir, "--out", out])
    written_rows = spark.read.parquet(out).collect()
    assert sorted(row[:4] for row in written_rows) == CLEAN_ROWS
    assert sorted(8 * row.slot + row.shard for row in written_rows) == list(
        range(len(CLEAN_ROWS))
    )
