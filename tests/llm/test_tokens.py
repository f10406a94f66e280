"""Tests for token counts (compared with unchunked encoding) and token shards (verified by an exact round trip)."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from cohortloom.llm import queries, word_memo
from cohortloom.llm.__main__ import main
from cohortloom.llm.token_counts import (
    ChunkingSettings,
    count_tokens,
    encode_texts,
    encode_in_chunks,
)
from cohortloom.llm.token_shards import (
    PackingSettings,
    read_document_parts,
    read_layout,
    read_sequences,
    write_token_shards,
)
from cohortloom.llm.vocabularies import read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

END = 50256
TEXT_FRAGMENTS = [
    *(
        "word",
        " the",
        "'ll",
        "'",
        "ll",
        "123",
        "<|endoftext|>",
        "<|",
        "<s>",
        "é",
        "İ",
        "漢字",
        "😀",
        "𒀀",
        "\x00",
    ),
    *(" ", " ", "\n", "\r\n", " ", " " * 70, "a" * 150, "=" * 90, "7" * 61),
]


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_chunked_encoding_matches_unchunked_encoding(name):
    tokenizer = read_tokenizer(name).load()
    rng = random.Random(4)
    for _ in range(150):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 120)))
        chunking = ChunkingSettings(rng.randint(100, 300), rng.randint(1, 50))
        [expected_ids] = tokenizer.ids_of_each([text])
        assert (
            np.concatenate(list(encode_in_chunks(tokenizer, text, chunking))).tolist()
            == expected_ids.tolist()
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_whitespace_split_encoding_matches_reference_tokenizer(
    library, monkeypatch, name
):
    monkeypatch.setattr(word_memo, "MAX_MEMO_BYTES", 50_000)
    # A tiktoken rank file defines no special tokens, so they are encoded as plain text.
    monkeypatch.setattr(library, "encode_special_tokens", name.endswith(".tiktoken"))
    tokenizer = read_tokenizer(name).load()
    rng = random.Random(5)
    separators = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ] + list("\u180e\u200b\ufeff")
    for _ in range(3000):
        lengths = rng.choices([0, 2, 12, 12], k=rng.randint(0, 5))
        texts = [
            "".join(
                rng.choices(TEXT_FRAGMENTS + separators + [" ", "\n"] * 10, k=length)
            )
            for length in lengths
        ]
        actual_ids = [
            np.concatenate(list(chunks)).tolist()
            for chunks in encode_texts(tokenizer, texts, ChunkingSettings(300, 80))
        ]
        assert actual_ids == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_chunk_overlap_grows_only_as_needed(monkeypatch):
    tokenizer = read_tokenizer("byte_bpe_50k.json").load()
    chunk_lengths = []
    original_encode = tokenizer.with_boundaries
    monkeypatch.setattr(
        tokenizer,
        "with_boundaries",
        lambda text: chunk_lengths.append(len(text)) or original_encode(text),
    )
    text = f"{generate_text(1, 5000)} {'ab' * 1500} {generate_text(2, 5000)}"
    assert sum(
        map(len, encode_in_chunks(tokenizer, text, ChunkingSettings(1000, 100)))
    ) == len(tokenizer.ids_of_each([text])[0])
    assert 1000 < max(chunk_lengths) <= 4 * 3000 and sum(chunk_lengths) < 2 * len(text)


def test_edge_case_token_counts_match_reference_tokenizer(spark, library):
    rows = [*EDGE_CASE_ROWS, (20, "a<|endoftext|>b")]
    tokenizer_file = read_tokenizer("byte_bpe_50k.json")
    texts = [(row[0], row[1] or "") for row in rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(library.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(
        count_tokens(
            with_clashing_columns(documents(spark, rows)), tokenizer_file
        ).collect(),
        expected,
    )
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []


def test_shards_round_trip_token_stream_and_support_reading_from_offset(
    spark, library, out
):
    packing = PackingSettings(END, sequence_length=1000, shard_sequences=90)
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    index = sorted(
        write_token_shards(
            docs, read_tokenizer("byte_bpe_50k.tiktoken"), out, packing
        ).collect()
    )
    sequences = list(read_sequences(out))
    layout = read_layout(out)

    assert (
        [row.slot for row in index]
        == list(range(layout.n_sequences))
        != [row.sequence_no for row in index]
    )
    assert [row.crc32 for row in index] == [
        zlib.crc32(ids.tobytes()) for ids in sequences
    ]
    in_stream_order = sorted(index, key=lambda row: row.sequence_no)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in in_stream_order]
    ).tolist()
    texts = [
        row.text
        for row in docs.orderBy("doc_id", F.xxhash64("text")).collect()
        if row.text
    ]
    assert stream == [
        token
        for text in texts
        for token in (*library.encode(text, add_special_tokens=False).ids, END)
    ]
    assert sum(row.n_ends for row in index) == len(texts)

    shard_sizes = [file.stat().st_size for file in sorted(Path(out).glob("*.bin"))]
    assert (
        len(shard_sizes) > packing.waves
        and set(shard_sizes[:-1]) == {90 * 2000}
        and sum(shard_sizes) == 2000 * len(index)
    )
    np.testing.assert_array_equal(list(read_sequences(out, 177)), sequences[177:])


def test_shard_bytes_depend_on_rows_and_seed_but_not_partitioning(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(40)])
    tokenizer_file = read_tokenizer("piece_bpe_32k.model")

    def write_and_read_shards(name: str, df, **settings) -> list[bytes]:
        write_token_shards(
            df,
            tokenizer_file,
            f"{tmp_path}/{name}",
            PackingSettings(70_000, 64, 20, **settings),
        )
        return [shard.read_bytes() for shard in sorted(tmp_path.glob(f"{name}/*.bin"))]

    shards = write_and_read_shards("a b", docs, waves=2)
    assert (
        write_and_read_shards("b", docs.coalesce(1), waves=1)
        == shards
        != write_and_read_shards("c", docs, waves=1, seed=1)
    )
    assert (
        write_and_read_shards(
            "d", docs.repartition(5, "text").sortWithinPartitions("text"), waves=1
        )
        == shards
    )
    assert read_layout(f"{tmp_path}/b").dtype == "<u4"
    with pytest.raises(FileExistsError):
        write_and_read_shards("b", docs)


def test_documents_are_reconstructed_from_parts_in_requested_order(spark, library, out):
    texts = {f"page-{n}": generate_text(n, 1 + 7 * n) for n in range(25)}
    docs = spark.createDataFrame(
        [(*row, -len(row[1])) for row in texts.items()], ["doc_id", "text", "a.b"]
    )
    packing = PackingSettings(END, sequence_length=50, shard_sequences=16, waves=1)
    index = write_token_shards(
        docs, read_tokenizer("byte_bpe_50k.tiktoken"), out, packing, order_by=["a.b"]
    )
    sequences = list(read_sequences(out))
    sequence_no_by_slot = dict(index.select("slot", "sequence_no").collect())
    tokens_by_doc: dict[str, list[int]] = {}
    for part in sorted(
        read_document_parts(spark, out).collect(),
        key=lambda part: (sequence_no_by_slot[part.slot], part.position),
    ):
        ids = tokens_by_doc.setdefault(part.doc_id, [])
        assert len(ids) == part.token_no
        ids += sequences[part.slot][
            part.position : part.position + part.n_tokens
        ].tolist()
    assert list(tokens_by_doc.items()) == [
        (doc_id, [*library.encode(texts[doc_id]).ids, END])
        for doc_id in reversed(texts)
    ]


def test_corpus_without_tokens_writes_layout_but_no_shards(spark, tmp_path):
    for name, rows in (("empty", []), ("blank", [(1, None), (2, "")])):
        output_dir = f"{tmp_path}/{name}"
        index = write_token_shards(
            documents(spark, rows),
            read_tokenizer("byte_bpe_50k.json"),
            output_dir,
            PackingSettings(END),
        )
        assert index.collect() == list(read_sequences(output_dir)) == []


def test_long_whitespace_runs_match_reference_tokenizer(library):
    text = "a" + " " * 1_100_000 + "b" + "\n" * 1_100_000
    assert (
        read_tokenizer("byte_bpe_50k.tiktoken").load().ids_of_each([text])[0].tolist()
        == library.encode(text).ids
    )


def test_token_counts_and_token_shards_queries_agree(spark, small_dir, tmp_path, out):
    counts = queries.token_counts(spark, small_dir).collect()
    assert all(row.over_limit == (row.n_tokens > 512) for row in counts)
    main(["token_shards", small_dir, "--out", out, "--save", f"{tmp_path}/index"])
    n_tokens_written = (
        spark.read.parquet(f"{tmp_path}/index").groupBy().sum("n_tokens").first()[0]
    )
    assert (
        n_tokens_written
        == read_layout(out).n_tokens
        == sum(row.n_tokens + 1 for row in counts)
    )
