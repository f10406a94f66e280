"""Write a corpus as token ids in training order, in binary shards that a trainer reads sequentially.

Documents are sorted and concatenated into one stream, with an end token after each. The stream is split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot, and shard N holds the Nth range
of slots. Records contain only little-endian ids, so the file and offset of a slot can be computed
directly, and a training run can resume from the number of sequences it has consumed.

An output folder contains `shard-NNNNNNN.bin`, the Parquet table `index` with a checksum per sequence,
the Parquet table `documents` with the location of each document, and `layout.json`, which is written last.
"""

import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.frames import create_small_dataframe
from cohortloom.functions.sql import quote
from cohortloom.llm.batches import slice_batches
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.feistel import permute_index, integer_divide
from cohortloom.llm.numbering import with_partition_offsets
from cohortloom.llm.token_counts import ChunkingSettings, encode_texts
from cohortloom.llm.vocabularies import TokenizerFile
from cohortloom.session import clone_session
from cohortloom.storage import list_child_names, qualified_uri, write_text
from cohortloom.workspace import temporary_folder

LAYOUT_FILE = "layout.json"
INDEX_SCHEMA = "slot long, shard int, byte_offset long, sequence_no long, n_tokens int, n_ends int, crc32 long"
LARGE_CHUNK_SETTINGS = ChunkingSettings(chars=1 << 18)
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing the token stream into sequences and shuffling them.

    Shards are written in reading order, in `waves` passes. Each wave rereads the stored tokens but
    shuffles only those of its own shards, which reduces executor disk usage by a factor of `waves`.
    """

    end_token: int
    sequence_length: int = 2048
    shard_sequences: int = 8192
    seed: int = 0
    waves: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.shard_sequences, self.waves) < 1
            or self.end_token < 0
        ):
            raise ValueError(
                "lengths and waves must be positive, and the end token must not be negative"
            )


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. The last sequence of the stream is padded with end tokens."""

    tokenizer: str
    dtype: str
    n_tokens: int
    end_token: int
    sequence_length: int
    shard_sequences: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs: DataFrame,
    tokenizer_file: TokenizerFile,
    folder: str,
    packing: PackingSettings,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize `docs` into shards in a new or empty `folder`, and return the index with one row per sequence.

    The stream is sorted by the `order_by` columns, nulls first, with ties broken by a hash of the text, so
    the same rows produce identical bytes regardless of storage layout or cluster. Texts are shuffled
    once and tokenized once. A shard is moved to its final name only when complete, and task retries
    are idempotent.

    Null or empty texts are skipped and get no end token. Duplicate rows are kept and extra
    columns are ignored. Empty input produces a layout with no shards. Executors write through
    PyArrow, so `folder` must be on a shared file system that PyArrow supports.
    """
    spark = docs.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    dtype = (
        "<u2"
        if max(tokenizer_file.load().size - 1, packing.end_token) < 1 << 16
        else "<u4"
    )
    index_path = f"{folder}/index"
    with temporary_folder(spark, "tokens") as temp_dir:
        session = clone_session(spark, SHUFFLE_CLEANUP_CONF)
        tokenized = _build_token_blocks(
            _sort_in_stream_order(docs, order_by, session),
            tokenizer_file,
            packing,
            dtype,
        )
        tokenized.write.parquet(f"{temp_dir}/blocks", compression="zstd")
        staged = session.read.schema(tokenized.schema).parquet(f"{temp_dir}/blocks")
        with_offsets, n_tokens = with_partition_offsets(
            staged, F.when(F.col("is_document"), F.col("n_tokens"))
        )
        blocks = with_offsets.filter("NOT is_document")
        layout = ShardLayout(
            tokenizer=tokenizer_file.name,
            dtype=dtype,
            n_tokens=n_tokens,
            end_token=packing.end_token,
            sequence_length=packing.sequence_length,
            shard_sequences=packing.shard_sequences,
            seed=packing.seed,
        )
        shards = range(max(layout.n_shards, 1))
        shards_per_wave = -(-len(shards) // packing.waves)
        for start in shards[::shards_per_wave]:
            index_df = _write_shard_files(
                _pieces(blocks, layout),
                shards[start : start + shards_per_wave],
                layout,
                qualified_uri(spark, folder),
            )
            index_df.write.mode("append").parquet(index_path)
        _build_document_parts(with_offsets.filter("is_document"), layout).write.parquet(
            f"{folder}/documents"
        )
    write_text(spark, f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout), indent=2))
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)


def read_document_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and sequence it overlaps: doc_id, slot, position, token_no and n_tokens.

    Starting at `position`, the sequence in `slot` holds `n_tokens` tokens of the document, beginning with token `token_no`.
    The end token is included. Use this to trace a training step to its documents, or a document to its bytes.
    """
    return spark.read.parquet(f"{folder}/documents")


def read_layout(folder: str) -> ShardLayout:
    """Read the layout of a completed output folder, given as an absolute path or a URI."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Intended for trainers; needs no Spark session."""
    layout = read_layout(folder)
    fs, path = FileSystem.from_uri(folder)
    for shard, slots in groupby(
        range(first_slot, layout.n_sequences),
        lambda slot: slot // layout.shard_sequences,
    ):
        with fs.open_input_file(_shard_path(path, shard)) as stream:
            for slot in slots:
                yield np.frombuffer(
                    stream.read_at(layout.stride, _byte_offset(slot, layout)),
                    layout.dtype,
                )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _byte_offset(slot: int, layout: ShardLayout) -> int:
    return slot % layout.shard_sequences * layout.stride


def _sort_in_stream_order(
    docs: DataFrame, order_by: Sequence[str], session: SparkSession
) -> DataFrame:
    """Range-partition and sort the ids and non-empty texts. Large groups of duplicates are split by source partition."""
    sort_keys = {f"key{i}": F.col(quote(name)) for i, name in enumerate(order_by)}
    sort_keys |= {
        "content": F.xxhash64(sanitize_text()),
        "doc_id": F.col("doc_id"),
        "origin": F.spark_partition_id(),
    }
    texts = docs.filter(F.octet_length("text") > 0)
    keyed = texts.select(
        sanitize_text().alias("text"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    # A union inherits the session of its first DataFrame, and that session cleans up the shuffle files after use.
    session_df = create_small_dataframe(session, [], keyed.schema).union(keyed)
    return (
        session_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _build_token_blocks(
    texts: DataFrame,
    tokenizer_file: TokenizerFile,
    packing: PackingSettings,
    dtype: str,
) -> DataFrame:
    """Tokenize each partition into spans with a partition id (`part`), an offset within it (`place`) and `n_tokens`.

    The output covers the stream twice: as blocks of at most one sequence length, with their `tokens`, and as
    document spans flagged `is_document`, with their `doc_id`.
    """

    def build_span_batch(
        start: int,
        sizes: np.ndarray,
        is_document: bool,
        doc_ids: pa.Array,
        tokens: pa.Array,
    ) -> pa.RecordBatch:
        offsets = start + np.cumsum(sizes) - sizes
        flags = np.full(len(sizes), is_document)
        return pa.record_batch(
            dict(
                doc_id=doc_ids,
                is_document=flags,
                place=offsets,
                n_tokens=sizes,
                tokens=tokens,
            )
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.load()
        end_token = np.array([packing.end_token], np.uint32)
        offset = 0
        for batch in slice_batches(batches):
            doc_ids, contents = batch["doc_id"], batch["text"].to_pylist()
            encoded = [
                np.concatenate([*chunks, end_token])
                for chunks in encode_texts(tokenizer, contents, LARGE_CHUNK_SETTINGS)
            ]
            yield build_span_batch(
                offset,
                np.array(list(map(len, encoded))),
                True,
                doc_ids,
                pa.nulls(len(doc_ids), pa.binary()),
            )
            stream = np.concatenate(encoded).astype(dtype)
            starts = np.arange(0, len(stream), packing.sequence_length)
            blocks = pa.array(
                [block.tobytes() for block in np.split(stream, starts[1:])], pa.binary()
            )
            yield build_span_batch(
                offset,
                np.diff(starts, append=len(stream)),
                False,
                pa.nulls(len(starts), doc_ids.type),
                blocks,
            )
            offset += len(stream)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, is_document boolean, place long, n_tokens long, tokens binary"
    return texts.mapInArrow(tokenize, schema).withColumn("part", F.spark_partition_id())


def _build_document_parts(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    """Build the document-to-sequence mapping described in `read_document_parts`."""
    seq_len = layout.sequence_length
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("n_tokens")
    spanned_sequences = F.explode(
        F.sequence(
            integer_divide(doc_start, seq_len), integer_divide(doc_end - 1, seq_len)
        )
    )
    parts = documents.withColumn(
        "first", F.col("part_start") + F.col("place")
    ).withColumn("sequence_no", spanned_sequences)
    sequence_no = F.col("sequence_no")
    start = F.greatest(doc_start, sequence_no * seq_len)
    return parts.select(
        "doc_id",
        permute_index(sequence_no, layout.n_sequences, layout.seed).alias("slot"),
        (start % seq_len).cast("int").alias("position"),
        (start - doc_start).alias("token_no"),
        (F.least(doc_end, (sequence_no + 1) * seq_len) - start)
        .cast("int")
        .alias("n_tokens"),
    )


def _pieces(blocks: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split each block into one or two pieces at sequence boundaries, returning slot, sequence_no, start and tokens."""
    seq_len = layout.sequence_length
    token_bytes = np.dtype(layout.dtype).itemsize
    start = F.col("part_start") + F.col("place")
    remaining = (seq_len - start % seq_len).cast("int")
    head = F.struct(
        start.alias("start"),
        F.substring("tokens", F.lit(1), remaining * token_bytes).alias("tokens"),
    )
    tail = F.struct(
        (start + remaining).alias("start"),
        F.substr("tokens", remaining * token_bytes + 1).alias("tokens"),
    )
    pieces = blocks.select(F.inline(F.array(head, tail))).filter(F.length("tokens") > 0)
    numbered = pieces.withColumn("sequence_no", integer_divide(F.col("start"), seq_len))
    return numbered.withColumn(
        "slot", permute_index(F.col("sequence_no"), layout.n_sequences, layout.seed)
    )


def _write_shard_files(
    pieces: DataFrame, shards: range, layout: ShardLayout, uri: str
) -> DataFrame:
    """Return the index rows for `shards`. Each shard file is written as a side effect of computing its rows."""
    fields = (
        "slot",
        "shard",
        "byte_offset",
        "sequence_no",
        "n_tokens",
        "n_ends",
        "crc32",
    )
    types = (
        pa.int64(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.int32(),
        pa.int32(),
        pa.int64(),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(
            rows, lambda row: row["slot"] // layout.shard_sequences
        ):
            index_rows = []
            temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for (slot, sequence_no), parts in groupby(
                    shard_rows, itemgetter("slot", "sequence_no")
                ):
                    ids = np.frombuffer(
                        b"".join(part["tokens"] for part in parts), layout.dtype
                    )
                    padding = np.full(
                        layout.sequence_length - len(ids),
                        layout.end_token,
                        layout.dtype,
                    )
                    record = ids.tobytes() + padding.tobytes()
                    stream.write(record)
                    n_ends = np.count_nonzero(ids == layout.end_token)
                    location = (slot, shard, _byte_offset(slot, layout), sequence_no)
                    index_rows.append((*location, len(ids), n_ends, zlib.crc32(record)))
            fs.move(temp_path, _shard_path(folder, shard))
            yield pa.record_batch(list(map(pa.array, zip(*index_rows), types)), fields)

    slot_bounds = (
        shards.start * layout.shard_sequences,
        shards.stop * layout.shard_sequences - 1,
    )
    partition_id = (
        integer_divide(F.col("slot"), layout.shard_sequences) - shards.start
    ).cast("int")
    partitioned = pieces.filter(F.col("slot").between(*slot_bounds)).repartitionById(
        len(shards), partition_id
    )
    return partitioned.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, INDEX_SCHEMA
    )
