"""Queries that run each corpus operator with production settings, given a SparkSession and a data directory.

The directory contains `documents` (doc_id, text, lang, source), `benchmark` (item_id, text) and
`pages` (page_id, url, html), each stored as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.decontamination import find_contamination
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.language import fit_dictionaries, identify_languages
from cohortloom.llm.main_text import extract_main_text
from cohortloom.llm.minhash import SimilaritySettings
from cohortloom.llm.near_duplicates import find_near_duplicates
from cohortloom.llm.quality import assess_quality
from cohortloom.llm.recipe import NUM_SHARDS, read_table, build_training_mixture
from cohortloom.llm.sharding import assign_shards
from cohortloom.llm.token_counts import count_tokens
from cohortloom.llm.token_shards import PackingSettings, write_token_shards
from cohortloom.llm.vocabularies import read_tokenizer
from cohortloom.workspace import resolve_output_folder

TOKEN_LIMIT = 512
END_OF_TEXT = 50256


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and rule results.

    `base_failed` flags documents with fewer than 50 words or more than 50% repeated words.
    """
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["length", "repeated_words"])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a hash of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third of the corpus.

    `rejected` flags predictions whose margin (`score`) is too small to rely on. Documents with a
    null id are in neither the training set nor the holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify_languages(docs, fit_dictionaries(docs.filter(~is_held_out))).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") != F.col("closest")).alias("rejected"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    text_bytes = sanitize_text().cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).select(
        *doc_metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard")
    )


def token_shards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids and return each sequence's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer("byte_bpe_50k.tiktoken")
    return write_token_shards(
        docs, tokenizer, resolve_output_folder(spark, out), PackingSettings(END_OF_TEXT)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture, with its source's target."""
    plan = build_training_mixture(read_table(spark, data_dir, "documents")).plan
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )
