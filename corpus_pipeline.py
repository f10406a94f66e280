"""From raw documents to a shuffled training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the data folder. Its result is
materialized as Parquet, so losing an executor never triggers recomputation of an earlier stage.

Every stage reads texts in full, treats null text as empty, treats rows with null or duplicate ids
as separate documents, and returns empty output for empty input. Extra columns are passed through
regardless of name, except for `shard` and `slot`, which the last stage overwrites.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.near_duplicates import drop_near_duplicates
from cohortloom.llm.quality import drop_low_quality
from cohortloom.llm.recipe import NUM_SHARDS, read_table, build_training_mixture
from cohortloom.llm.sharding import assign_shards, sort_by_shard_and_slot, write_shards
from cohortloom.session import build_session, configure_shuffle_partitions
from cohortloom.storage import exists, size_in_bytes
from cohortloom.workspace import materialize, temporary_tables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, gets its target word share."""
    return build_training_mixture(docs).documents


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`, treating copies independently, and sort by those columns."""
    return sort_by_shard_and_slot(assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each intermediate table is deleted once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_transform) = STAGES
    with ExitStack() as cleanup_stack:
        for name, transform in intermediate_stages:
            with cleanup_stack.pop_all():
                materialize_temp = cleanup_stack.enter_context(
                    temporary_tables(spark, name)
                )
                docs = materialize_temp(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), final_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards. Fail fast if the output folder already exists."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the Parquet shards"
    )
    args = parser.parse_args(argv)

    spark = build_session("corpus-pipeline")
    if exists(spark, args.out):
        parser.error(f"{args.out} exists already")
    configure_shuffle_partitions(
        spark, size_in_bytes(spark, f"{args.data_dir}/documents.parquet")
    )
    write_shards(run(spark, args.data_dir), args.out)


if __name__ == "__main__":
    main()
