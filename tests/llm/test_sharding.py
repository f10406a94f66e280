"""Tests for the Feistel permutation and the shard assignment built on it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import queries
from cohortloom.llm.feistel import permute_index
from cohortloom.llm.numbering import number_rows
from cohortloom.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


def collect_permutation(spark, n: int, seed: int) -> np.ndarray:
    return (
        spark.range(n, numPartitions=1)
        .select(permute_index(F.col("id"), n, seed))
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 17, 64, 65, 10_001])
def test_permutation_is_bijective(spark, n):
    assert sorted(collect_permutation(spark, n, seed=3)) == list(range(n))


def test_permutation_is_uncorrelated_with_input_neighbours_and_other_seeds(spark):
    first = collect_permutation(spark, 20_000, seed=1)
    second = collect_permutation(spark, 20_000, seed=2)
    for left, right in (
        (first, np.arange(20_000)),
        (first[1:], first[:-1]),
        (first, second),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_permutes_large_domain_without_enumerating_it(spark):
    n = 10**12 + 1
    positions = (
        spark.range(n - 1000, n)
        .select(permute_index(F.col("id"), n, 0))
        .toArrow()[0]
        .to_pylist()
    )
    assert len(set(positions)) == 1000 and 0 <= min(positions) and max(positions) < n


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    sharded = assign_shards(docs.withColumn("shard", F.lit("old")), 4).collect()
    assert_same_rows([row[:-2] for row in sharded], docs.collect())
    assert sorted(4 * row.slot + row.shard for row in sharded) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert_same_rows(assign_shards(docs.repartition(3), 4).collect(), sharded)
    assert assign_shards(docs.limit(0), 4).collect() == []


def test_row_numbering_spreads_duplicate_rows_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, n_rows = number_rows(
        session.range(0, 8000, 1, 16).selectExpr("7L AS doc_id")
    )
    assert sorted(row.row_no for row in numbered_df.collect()) == list(range(n_rows))
    assert (
        max(
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in numbered_df.inputFiles()
        )
        <= 2000
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_document_shards_query_balances_row_counts(spark, small_dir):
    rows = queries.document_shards(spark, small_dir).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
