"""Tests for the strict, splittable CSV reader. All malformed files here are synthetic."""

import csv
import random

import pytest
from cohortloom.plans.cleaning import clean_customers
from cohortloom.session import clone_session
from cohortloom.sources.files import write_csv, write_sorted_csv_file
from cohortloom.sources.published import RunFolder
from cohortloom.storage import concatenate, size_in_bytes


@pytest.fixture(scope="module")
def small_splits(spark):
    return clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    )


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_parallel_sorted_write_is_byte_identical_to_single_task_write(
    spark, tmp_path, monkeypatch, n_rows
):
    part_sizes = []

    def concatenate_spy(spark, parts, path):
        part_sizes.extend(size_in_bytes(spark, part) for part in parts)
        concatenate(spark, parts, path)

    monkeypatch.setattr("cohortloom.sources.files.concatenate", concatenate_spy)
    cell_expr = r"""if(id % 3 = 0, NULL, 'a,"é\\\n') AS cell"""
    df = spark.range(n_rows).selectExpr("xxhash64(id) AS line_no", "id", cell_expr)
    write_sorted_csv_file(df, f"{tmp_path}/many.csv", "line_no", rows_per_task=100)
    write_csv(
        df.repartition(1).sortWithinPartitions("line_no").drop("line_no"),
        f"{tmp_path}/one",
    )
    (expected,) = (tmp_path / "one").glob("part-*")
    assert (tmp_path / "many.csv").read_bytes() == expected.read_bytes()
    assert max(part_sizes) < 3000
