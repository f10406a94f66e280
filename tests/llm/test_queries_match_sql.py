"""Tests that compare the corpus queries with their brute-force reference SQL."""

import pytest

from cohortloom.llm import queries, queries_sql
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    queries.quality_rules: queries_sql.QUALITY_VERDICTS,
    queries.benchmark_contamination: queries_sql.CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)
