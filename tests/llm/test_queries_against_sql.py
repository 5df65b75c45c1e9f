"""Test that search queries match their reference SQL on the sample data, with no loss of recall."""

import pytest

from tests.support import assert_matches_sql
from tickloom.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.benchmark_leaks: queries_sql.CONTAINED_ITEMS_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.nearest_vectors: queries_sql.TOP_K_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_matches_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)
