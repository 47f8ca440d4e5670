import pytest

from pagequarry.llm import queries, queries_sql
from tests.support import assert_same_table, data_folder, run_sql

SQL_BY_QUERY = {
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS,
    queries.without_repeated_bytes: queries_sql.WITHOUT_REPEATED_BYTES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_brute_force_sql(spark, query):
    data_dir = data_folder("sf0.001")
    assert_same_table(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))
