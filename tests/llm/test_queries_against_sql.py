"""Test that queries with a SQL equivalent return the same rows and types as DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from ordertide.llm import queries, statements
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, shop_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{shop_data}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    assert_same_table(
        query(spark, shop_data).select(expected.column_names).toArrow(), expected
    )
