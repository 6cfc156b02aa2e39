"""Compare queries with their reference SQL on sample tables with added nulls and duplicates."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

from feedhouse.llm import expected_sql, queries


@pytest.mark.parametrize(
    ("query", "sql", "table", "id_column", "text_column"),
    [
        (
            queries.substring_dedup,
            "WORDS_OUTSIDE_REPEATS",
            "documents",
            "doc_id",
            "text",
        ),
        (queries.warc_round_trip, "ARCHIVED_PAGES", "pages", "page_id", "html"),
    ],
)
def test_query_matches_reference_sql(
    spark, data_dir, tmp_path, query, sql, table, id_column, text_column
):
    source_df = queries.load(spark, data_dir, table)
    row_id = col(id_column)
    duplicates_df = source_df.filter(row_id < 30).withColumns(
        {id_column: row_id + 10**9, text_column: when(row_id % 3 > 0, col(text_column))}
    )
    source_df.union(duplicates_df).write.parquet(f"{tmp_path}/{table}.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{tmp_path}/{table}.parquet/*.parquet'"
        )
        expected = connection.sql(getattr(expected_sql, sql))
        result = query(spark, str(tmp_path))
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())
