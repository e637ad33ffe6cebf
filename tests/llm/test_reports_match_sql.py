import duckdb
import pytest

from firmlake.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["repeated_passages", "benchmark_overlap"])
def test_report_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        sql_result = connection.sql(getattr(queries_sql, name.upper()))
        columns = sql_result.columns
        expected = sql_result.fetchall()
    report_df = getattr(queries, name)(spark, str(data_dir))
    assert report_df.columns == columns
    assert any(n_matched_words for _, _, n_matched_words, *_ in expected)
    assert_same_rows(report_df, expected)
