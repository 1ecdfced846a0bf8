import duckdb
import pytest

from holdback.llm import queries_sql
from holdback.llm.__main__ import main
from holdback.llm.tables import SCHEMAS
from tests.llm.support import data_dir, to_sorted_tuples


@pytest.mark.parametrize("name", ["web_archive", "near_duplicates"])
def test_query_output_matches_reference_sql(spark, tmp_path, name):
    main([name, "--data-dir", data_dir("sf0.01"), "--results-folder", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / name))
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir('sf0.01')}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert (result_df.columns, to_sorted_tuples(result_df.collect())) == (
            list(expected.columns),
            to_sorted_tuples(expected.fetchall()),
        )
