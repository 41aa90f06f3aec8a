"""Parity tests comparing each query expressible in SQL with its DuckDB result."""

import pytest

from farmgate.queries import (
    warehouse,
    warehouse_sql,
)
from tests.compare import assert_matches_sql, run_duckdb, collect_tuples


@pytest.mark.parametrize(
    "query, sql, table",
    [
        (
            warehouse.merge_commodity_dimension,
            warehouse_sql.MERGED_COMMODITIES,
            "dim_commodity",
        ),
        (warehouse.merge_region_dimension, warehouse_sql.MERGED_REGIONS, "dim_region"),
    ],
    ids=["commodities", "regions"],
)
def test_merged_dimension_preserves_existing_rows_and_has_unique_ids(
    spark, data_dir, query, sql, table
):
    merged_df = query(spark, data_dir)
    assert_matches_sql(merged_df.drop("id"), data_dir, sql)
    assert_matches_sql(
        merged_df.where("NOT is_new").drop("is_new"), data_dir, f"FROM {table}"
    )
    assert merged_df.select("id").dropna().distinct().count() == merged_df.count()


def test_append_inserts_only_new_quotes_with_unique_ids(spark, data_dir):
    inserted_df = warehouse.append_new_quotes(spark, data_dir)
    assert_matches_sql(inserted_df.drop("id"), data_dir, warehouse_sql.INSERTED_QUOTES)
    ids = collect_tuples(inserted_df.select("id")) + collect_tuples(
        run_duckdb(data_dir, "SELECT id FROM quotes")
    )
    assert len(set(ids) - {(None,)}) == len(ids)
