"""Tests for tables, snapshots and raw files."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when
from farmgate.sources.tables import KeyedTable, Table
from tests.build import frame, quotes
from tests.compare import assert_rows, texts


def part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "t"), "id bigint")


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().columns == ["id"] and table.read().count() == 0


def test_read_returns_latest_replace_and_subsequent_appends(spark, table):
    assert table.append(spark.range(3), "first / 100%") == 3
    assert table.replace(table.read().where("id > 0")) == 2
    assert table.append_once(spark.range(7, 8), "a b") == 1
    assert table.append_once(spark.range(7, 8), "a b") == 0
    assert_rows(table.read_with_labels(), [(1, ""), (2, ""), (7, "a b")])
    assert_rows(table.read_labelled("first / 100%"), [(0,), (1,), (2,)])


def test_failed_replace_leaves_table_readable_and_can_be_retried(spark, table):
    table.replace(spark.range(2))
    failing_expr = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])


def test_read_ignores_writes_without_success_marker(spark, table):
    table.replace(spark.range(1))
    table.append(spark.range(5, 9))
    max(Path(table.path).rglob("_SUCCESS")).unlink()
    assert_rows(table.read(), [(0,)])


def test_append_rejects_dataframe_with_missing_column(spark, table):
    with pytest.raises(Exception, match="`id`"):
        table.append(spark.range(1).toDF("other"))


def test_upsert_keeps_latest_record_per_key_across_compactions(spark, tmp_path):
    schema = "name string, n int"
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, key=["name"], compact_after=2
    )
    for batch_id, name in enumerate(["a", "b", "a", None, None]):
        keyed_table.upsert(
            frame(spark, schema, [(name, batch_id)]), f"batch-{batch_id}"
        )
    assert_rows(keyed_table.read(), [("a", 2), ("b", 1), (None, 4)])
    assert len(keyed_table.current_folders()) == 2 and len(keyed_table.labels()) == 5
