"""Tests for catalog publishing: cross-session visibility and write overhead."""

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farmgate.sources.catalog import Catalog
from farmgate.sources.history import History
from farmgate.sources.tables import Table
from tests.build import SimulatedCrash
from tests.compare import assert_rows, texts
from tests.test_history import make_dated_quotes, n_files_listed


@pytest.fixture
def name():
    return f"shown_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, tmp_path, name):
    table = Table(spark, str(tmp_path / "it's 100% ${here}"), "id bigint")
    table.publish(name)
    return table


def test_append_overhead_stays_constant(spark, table, name, monkeypatch):
    statements, original_sql = [], SparkSession.sql

    def record_sql(session, statement):
        statements[-1].append(re.sub(r"\d", "0", statement))
        return original_sql(session, statement)

    monkeypatch.setattr(SparkSession, "sql", record_sql)
    n_listed_before = n_files_listed(spark)
    for i in range(20):
        statements.append([])
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert statements[0] and statements[-1] == statements[0]
    assert n_files_listed(spark) == n_listed_before
    assert_rows(spark.newSession().table(name), zip(range(20)))


def test_reader_sees_consistent_snapshot_during_writes(spark, table, name, monkeypatch):
    table.replace(spark.range(2), "a / 100% 'b'")
    reader = spark.newSession()
    snapshots = []
    original_sql = SparkSession.sql
    initial_df = reader.table(name)

    def run_then_read(session, statement):
        result = original_sql(session, statement)
        snapshots.append("".join(row[0] for row in texts(reader.table(name))))
        return result

    monkeypatch.setattr(SparkSession, "sql", run_then_read)
    table.append(spark.range(2, 4))
    table.replace(spark.range(7, 9))
    assert list(dict.fromkeys(snapshots)) == ["01", "0123", "78"]
    assert_rows(initial_df, [(0,), (1,)])


def test_next_write_recovers_from_failed_catalog_refresh(
    spark, table, name, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    table.append(spark.range(1))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Catalog, "refresh", simulate_crash)
        table.append(spark.range(1, 2))
    spark.range(90, 99).write.parquet(f"{table.path}/00000003/append_")
    Path(table.path, "00000003/append_/_SUCCESS").unlink()
    assert_rows(spark.table(name), [(0,)])
    Table(spark, table.path, table.schema).append(spark.range(2, 3))
    assert_rows(spark.table(name), zip(range(3)))


def test_sql_prunes_month_partitions_before_listing_files(spark, tmp_path, name):
    history = History(spark, str(tmp_path))
    history.append(
        make_dated_quotes(spark, "2023-01-15", "2024-01-15", "2024-02-15", None)
    )
    history.publish(name)
    history.append(make_dated_quotes(spark))
    history.append(make_dated_quotes(spark, "2024-01-20", first_id=5))

    reader = spark.newSession()
    n_listed_before = n_files_listed(spark)
    january_sql = (
        f"SELECT id FROM {name}_partitioned WHERE ref_year = 2024 AND ref_month = 1"
    )
    assert_rows(reader.sql(january_sql), [(2,), (5,)])
    assert n_files_listed(spark) - n_listed_before == 2
    assert texts(reader.table(name)) == texts(history.read())


def test_publish_rejects_invalid_names_and_non_parquet_tables(spark, table, tmp_path):
    with pytest.raises(ValueError, match="plain view name"):
        table.publish("a; DROP VIEW b")
    with pytest.raises(ValueError, match="Parquet"):
        Table(spark, str(tmp_path), "id bigint", "csv").publish("lines")
