"""Tests for ``JdbcTable`` against a stubbed Spark JDBC source; no database is started."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from farmgate import schemas
from farmgate.cli import main
from farmgate.plans.lake import select_dashboard_source
from farmgate.sources.history import Lookup
from farmgate.sources.jdbc import PORTUGUESE_COLUMNS, JdbcHistory, JdbcTable
from tests.build import frame, quotes, raw_json, write_files
from tests.compare import get_physical_plan, texts


@pytest.fixture
def table(spark):
    # Dummy URL and password; no connection is established.
    credentials = {"password": "made-up"}
    return JdbcTable(
        spark,
        "jdbc:none:x",
        "precos",
        schemas.HISTORY,
        credentials,
        PORTUGUESE_COLUMNS,
        4,
    )


@pytest.fixture
def rows(spark):
    return quotes(spark, [("soja", "A", "2024-01-01", "1.00")])


def test_unreachable_database_falls_back_to_next_layer(spark, lake, table):
    assert select_dashboard_source(spark, lake, history=table).source == "none"
    assert "made-up" not in repr(table)


def test_read_partitions_by_id_and_renames_columns(spark, table, rows, monkeypatch):
    partition_calls = []

    def fake_jdbc_read(reader, url, name, *partition_args, properties):
        partition_calls.append(partition_args)
        if partition_args:
            return rows.withColumnsRenamed(PORTUGUESE_COLUMNS)
        return frame(spark, "low int, high int", [(3, 900)])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    assert texts(table.read()) == texts(rows)
    assert partition_calls == [(), ("id", 3, 900, 4)]


@pytest.fixture
def connection(monkeypatch) -> Mock:
    """Return a mock JDBC connection that also records Spark's JDBC writes."""
    connection = Mock()
    connection.createStatement = lambda: connection
    connection.executeLargeUpdate.return_value = 1

    def fake_jdbc_write(writer, url, name, mode, properties):
        connection.write(name, mode, writer._df.columns[1])

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(JdbcTable, "_connect", lambda table: connection)
    return connection


def recorded_calls(connection) -> list[str]:
    calls = (
        " ".join(map(str, [name, *args])) for name, args, _ in connection.mock_calls
    )
    return [re.sub(r"executeLargeUpdate |(?<=precos_)\w+", "", call) for call in calls]


STAGING_CALLS = ["write precos_ errorifexists produto"]
SWAP_CALLS = [
    "setAutoCommit False",
    "DELETE FROM precos",
    "INSERT INTO precos (id, produto, regiao, data_referencia, preco, unidade, data_coleta) "
    "SELECT DISTINCT * FROM precos_",
]
CLEANUP_CALLS = ["setAutoCommit False", "DROP TABLE precos_", "commit", "close"]


def test_replace_swaps_in_staged_rows_in_one_transaction(table, rows, connection):
    assert (table.replace(rows), table.append(rows)) == (1, 1)
    append_call = "write precos append produto"
    assert recorded_calls(connection) == [
        *STAGING_CALLS,
        *SWAP_CALLS,
        "commit",
        "close",
        *CLEANUP_CALLS,
        append_call,
    ]


def test_staging_failure_leaves_target_table_unchanged(table, rows, connection):
    connection.write.side_effect = OSError("connection reset")
    with pytest.raises(OSError):
        table.replace(rows)
    assert recorded_calls(connection) == [*STAGING_CALLS, *CLEANUP_CALLS]


@pytest.mark.parametrize("outcome", [ValueError("constraint violated"), 0])
def test_swap_rolls_back_on_error_or_row_count_mismatch(
    table, rows, connection, outcome
):
    connection.executeLargeUpdate.side_effect = [5, outcome, 0]
    with pytest.raises(ValueError):
        table.replace(rows)
    assert recorded_calls(connection) == [
        *STAGING_CALLS,
        *SWAP_CALLS,
        "rollback",
        "close",
        *CLEANUP_CALLS,
    ]


def test_replace_propagates_connection_error_and_logs_cleanup_failure(
    table, rows, caplog
):
    with pytest.raises(Exception, match="No suitable"):
        table.replace(rows)
    assert "could not be dropped" in caplog.text


@pytest.fixture
def database(spark, tmp_path, monkeypatch) -> str:
    """Return the config file path for a fake database backed by a Parquet directory."""
    parquet_dir = str(tmp_path / "precos")
    dates = ("2023-12-31", "2024-01-01", "2024-02-01", None)
    existing_df = quotes(
        spark, [("soja", "A", day, "1.00") for day in dates], first_id=40
    )
    existing_df.withColumnsRenamed(PORTUGUESE_COLUMNS).write.parquet(parquet_dir)

    def fake_jdbc_read(reader, url, name, *partition_args, properties):
        return spark.sql(
            f"SELECT * FROM {name.replace('precos', f'parquet.`{parquet_dir}`')}"
        )

    def fake_jdbc_write(writer, url, name, mode, properties):
        writer.parquet(parquet_dir, mode)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    config_path = tmp_path / "database.toml"
    config_path.write_text('url = "jdbc:none:x"\nname = "precos"\nportuguese = true')
    return str(config_path)


def test_month_filters_are_pushed_down_as_date_ranges(spark, database):
    history = JdbcHistory.from_file(spark, database)
    dec_jan_df = history.read_months([202312, 202401])
    assert texts(dec_jan_df, "id") == [("40",), ("41",)]
    assert re.search(
        r"PushedFilters: .*OrEqual\(data_referencia,2023-12-01",
        get_physical_plan(dec_jan_df),
    )
    assert texts(history.read_months([0, 202312, 202402]), "id") == [
        ("40",),
        ("42",),
        ("43",),
    ]
    assert history.read_months([]).isEmpty()
    assert texts(history.lookup(Lookup("soja", end=date(2023, 12, 31))), "id") == [
        ("40",)
    ]


def test_load_and_status_commands_use_configured_database(
    spark, database, tmp_path, capsys
):
    lake = tmp_path / "lake"
    records = raw_json(("soja", "A", "1/1/2024", 1), ("soja", "A", "2/1/2024", 3))
    write_files(str(lake / "raw"), {"a.json": records})
    main(["transform", "--lake", str(lake)])
    for command in ("load", "load", "status"):
        main([command, "--lake", str(lake), "--database", database])

    inserted_df = JdbcHistory.from_file(spark, database).read().where("id > 43")
    assert texts(inserted_df, "ref_date", "price") == [("2024-01-02", "3.00")]
    assert "|dashboard|history|5|" in capsys.readouterr().out.replace(" ", "")
    assert not (lake / "warehouse/quotes").exists()
