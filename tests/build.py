"""Build small test tables from literal rows. Decimals, dates and timestamps may be strings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farmgate import schemas
from farmgate.sources.tables import Table


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, padding missing trailing values with nulls."""
    arrow_schema, rows = to_arrow_schema(StructType.fromDDL(schema)), list(rows)
    columns = (
        pa.array([row[index] if index < len(row) else None for row in rows]).cast(
            field.type
        )
        for index, field in enumerate(arrow_schema)
    )
    return pa.table(list(columns), schema=arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def quotes(
    spark: SparkSession, rows: Iterable[Sequence], first_id: int = 1
) -> DataFrame:
    """Build a price history from (product, region, date, price[, unit="saca"[, time]]) rows."""
    rows_with_unit = (row if len(row) > 4 else (*row, "saca") for row in rows)
    return frame(
        spark,
        schemas.HISTORY,
        ((n, *row) for n, row in enumerate(rows_with_unit, first_id)),
    )


def make_price_history(spark: SparkSession, **prices: Iterable) -> DataFrame:
    """Build a price history from per-product prices, with a fixed region and date."""
    rows = [
        (product, "A", "2024-01-01", str(price))
        for product in prices
        for price in prices[product]
    ]
    return quotes(spark, rows)


def raw_json(*records: Sequence) -> str:
    """Serialize (product, region, date, price[, unit[, time]]) records as JSON for a raw file."""
    field_names = (
        "produto",
        "regiao",
        "data_referencia",
        "preco",
        "unidade",
        "data_coleta",
    )
    return json.dumps(
        [dict(zip(field_names, record)) for record in records], ensure_ascii=False
    )


def write_files(directory: str, files: dict[str, str]) -> None:
    """Write text files to a directory, creating it if needed."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        Path(directory, name).write_bytes(content.encode())


def html_table(
    *rows: Sequence[str], caption: str = "Preços", headers: Sequence[str] = ()
) -> str:
    """Render rows as an HTML table with an optional header row."""
    head = (
        "<tr>" + "".join(f"<th>{text}</th>" for text in headers) + "</tr>"
        if headers
        else ""
    )
    body = "".join(
        "<tr>" + "".join(f"<td>{text}</td>" for text in row) + "</tr>" for row in rows
    )
    return f"<table><caption>{caption}</caption>{head}{body}</table>"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def fail_next_write(monkeypatch, path_suffix: str, after_write: bool = False) -> None:
    """Inject a crash before or after the next write to a table with the given path suffix."""
    original_write = Table._write
    crash_pending = [True]

    def write_or_crash(table, *args):
        if not (table.path.endswith(path_suffix) and crash_pending):
            return original_write(table, *args)
        crash_pending.clear()
        if after_write:
            original_write(table, *args)
        raise SimulatedCrash(table.path)

    monkeypatch.setattr(Table, "_write", write_or_crash)
