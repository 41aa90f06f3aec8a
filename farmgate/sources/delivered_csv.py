"""Reader for externally produced CSV files that resolves columns by header name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    btrim,
    coalesce,
    count,
    count_if,
    create_map,
    get,
    is_valid_utf8,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from farmgate import filesystem, schemas
from farmgate.scaling.joins import with_broadcast_hint
from farmgate.scaling.scratch import MaterializedResult, materialize, store
from farmgate.sources.csv_records import read_records

# Maps Portuguese headers to the canonical quote and summary column names.
HEADER_NAMES = {
    "produto": "product",
    "regiao": "region",
    "data_referencia": "ref_date",
    "preco": "price",
    "unidade": "unit",
    "data_coleta": "collected_at",
    "preco_medio": "avg_price",
    "preco_min": "min_price",
    "preco_max": "max_price",
    "qtd_registros": "n_quotes",
}
# Columns that a quote delivery may omit, with their default values.
OPTIONAL_QUOTE_COLUMNS = {
    "region": None,
    "unit": schemas.SACK_UNIT,
    "collected_at": None,
}

# A plain cast would parse "2024" as January 1 and the spreadsheet serial date 45321 as a year.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_PATTERNS_BY_TYPE = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}([T ]\d\d?:\d\d(:\d\d(\.\d{{1,9}})?)?)?",
}


class DeliveryRefused(ValueError):
    """Raised when an entire delivered file is unusable."""


@dataclass(frozen=True)
class DeliveredCsv:
    """A read-only ``Source`` for a UTF-8 CSV file with a header, or a directory of such files.

    Each file is parsed using its own header. Columns may appear in any order, with English or
    Portuguese names. Extra columns are ignored.
    """

    spark: SparkSession
    path: str
    schema: str = schemas.QUOTE
    optional: Mapping[str, str | None] = field(
        default_factory=OPTIONAL_QUOTE_COLUMNS.copy
    )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the rows that parsed without violations."""
        columns = StructType.fromDDL(self.schema).names
        return self.lines().where(size("violations") == 0).select(columns)

    def lines(self) -> DataFrame:
        """Return every record's parsed values, ``violations`` and raw text (``line``).

        ``file`` and ``line_number`` locate the record, and ``line_id`` increases across the whole
        delivery. Unparseable values become null, and malformed quoting does not affect other
        lines. Raises ``DeliveryRefused`` if any file is missing a required column.
        """
        schema = StructType.fromDDL(self.schema)
        records, headers = self._with_headers(
            [n for n in schema.names if n not in self.optional]
        )

        def get_cell(name: str) -> Column:
            position = array_position("titles", name).cast("int")
            cell = nullif(get("cells", position - 1), lit(""))
            return when(position > 0, cell).otherwise(lit(self.optional.get(name)))

        values = {
            column.name: _parse_column(get_cell(column.name), column.dataType)
            for column in schema
        }
        checks = {
            "not_utf8": ~is_valid_utf8("text"),
            "broken_quotes": isnull("cells"),
            "wrong_number_of_fields": array_size("cells") != array_size("titles"),
            **{
                f"{n}_unreadable": get_cell(n).isNotNull() & v.isNull()
                for n, v in values.items()
            },
        }
        violations = array(
            *(when(is_violated, name) for name, is_violated in checks.items())
        )
        lines = records.where("NOT is_header").join(
            with_broadcast_hint(headers), "file"
        )
        return materialize(
            lines.select(
                *(value.alias(name) for name, value in values.items()),
                array_compact(violations).alias("violations"),
                make_valid_utf8("text").alias("line"),
                *("file", "line_number", "line_id"),
            )
        )

    def _with_headers(
        self, required: list[str]
    ) -> tuple[DataFrame, MaterializedResult]:
        """Return the records and each file's normalized header names (``titles``)."""
        header_map = create_map(*map(lit, chain(*HEADER_NAMES.items())))

        def normalize_header(cell: Column) -> Column:
            header = lower(btrim(cell, lit("\ufeff \t\r")))
            return coalesce(try_element_at(header_map, header), header)

        # With the wrong line separator, the whole file is read as a single header line.
        has_unquoted_newline = regexp_replace("text", '"[^"]*+"', "").rlike(r"[\r\n].")
        column_names = when(
            ~has_unquoted_newline, transform("cells", normalize_header)
        ).alias("titles")
        presence_counts = {
            name: count_if(array_contains("titles", name)) for name in required
        }
        for line_separator in "\n\r":
            records = read_records(self.spark, self.path, line_separator)
            header_rows = records.where("is_header").select("file", column_names)
            headers = store(header_rows, n_legible=count("titles"), **presence_counts)
            if headers.metrics["n_legible"] == headers.n_rows:
                break
        else:
            raise DeliveryRefused(f"{self.path} has a header that cannot be read")
        if missing := [
            name for name in required if headers.metrics[name] < max(headers.n_rows, 1)
        ]:
            raise DeliveryRefused(f"{self.path} has no column for {', '.join(missing)}")
        return records, headers


def _parse_column(text: Column, data_type: DataType) -> Column:
    if pattern := _PATTERNS_BY_TYPE.get(data_type.simpleString()):
        text = when(text.rlike(rf"\A\s*{pattern}\s*\z"), text)
    return text.try_cast(data_type)
