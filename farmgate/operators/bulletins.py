"""Extract price tables and quotes from bulletin pages.

Bulletins have no stable ids or classes, so tables are identified by keywords in their caption or
headers, and rows are parsed by position. Every operator takes pages with ``html`` and ``product``
and passes their other columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    format_string,
    get,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from farmgate.functions.markup import tables_in
from farmgate.functions.money import parse_money, unit_of
from farmgate.functions.text import any_of, strip
from farmgate.scaling.numbering import add_row_numbers
from farmgate.scaling.scratch import materialize

# Caption or header keywords that identify a price table.
PRICE_WORDS = ("preço", "preco", "cotação", "cotacao", "r$")

# A data row has at least a region, a date and a value.
MIN_CELLS = 3

_MAX_INT32 = 2**31 - 1
# Maximum size of any array built when expanding a colspan.
_MAX_EXPANDED_SPAN = 100_000


def _header_text(table: Column) -> Column:
    return array_join(table["th_texts"], " ")


def _is_price_table(table: Column) -> Column:
    titles = array(lower(table["caption"]), lower(_header_text(table)))
    keywords = (*PRICE_WORDS, col("product"))
    return exists(titles, lambda title: any_of(map(title.contains, keywords)))


def _parse_headers(table: Column) -> Column:
    """Parse the first row's cells into (text, span) structs.

    An unparseable colspan defaults to 1, and cells with a span of 0 or less are dropped. Spans are
    not expanded, so a page that declares billions of columns costs no more than any other.
    """

    def parse_cell(cell: Column) -> Column:
        colspan = strip(cell["colspan"])
        overflow_span = when(colspan.rlike(r"\A-\d+\z"), 0).when(
            colspan.rlike(r"\A\+?\d+\z"), _MAX_INT32
        )
        span = coalesce(colspan.try_cast("int"), overflow_span, lit(1)).cast("bigint")
        return struct(cell["text"].alias("text"), span.alias("span"))

    return F.filter(
        transform(table["first_row"], parse_cell), lambda cell: cell["span"] > 0
    )


def header_at(headers: Column, col_idx: Column) -> Column:
    """Return the text of the header cell that spans ``col_idx``, or null if it is out of range."""

    def scan_cell(acc: Column, cell: Column) -> Column:
        text = when(acc["ahead"].between(0, cell["span"] - 1), cell["text"])
        remaining = acc["ahead"] - cell["span"]
        return struct(
            remaining.alias("ahead"), coalesce(acc["text"], text).alias("text")
        )

    initial = struct(col_idx, lit(None)).cast("struct<ahead: bigint, text: string>")
    return aggregate(headers, initial, scan_cell)["text"]


def _layout_signature(headers: Column) -> Column:
    """Join the headers of all columns with ``|``. Oversized spans are written as a count instead."""

    def format_cell(cell: Column) -> Column:
        expanded = array_join(array_repeat(cell["text"], cell["span"].cast("int")), "|")
        compact = concat_ws(" × ", cell["text"], cell["span"].cast("string"))
        return when(cell["span"] <= _MAX_EXPANDED_SPAN, expanded).otherwise(compact)

    return array_join(transform(headers, format_cell), "|")


def select_price_tables(pages: DataFrame) -> DataFrame:
    """Select the tables whose caption or th text contains a price keyword or the page's product.

    Adds ``table_idx``, ``caption``, ``header_text``, ``headers`` (text, span) and ``rows``.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    table = col("table")
    return (
        pages.select(
            *passthrough_cols,
            posexplode(tables_in(col("html"))).alias("table_idx", "table"),
        )
        .where(_is_price_table(table))
        .select(
            *passthrough_cols,
            "table_idx",
            table["caption"].alias("caption"),
            _header_text(table).alias("header_text"),
            _parse_headers(table).alias("headers"),
            table["rows"].alias("rows"),
        )
    )


def expand_headers(tables: DataFrame) -> DataFrame:
    """Explode headers into one row per table column, with its ``col_idx`` and ``header``."""
    preceding_spans = F.slice(col("headers")["span"], 1, col("place"))
    start_idx = aggregate(
        preceding_spans, lit(0).cast("bigint"), lambda acc, span: acc + span
    )
    end_idx = least(col("start") + col("cell.span") - 1, lit(_MAX_INT32))
    chunk_end = least(col("run") + _MAX_EXPANDED_SPAN - 1, end_idx)
    return (
        tables.select("*", posexplode("headers").alias("place", "cell"))
        .withColumn("start", start_idx)
        .where(col("start") <= _MAX_INT32)
        .withColumn("run", explode(sequence("start", end_idx, lit(_MAX_EXPANDED_SPAN))))
        .withColumn("col_idx", explode(sequence("run", chunk_end).cast("array<int>")))
        .withColumn("header", col("cell.text"))
        .drop("headers", "rows", "place", "cell", "start", "run")
    )


def extract_data_rows(tables: DataFrame) -> DataFrame:
    """Explode tables into rows with a ``row_idx``, keeping those with at least three td ``cells``."""
    rows = tables.select("*", posexplode("rows").alias("row_idx", "cells")).drop("rows")
    return rows.where(size("cells") >= MIN_CELLS)


def extract_quotes_by_index(
    rows: DataFrame, region: Column, date: Column, price: Column
) -> DataFrame:
    """Extract a raw quote from each data row that has a region and a price at the given indexes."""
    price_text = get("cells", price)
    fields = {
        "region": get("cells", region),
        "date_text": get("cells", date),
        "price": parse_money(price_text),
        "unit": unit_of(price_text),
    }
    return (
        rows.withColumns(fields)
        .where((col("region") != "") & col("price").isNotNull())
        .withColumnRenamed("fetched_at", "collected_at")
        .drop("caption", "header_text", "headers", "cells")
    )


def extract_quotes(pages: DataFrame) -> DataFrame:
    """Extract raw quotes from price tables by position: region first, date second, price last."""
    rows = extract_data_rows(select_price_tables(pages))
    return extract_quotes_by_index(
        rows, region=lit(0), date=lit(1), price=size("cells") - 1
    )


def to_raw_records(quotes: DataFrame) -> DataFrame:
    """Convert extracted quotes to the raw layer's schema, treating each table as one file."""
    return quotes.withColumns(
        {
            "file_name": format_string(
                "%s_%019d_%05d", "product", "page_id", "table_idx"
            ),
            "pos": col("row_idx").cast("bigint"),
            "price_number": col("price").cast("double"),
            "price_text": lit(None).cast("string"),
        }
    ).drop("price", "table_idx", "row_idx")


def align_cells(pages: DataFrame) -> DataFrame:
    """Unpivot the cells after each data row's region and date, pairing each with its header."""
    return (
        extract_data_rows(select_price_tables(pages))
        .withColumns({"region": get("cells", 0), "date_text": get("cells", 1)})
        .where((col("row_idx") > 0) & (col("region") != ""))
        .select("*", posexplode("cells").alias("col_idx", "cell_text"))
        .where(col("col_idx") >= MIN_CELLS - 1)
        .withColumn("header", header_at(col("headers"), col("col_idx")))
        .withColumn("amount", parse_money(col("cell_text")))
        .drop("caption", "header_text", "headers", "cells")
    )


def detect_layout_changes(pages: DataFrame) -> DataFrame:
    """Find the visits where the headers of a URL's first price table differ from the previous visit.

    The archive can be heavily skewed towards one URL, so this avoids ``lag`` over a per-URL window.
    Instead, visits are numbered in slices and self-joined on the previous row number.
    """
    first_table = get(F.filter(tables_in(col("html")), _is_price_table), 0)
    layout = coalesce(_layout_signature(_parse_headers(first_table)), lit(""))
    layouts = pages.where(col("html").isNotNull()).select(
        "page_id", "url", "fetched_at", layout.alias("layout")
    )
    visits = add_row_numbers(
        materialize(layouts), ["url"], ["fetched_at", "page_id"], "visit"
    )
    previous = visits.select(
        "url",
        (col("visit") + 1).alias("visit"),
        col("page_id").alias("prev_page_id"),
        col("layout").alias("prev_layout"),
    )
    return (
        visits.join(previous, ["url", "visit"])
        .where(col("layout") != col("prev_layout"))
        .select("page_id", "url", "fetched_at", "prev_page_id", "prev_layout", "layout")
    )
