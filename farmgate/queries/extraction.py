"""Extraction queries over crawled responses, archived bulletins and partner bulletins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from farmgate.operators import bulletins, column_roles, pages, partner_tables
from farmgate.plans.chain import run_chain
from farmgate.plans.collect import run_collect
from farmgate.plans.lake import Lake
from farmgate.schemas import MONEY
from farmgate.sources.inputs import read_input, read_input_repartitioned
from farmgate.sources.raw import RawLayer

_ROW_KEY = ("page_id", "table_idx", "row_idx")
_RAW_QUOTE_COLUMNS = ("product", "region", "date_text", "price", "unit", "collected_at")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_repartitioned(spark, data_dir, "stored_pages", "page_id")


def _read_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_repartitioned(spark, data_dir, "bulletins", "page_id")


def _read_partner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_input_repartitioned(spark, data_dir, "partner_bulletins", "page_id")
    return partner_tables.parse_table_rows(archive)


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded HTML and encoding of each successful response."""
    decoded = pages.decode_pages(read_input(spark, data_dir, "stored_pages"))
    return decoded.select("page_id", "url", "encoding", "html")


def discover_bulletin_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product bulletin links from the index pages."""
    return pages.discover_links(_read_responses(spark, data_dir)).drop("run_id")


def route_bulletin_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bulletin link to its products and its response from the same crawl run."""
    return pages.route_links(_read_responses(spark, data_dir))


def crawl_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests and links that yielded no page or no quotes, per crawl run."""
    return pages.audit_crawl_runs(_read_responses(spark, data_dir))


def follow_bulletin_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of each routed bulletin, following next-page links to any depth."""
    return pages.follow_pagination(_read_responses(spark, data_dir))


def collect_bulletin_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return the quotes written to the raw layer."""
    lake = Lake.scratch(spark)
    run_collect(_read_responses(spark, data_dir), lake.raw)
    raw_quotes = RawLayer(spark, lake.raw).crawled.read()
    quotes = raw_quotes.withColumn("price", col("price_number").cast(MONEY))
    return quotes.select("run_id", "page_id", *_RAW_QUOTE_COLUMNS)


def pages_to_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collect, transform and load on an empty lake and return the monthly price changes."""
    return run_chain(
        _read_responses(spark, data_dir), Lake.scratch(spark), datetime.now()
    )


def select_price_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price tables in the archived pages, with their captions and row counts."""
    tables = bulletins.select_price_tables(_read_bulletins(spark, data_dir))
    n_rows = size("rows").alias("n_rows")
    return tables.select(
        "page_id", "table_idx", "product", "caption", "header_text", n_rows
    )


def expand_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column headers of each price table, with merged cells expanded."""
    columns = bulletins.expand_headers(
        bulletins.select_price_tables(_read_bulletins(spark, data_dir))
    )
    return columns.select("page_id", "table_idx", "col_idx", "header")


def extract_page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw quotes from the archived pages, keeping the source table and row for lineage."""
    return bulletins.extract_quotes(_read_bulletins(spark, data_dir)).select(
        *_ROW_KEY, *_RAW_QUOTE_COLUMNS
    )


def align_cells_to_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each price table value, such as a minimum or volume, with its column header."""
    cells = bulletins.align_cells(_read_bulletins(spark, data_dir))
    return cells.select(
        *_ROW_KEY, "col_idx", "region", "date_text", "header", "cell_text", "amount"
    )


def bulletin_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in a page's price table columns between consecutive crawls."""
    return bulletins.detect_layout_changes(_read_bulletins(spark, data_dir))


def infer_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each price table's place, date and price columns from the archive."""
    tables = bulletins.select_price_tables(_read_bulletins(spark, data_dir))
    return column_roles.infer_column_roles(tables)


def extract_quotes_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw quotes from the archived pages by inferred column role instead of position."""
    quotes = column_roles.extract_quotes_by_role(_read_bulletins(spark, data_dir))
    return quotes.select(*_ROW_KEY, *_RAW_QUOTE_COLUMNS)


def learn_partner_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each partner table's place, date and price columns by matching historical quotes."""
    history = read_input(spark, data_dir, "quotes")
    return partner_tables.infer_column_mappings(
        _read_partner_rows(spark, data_dir), history
    )


def extract_partner_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw quotes from partner pages, with the evidence for each table's column mapping."""
    rows = _read_partner_rows(spark, data_dir)
    mappings = partner_tables.infer_column_mappings(
        rows, read_input(spark, data_dir, "quotes")
    )
    quotes = partner_tables.read_partner_quotes(rows, mappings)
    return quotes.select(*_ROW_KEY, *_RAW_QUOTE_COLUMNS, "evidence", "confidence")
