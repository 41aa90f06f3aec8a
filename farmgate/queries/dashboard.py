"""Queries for the full dashboard, and for each of its filters and tabs over the entire history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farmgate.operators import distributions, filters, rankings, summaries, timeseries
from farmgate.operators.filters import QuoteFilter
from farmgate.operators.history import latest_batch
from farmgate.plans.dashboard import key_figures, run_dashboard, summary_datasets
from farmgate.plans.lake import Lake, select_dashboard_source
from farmgate.sources.curated import curated_csv
from farmgate.sources.inputs import input_table, read_input

SEARCH_TERM = "milho|^são|ç[uú]"
GRAIN_VIEW = QuoteFilter(
    term="soja|milho",
    products=("soja", "milho", "cafe"),
    start=date(2022, 1, 1),
    end=date(2024, 12, 31),
)
MAIN_MARKETS_VIEW = QuoteFilter(
    products=("soja", "cafe"),
    regions=("PORTO QUARAVELÃ - PR", "VALE DO TEMBIRUÇU - MT"),
    start=date(2021, 3, 1),
    end=date(2024, 2, 29),
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job on the history with ``GRAIN_VIEW`` and return its key metrics."""
    history = input_table(spark, data_dir, "quotes")
    return key_figures(
        run_dashboard(spark, Lake.scratch(spark), GRAIN_VIEW, history).datasets
    )


def summary_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's key metrics for a lake with a curated CSV but no history."""
    lake = Lake.scratch(spark)
    batch = latest_batch(read_input(spark, data_dir, "snapshot_rows"))
    curated_csv(spark, lake.curated).replace(summaries.price_summary(batch))
    return key_figures(summary_datasets(select_dashboard_source(spark, lake).rows))


def search_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose product or region matches ``SEARCH_TERM`` (case-insensitive)."""
    return filters.search_quotes(read_input(spark, data_dir, "quotes"), SEARCH_TERM)


def filter_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter quotes by the products, regions and date range in ``MAIN_MARKETS_VIEW``."""
    return MAIN_MARKETS_VIEW.apply(read_input(spark, data_dir, "quotes"))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products, regions and date bounds that a user can filter by."""
    return filters.build_facets(read_input(spark, data_dir, "quotes"))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote, product and region counts and the mean price."""
    return summaries.headline_metrics(read_input(spark, data_dir, "quotes"))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated quotes, numbered chronologically within each product."""
    return timeseries.price_series(read_input(spark, data_dir, "quotes"))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly mean price with its three-month moving average."""
    return timeseries.moving_average(read_input(spark, data_dir, "quotes"))


def top_regions_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 regions with the highest mean price."""
    return rankings.top_regions(read_input(spark, data_dir, "quotes"))


def box_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per product for the 15 most quoted regions."""
    return distributions.box_by_region(read_input(spark, data_dir, "quotes"))


def adaptive_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price histogram per product, using the same bins for all products."""
    return distributions.adaptive_histogram(read_input(spark, data_dir, "quotes"))


def formatted_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with prices in Brazilian number format."""
    return summaries.report_table(read_input(spark, data_dir, "quotes"))


def formatted_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history by product and region, with prices in Brazilian number format."""
    return summaries.report_table(
        summaries.price_summary(read_input(spark, data_dir, "quotes"))
    )
