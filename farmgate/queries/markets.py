"""Queries that compare seasons, crops and regions, and measure quote history coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farmgate.operators import coverage, markets, spelling, timeseries
from farmgate.sources.inputs import read_input


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal price index per product and calendar month."""
    return timeseries.seasonal_index(read_input(spark, data_dir, "quotes"))


def lagged_product_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly prices between products at lags of zero to two months."""
    return timeseries.lagged_correlation(read_input(spark, data_dir, "quotes"))


def macro_region_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each macro-region's monthly average price with the national average."""
    states = read_input(spark, data_dir, "state_codes")
    return markets.macro_region_gap(read_input(spark, data_dir, "quotes"), states)


def regional_arbitrage_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the lowest- and highest-priced regions per product and day."""
    return markets.arbitrage_spread(read_input(spark, data_dir, "quotes"))


def soy_corn_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each soy quote to the latest corn price in its region."""
    return markets.soy_corn_ratio(read_input(spark, data_dir, "quotes"))


def publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more calendar months with no quotes, per product and region."""
    return coverage.publication_gaps(read_input(spark, data_dir, "quotes"))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between quotes' reference dates and collection dates."""
    return coverage.publication_lag(read_input(spark, data_dir, "quotes"))


def regional_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage per product and state, including combinations with no quotes."""
    states = read_input(spark, data_dir, "state_codes")
    return coverage.regional_coverage(read_input(spark, data_dir, "quotes"), states)


def region_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each region and propose a canonical name per group."""
    return spelling.spelling_groups(read_input(spark, data_dir, "quotes"))
