"""Queries that fit models or compute sketch-based estimates from the quote history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farmgate.operators import models, segments, sketches
from farmgate.scaling.scratch import new_scratch_path
from farmgate.sources.inputs import read_input
from farmgate.sources.tables import Table

FORECAST_START = date(2024, 1, 1)


def coverage_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per product, adjusted for the mix of reporting regions."""
    return models.coverage_adjusted_index(read_input(spark, data_dir, "quotes"))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the annual price growth trend per product and region."""
    return models.fit_trends(read_input(spark, data_dir, "quotes"))


def forecast_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of monthly product prices from ``FORECAST_START`` using earlier quotes."""
    return models.forecast_prices(read_input(spark, data_dir, "quotes"), FORECAST_START)


def estimate_regional_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest regional price estimates on each month's last quotes, training on earlier ones."""
    return models.backtest_estimates(read_input(spark, data_dir, "quotes"))


def cluster_regions_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into four market segments by price level and volatility."""
    return segments.cluster_markets(
        segments.market_profiles(read_input(spark, data_dir, "quotes"))
    )


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences per product, with an exact count of resulting outliers."""
    return sketches.approx_fences(read_input(spark, data_dir, "quotes"))


def approx_distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a region sketch per product and month, then estimate distinct regions per period."""
    sketch_table = Table(
        spark, new_scratch_path(spark, "reach"), sketches.REACH_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.monthly_reach_sketches(read_input(spark, data_dir, "quotes"))
    )
    return sketches.regional_reach(sketch_table.read())


def approx_busiest_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions that account for at least 0.5% of all quotes, using bounded memory."""
    return sketches.frequent_regions(read_input(spark, data_dir, "quotes"))


def chart_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, reproducible sample of 500 dated quotes per product for plotting."""
    return sketches.sample_series(read_input(spark, data_dir, "quotes"))
