"""Analytical queries over the price history: trends, distributions and outliers."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from farmgate.operators import (
    distributions,
    outliers,
    rankings,
    summaries,
    timeseries,
    units,
)
from farmgate.operators.filters import positive
from farmgate.plans.explore import run_exploration
from farmgate.plans.lake import Lake
from farmgate.sources.inputs import input_table, read_input

log = logging.getLogger(__name__)

AS_OF = date(2024, 12, 31)


def monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly mean price and its change from the previous observed month."""
    return timeseries.monthly_change(read_input(spark, data_dir, "quotes"))


def monthly_change_per_sack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``monthly_price_change`` after converting per-kg and per-tonne prices to per-sack."""
    quotes = read_input(spark, data_dir, "quotes")
    n_excluded, n_units, most_common_unit = (
        units.unconvertible_units(quotes)
        .agg(F.sum("n_quotes"), count("*"), max_by("unit", "n_quotes"))
        .first()
    )
    if n_excluded:
        log.warning(
            "%d quotes in %d unknown units left out: %r",
            n_excluded,
            n_units,
            most_common_unit,
        )
    return timeseries.monthly_change(units.convert_to_sacks(quotes))


def top_products_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most quoted products in the year up to ``AS_OF``.

    Includes each product's region count and price range.
    """
    return rankings.top_products(read_input(spark, data_dir, "quotes"), AS_OF)


def sigma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are negative or over three standard deviations from the product mean."""
    return outliers.sigma_anomalies(read_input(spark, data_dir, "quotes"))


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory job on the history and return its statistics per product."""
    history = input_table(spark, data_dir, "quotes")
    return run_exploration(spark, Lake.scratch(spark), history).statistics


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, median, stddev, min and max of each product's positive prices."""
    return distributions.describe_prices(read_input(spark, data_dir, "quotes"))


def box_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each product's positive prices."""
    return distributions.box_by_product(read_input(spark, data_dir, "quotes"))


def product_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of soy prices, with mean and median markers."""
    return distributions.product_histogram(
        read_input(spark, data_dir, "quotes"), "soja"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes outside their product's interquartile range (IQR) fences."""
    return outliers.iqr_outliers(read_input(spark, data_dir, "quotes"))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's IQR fences and outlier count."""
    return outliers.iqr_fences(read_input(spark, data_dir, "quotes"))


def price_vs_quote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price and quote count (a proxy for unrecorded volume) per product and region."""
    return summaries.price_vs_quote_count(
        positive(read_input(spark, data_dir, "quotes"))
    )


def trailing_sigma_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-sigma outliers against a trailing one-year window per product and region."""
    return outliers.trailing_sigma_alerts(read_input(spark, data_dir, "quotes"))


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's statistics after iterative three-sigma clipping converges."""
    return outliers.sigma_clipping(read_input(spark, data_dir, "quotes"))


def suggest_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes far from their product's median, with the likely data entry error, if any."""
    return units.suggest_corrections(read_input(spark, data_dir, "quotes"))
