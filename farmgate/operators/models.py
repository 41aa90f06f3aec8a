"""Price models for levels, trends, forecasts and estimates, all fitted on log prices per sack."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dayofmonth,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    regr_slope,
    size,
    struct,
    unix_date,
)

from farmgate.functions.dates import month_index, month_start
from farmgate.functions.statistics import mean
from farmgate.operators.filters import filter_comparable, filter_with_region
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.quantiles import ValueCounts
from farmgate.scaling.scratch import materialize
from farmgate.schemas import SERIES_KEY

PRODUCT_MONTH_KEY = ["product", "month"]
DAYS_PER_YEAR = 365.25

# Forecast seasonality uses annual and semiannual harmonics. A month with five quotes gets half the
# maximum weight, and a month with a residual above 10% is downweighted proportionally.
_HARMONICS = (1, 2)
_HALF_WEIGHT_QUOTES = 5
_HUBER_DELTA = 0.1
_IRLS_ITERATIONS = 10
# Clip forecasts to within a factor of ten of the observed range, so stale trends cannot diverge.
_MAX_LOG_DRIFT = math.log(10)

# Effects for regional estimates, in fitting order, as (grouping keys, shrinkage). Shrinkage is a
# pseudo-count of zero-residual quotes.
_EFFECTS = {
    "region_effect": (["region"], 1),
    "month_effect": (PRODUCT_MONTH_KEY, 1),
    "series_effect": (list(SERIES_KEY), 5),
}
# To limit the influence of typos and duplicates, clip prices to within a factor of 1.3 of the
# monthly median and cap the weight of each series and month at ten quotes.
_MAX_LOG_PREMIUM = math.log(1.3)
_FULL_WEIGHT_QUOTES = 10


def monthly_medians(quotes: DataFrame) -> DataFrame:
    """Return the quote count ``n`` and exact ``median`` price per product and month."""
    counts = ValueCounts.of(
        quotes.withColumn("month", month_start("ref_date")), PRODUCT_MONTH_KEY
    )
    return counts.quartiles().select(
        *PRODUCT_MONTH_KEY, "n", col("median").cast("double")
    )


def coverage_adjusted_index(quotes: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Compute a monthly price index per product, adjusted for which regions reported.

    Each region's monthly log price is decomposed into a month level and a region effect by
    alternating least squares. A series is stored as one row with an array of at most one entry per
    month. As long as the levels are small enough to broadcast, each iteration is a single scan
    that shuffles only partial aggregates.
    """
    series = materialize(
        filter_with_region(filter_comparable(quotes))
        .groupBy(*SERIES_KEY, month_start("ref_date").alias("month"))
        .agg(log(mean("price")).alias("y"))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("month", "y")).alias("cells"))
        .drop("region")
    )

    def fit_levels(df: DataFrame, effect: Column) -> DataFrame:
        level = avg(col("y") - col("effect"))
        return (
            df.select("product", "cells", effect.alias("effect"))
            .select("product", "effect", inline("cells"))
            .groupBy(PRODUCT_MONTH_KEY)
            .agg(count("*").alias("n_regions"), level.alias("level"))
        )

    def add_residual(acc: Column, cell: Column) -> Column:
        return acc + cell["y"] - col("levels")[cell["month"]]

    levels = fit_levels(series, lit(0.0))
    region_effect = aggregate("cells", lit(0.0), add_residual) / size("cells")
    level_map = map_from_entries(collect_list(struct("month", "level"))).alias("levels")
    for _ in range(n_iterations - 1):
        lookup = broadcast_if_small(levels.groupBy("product").agg(level_map))
        levels = fit_levels(series.join(lookup, "product"), region_effect)
    return levels.select(
        *PRODUCT_MONTH_KEY, "n_regions", exp("level").alias("adjusted_price")
    )


def fit_trends(quotes: DataFrame, min_dates: int = 12) -> DataFrame:
    """Return each series' least-squares annual growth factor and fitted price at its last date."""
    years = unix_date("ref_date") / DAYS_PER_YEAR
    log_price = log(col("price").cast("double"))
    slope = regr_slope(log_price, years)
    return (
        filter_with_region(filter_comparable(quotes))
        .groupBy(*SERIES_KEY)
        .agg(
            count_distinct("ref_date").alias("n_dates"),
            count("*").alias("n_quotes"),
            F.max("ref_date").alias("last_date"),
            exp(slope).alias("yearly_factor"),
            exp(avg(log_price) + slope * (F.max(years) - avg(years))).alias(
                "trend_price"
            ),
        )
        .where(col("n_dates") >= min_dates)
        .drop("n_dates")
    )


def forecast_prices(
    quotes: DataFrame, first_month: date, horizon: int = 12, min_months: int = 36
) -> DataFrame:
    """Forecast each product's median price for ``horizon`` months starting at ``first_month``.

    Trend and seasonality are fitted to the log of the earlier monthly medians. Spark aggregates
    the quotes first, so the pandas fit receives only one row per calendar month.
    """
    origin = lit(first_month.replace(day=1))
    medians = monthly_medians(
        filter_comparable(quotes).where(col("ref_date") < origin)
    ).select(
        "product",
        (month_index("month") - month_index(origin)).alias("offset"),
        "n",
        "median",
    )

    def forecast_product(pdf: pd.DataFrame) -> pd.DataFrame:
        offsets = np.arange(horizon if len(pdf) >= min_months else 0)
        predicted = _build_design_matrix(offsets) @ _fit_huber_regression(
            pdf.sort_values("offset")
        )
        observed = np.log(pdf["median"])
        prices = np.exp(
            predicted.clip(
                observed.min() - _MAX_LOG_DRIFT, observed.max() + _MAX_LOG_DRIFT
            )
        )
        return pd.DataFrame({"offset": offsets, "forecast_price": prices}).assign(
            product=pdf["product"].iloc[0], n_train_months=len(pdf)
        )

    schema = "product string, offset int, n_train_months bigint, forecast_price double"
    return (
        medians.groupBy("product")
        .applyInPandas(forecast_product, schema)
        .withColumn("month", add_months(origin, "offset"))
        .select(*PRODUCT_MONTH_KEY, "n_train_months", "forecast_price")
    )


def _build_design_matrix(month_offsets: np.ndarray) -> np.ndarray:
    years = month_offsets / 12
    angles = 2 * np.pi * np.outer(years, _HARMONICS)
    return np.column_stack([np.ones(len(years)), years, np.sin(angles), np.cos(angles)])


def _fit_huber_regression(medians: pd.DataFrame) -> np.ndarray:
    """Fit a Huber regression. A small ridge penalty keeps unobserved seasonality flat."""
    design = _build_design_matrix(medians["offset"].to_numpy())
    target = np.log(medians["median"].to_numpy())
    ridge = np.diag([0.0] + [0.01] * (design.shape[1] - 1))
    weights = base_weights = (
        medians["n"] / (medians["n"] + _HALF_WEIGHT_QUOTES)
    ).to_numpy()
    for _ in range(_IRLS_ITERATIONS):
        weighted = design.T * weights
        coefficients = np.linalg.solve(weighted @ design + ridge, weighted @ target)
        abs_residuals = np.abs(target - design @ coefficients)
        weights = base_weights * _HUBER_DELTA / np.maximum(abs_residuals, _HUBER_DELTA)
    return coefficients


def estimate_prices(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``baseline_price`` and ``estimated_price`` to rows of product, region and date.

    The baseline is the training median for the product and month; targets without one are dropped.
    The estimate multiplies it by regularized region, month and series effects, each fitted to the
    residuals of the previous ones. Keys not seen in training contribute no effect.
    """
    month = month_start("ref_date")
    baselines = broadcast_if_small(
        monthly_medians(training).select(
            *PRODUCT_MONTH_KEY, col("median").alias("baseline_price")
        )
    )
    log_premium = log(col("price") / col("baseline_price"))
    clipped = greatest(
        least(log_premium, lit(_MAX_LOG_PREMIUM)), lit(-_MAX_LOG_PREMIUM)
    )
    # Fixed-point sums (scaled by 1e6) are order-independent, which keeps estimates deterministic.
    scaled_mean = (F.sum((clipped * 1e6).cast("bigint")) / count("*")).cast("bigint")
    weight = least(count("*"), lit(_FULL_WEIGHT_QUOTES))
    residuals = materialize(
        training.withColumn("month", month)
        .join(baselines, PRODUCT_MONTH_KEY)
        .groupBy(*SERIES_KEY, "month")
        .agg(weight.alias("weight"), scaled_mean.alias("unexplained"))
    )
    scored = targets.withColumn("month", month).join(baselines, PRODUCT_MONTH_KEY)
    estimate = col("baseline_price")
    residual = col("unexplained")
    for name, (keys, shrinkage) in _EFFECTS.items():
        fitted = F.sum(col("weight") * residual) / (F.sum("weight") + shrinkage)
        effects = broadcast_if_small(
            residuals.groupBy(keys).agg(fitted.cast("bigint").alias(name))
        )
        residuals = residuals.join(effects, keys).withColumn(
            "unexplained", residual - col(name)
        )
        scored = scored.join(effects, keys, "left")
        estimate *= exp(coalesce(name, lit(0)) / 1e6)
    return scored.select(
        *targets.columns, "baseline_price", estimate.alias("estimated_price")
    )


def backtest_estimates(quotes: DataFrame, last_training_day: int = 24) -> DataFrame:
    """Train on each month's quotes through ``last_training_day`` and estimate the rest."""
    valid_quotes = filter_with_region(filter_comparable(quotes)).select(
        "id", *SERIES_KEY, "ref_date", "price"
    )
    is_training = dayofmonth("ref_date") <= last_training_day
    return estimate_prices(
        valid_quotes.where(is_training), valid_quotes.where(~is_training)
    )
