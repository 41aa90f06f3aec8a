"""Price time series. Quote dates are irregular, so series are compared at monthly granularity.

Window functions only run on monthly aggregates, so each series has at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lag,
    lit,
    month,
    sequence,
    sqrt,
    try_divide,
    year,
)

from farmgate.functions.dates import month_start
from farmgate.functions.money import percent_change, to_cents
from farmgate.functions.statistics import mean, rounded_mean
from farmgate.operators.filters import filter_comparable, filter_with_date, positive
from farmgate.scaling.numbering import add_row_numbers


def _product_month_window() -> WindowSpec:
    return Window.partitionBy("product").orderBy("month")


def monthly_prices(quotes: DataFrame) -> DataFrame:
    """Compute the count and mean (rounded to cents) of positive quotes per product and month."""
    return (
        filter_with_date(positive(quotes))
        .groupBy("product", month_start("ref_date").alias("month"))
        .agg(rounded_mean("price").alias("avg_price"), count("*").alias("n_quotes"))
    )


def with_monthly_change(monthly: DataFrame) -> DataFrame:
    """Add the previous observed month's mean, skipping gaps, and the percentage change from it."""
    return monthly.withColumn(
        "prev_avg_price", lag("avg_price").over(_product_month_window())
    ).withColumn("pct_change", percent_change(col("avg_price"), col("prev_avg_price")))


def monthly_change(quotes: DataFrame) -> DataFrame:
    """Return monthly mean prices and their percentage changes, sorted by product and month."""
    return with_monthly_change(monthly_prices(quotes)).orderBy("product", "month")


def _unrounded_monthly_prices(quotes: DataFrame) -> DataFrame:
    grouped = quotes.groupBy("product", month_start("ref_date").alias("month"))
    return grouped.agg(mean("price").alias("avg_price"))


def _drop_incomplete_quotes(quotes: DataFrame) -> DataFrame:
    return filter_with_date(quotes).dropna(subset=["product", "price"])


def moving_average(quotes: DataFrame, months: int = 3) -> DataFrame:
    """Return monthly means with a simple moving average of the last ``months`` observed months."""
    trailing_window = _product_month_window().rowsBetween(1 - months, Window.currentRow)
    monthly = _unrounded_monthly_prices(_drop_incomplete_quotes(quotes))
    return monthly.withColumn("moving_avg", avg("avg_price").over(trailing_window))


def price_series(quotes: DataFrame) -> DataFrame:
    """Return dated quotes with ``seq``, a row number per product ordered by date and id."""
    points = _drop_incomplete_quotes(quotes).select(
        "id", "product", "ref_date", "price"
    )
    numbered = add_row_numbers(points, ["product"], ["ref_date", "id"], "seq")
    return numbered.select("id", "product", "seq", "ref_date", "price")


def seasonal_index(quotes: DataFrame) -> DataFrame:
    """Compute each calendar month's price ratio to the annual mean, using complete years only."""
    year_window = Window.partitionBy("product", "year")
    return (
        _unrounded_monthly_prices(filter_comparable(quotes))
        .withColumn("year", year("month"))
        .withColumns(
            {
                "n_months": count("*").over(year_window),
                "ratio": col("avg_price") / avg("avg_price").over(year_window),
            }
        )
        .where(col("n_months") == 12)
        .groupBy("product", month("month").alias("month_of_year"))
        .agg(
            count("*").cast("int").alias("n_years"),
            avg("ratio").alias("seasonal_index"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )


def lagged_correlation(
    quotes: DataFrame, max_lag: int = 2, min_months: int = 12
) -> DataFrame:
    """Correlate the monthly means of each product pair at lags of 0 to ``max_lag`` months.

    The output is pairwise, so a self-join is unavoidable. It runs on monthly means only, and only
    for products with at least ``min_months`` observed months.
    """
    cents = to_cents(col("avg_price")).cast("decimal(12,0)")
    monthly = (
        monthly_prices(filter_comparable(quotes))
        .withColumn("n_observed", count("*").over(Window.partitionBy("product")))
        .where(col("n_observed") >= min_months)
    )
    leaders = monthly.select(
        col("product").alias("leader"),
        cents.alias("x"),
        "month",
        explode(sequence(lit(0), lit(max_lag))).alias("lag_months"),
    ).withColumn("month", add_months("month", "lag_months"))
    followers = monthly.select(
        col("product").alias("follower"), cents.alias("y"), "month"
    )

    # Use exact sums so that a constant series has a variance of exactly zero.
    def scaled_cov(a: str, b: str) -> Column:
        return (count("*") * F.sum(col(a) * col(b)) - F.sum(a) * F.sum(b)).cast(
            "double"
        )

    corr = try_divide(
        scaled_cov("x", "y"), sqrt(scaled_cov("x", "x") * scaled_cov("y", "y"))
    )
    return (
        leaders.join(followers, "month")
        .where(col("leader") != col("follower"))
        .groupBy("leader", "follower", "lag_months")
        .agg(count("*").alias("n_months"), corr.alias("correlation"))
        .where(col("n_months") >= min_months)
    )
