"""Detect price outliers that are likely data entry or parsing errors.

With few products and many quotes, windowing quotes by product would create very large partitions.
These operators aggregate the statistics first and join them back instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from farmgate.functions.statistics import Moments
from farmgate.operators.distributions import (
    IQR_MULTIPLIER,
    as_doubles,
    is_within_fences,
    price_profile,
    product_price_counts,
    with_fences,
)
from farmgate.operators.filters import filter_comparable, filter_with_region, positive
from farmgate.scaling.joins import broadcast_if_small, with_broadcast_hint
from farmgate.scaling.scratch import store
from farmgate.schemas import SERIES_KEY

SIGMA_THRESHOLD = 3

# Anomaly labels: negative price, missing price, and over three standard deviations from the mean.
NEGATIVE_PRICE = "preco_negativo"
MISSING_PRICE = "preco_nulo"
HIGH_OUTLIER = "outlier_acima_3sigma"
LOW_OUTLIER = "outlier_abaixo_3sigma"


def _min_max_aggs(price: Column) -> list[Column]:
    return [F.min(price).alias("min_price"), F.max(price).alias("max_price")]


def _with_sigma_bounds(sums: DataFrame, sigmas: float) -> DataFrame:
    """Add the exact ``lowest`` and ``highest`` prices within ``sigmas`` standard deviations."""
    moments = Moments.from_columns()
    offsets = {"lowest": -sigmas, "highest": sigmas}
    rounded = sums.withColumns(
        {name: moments.nearest_cent(k) for name, k in offsets.items()}
    )
    return rounded.withColumns(
        {name: moments.last_within(k, col(name)) for name, k in offsets.items()}
    )


def _exceeds_bounds() -> Column:
    return (col("min_price") < col("lowest")) | (col("max_price") > col("highest"))


def sigma_baseline(quotes: DataFrame, sigmas: float = SIGMA_THRESHOLD) -> DataFrame:
    """Compute the mean, standard deviation and outlier bounds of each product's positive prices."""
    sums = (
        positive(quotes).groupBy("product").agg(*Moments.of(col("price")).as_columns())
    )
    moments = Moments.from_columns()
    statistics = {
        "baseline_mean": moments.mean,
        "baseline_stddev": moments.stddev,
        "product_mean": moments.rounded_mean,
        "product_stddev": moments.rounded_stddev,
    }
    return _with_sigma_bounds(sums.withColumns(statistics), sigmas).drop(
        *Moments._fields
    )


def flag_anomalies(quotes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the quotes that are anomalous relative to ``baseline``, with an ``anomaly_type``.

    Supports batch and streaming input. Products missing from the baseline are skipped.
    """
    price = col("price")
    anomaly_type = (
        when(price < 0, NEGATIVE_PRICE)
        .when(price.isNull(), MISSING_PRICE)
        .when(price > col("highest"), HIGH_OUTLIER)
        .when(price < col("lowest"), LOW_OUTLIER)
    )
    return (
        quotes.join(baseline, "product")
        .withColumn("anomaly_type", anomaly_type)
        .where(col("anomaly_type").isNotNull())
    )


def sigma_anomalies(quotes: DataFrame, sigmas: float = SIGMA_THRESHOLD) -> DataFrame:
    """Return quotes with negative, missing or outlier prices, sorted by product and date."""
    quote_cols = ("id", "product", "region", "ref_date", "price", "collected_at")
    return (
        flag_anomalies(quotes, broadcast_if_small(sigma_baseline(quotes, sigmas)))
        .select(*quote_cols, "anomaly_type", "product_mean", "product_stddev")
        # Shuffle first so that the sort's sampling pass does not rescan the history.
        .hint("rebalance", "id")
        .orderBy("product", asc_nulls_last("ref_date"), "id")
    )


def iqr_outliers(quotes: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Return quotes with positive prices strictly outside their product's IQR fences."""
    fence_cols = ("lower_fence", "upper_fence")
    fences = with_fences(product_price_counts(quotes).quartiles(), multiplier)
    return (
        positive(quotes)
        .join(broadcast_if_small(fences.select("product", *fence_cols)), "product")
        .where(~is_within_fences())
        .select(*quotes.columns, *fence_cols)
        .transform(as_doubles, *fence_cols)
    )


def iqr_fences(quotes: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Return each product's IQR fences and the number of positive prices outside them."""
    profile = price_profile(product_price_counts(quotes), multiplier)
    return profile.select("product", "lower_fence", "upper_fence", "n_outliers")


def trailing_sigma_alerts(
    quotes: DataFrame,
    lookback_days: int = 365,
    min_samples: int = 10,
    sigmas: float = SIGMA_THRESHOLD,
) -> DataFrame:
    """Return outliers relative to the preceding ``lookback_days`` for the same product and region.

    Quotes are aggregated by day, and each day's baseline is the difference of two running totals.
    Only days whose minimum or maximum price is out of bounds are joined back to the quotes.
    """
    valid_quotes = filter_with_region(filter_comparable(quotes))
    day_key = [*SERIES_KEY, "ref_date"]
    price = col("price")
    window = Window.partitionBy(*SERIES_KEY).orderBy("day")

    def running_sum(days_ago: int, name: str) -> Column:
        total = F.sum(name).over(
            window.rangeBetween(Window.unboundedPreceding, -days_ago)
        )
        return coalesce(total, lit(0))

    moments = Moments.from_columns()
    outlier_days = (
        valid_quotes.groupBy(*day_key)
        .agg(*Moments.of(price).as_columns(), *_min_max_aggs(price))
        .withColumn("day", unix_date("ref_date"))
        .withColumns(
            {
                name: running_sum(1, name) - running_sum(lookback_days + 1, name)
                for name in Moments._fields
            }
        )
        .where(moments.n >= min_samples)
        .transform(_with_sigma_bounds, sigmas)
        .where(_exceeds_bounds())
        .select(
            *day_key,
            "lowest",
            "highest",
            moments.n.alias("n_baseline"),
            moments.mean.alias("baseline_mean"),
            moments.stddev.alias("baseline_stddev"),
        )
    )
    direction = when(price > col("highest"), "above").when(
        price < col("lowest"), "below"
    )
    baseline_cols = ("n_baseline", "baseline_mean", "baseline_stddev")
    return (
        valid_quotes.join(broadcast_if_small(outlier_days), day_key)
        .select("id", *day_key, "price", direction.alias("direction"), *baseline_cols)
        .where(col("direction").isNotNull())
    )


def sigma_clipping(quotes: DataFrame, sigmas: float = SIGMA_THRESHOLD) -> DataFrame:
    """Compute each product's statistics after iteratively removing outliers until convergence.

    Iteration is needed because large outliers inflate the standard deviation and mask smaller
    ones. The quotes are scanned once; each iteration uses the price counts of the products that
    have not yet converged.
    """
    price = col("price")
    moments = Moments.from_columns()
    aggs = [*Moments.of(price, col("copies")).as_columns(), *_min_max_aggs(price)]
    has_outliers = _exceeds_bounds().eqNullSafe(True)
    is_inlier = price.between(
        greatest("lowest", "min_price"), least("highest", "max_price")
    )

    counts = product_price_counts(quotes).frame
    remaining, converged = counts, []
    while True:
        stats = store(
            remaining.groupBy("product")
            .agg(*aggs)
            .transform(_with_sigma_bounds, sigmas),
            n_unsettled=count_if(has_outliers),
        )
        converged.append(
            stats.frame.where(~has_outliers).withColumn("n_rounds", lit(len(converged)))
        )
        if not stats.metrics["n_unsettled"]:
            break
        remaining = counts.join(with_broadcast_hint(stats), "product").where(
            has_outliers & is_inlier
        )

    initial_counts = counts.groupBy("product").agg(F.sum("copies").alias("n_started"))
    return (
        reduce(DataFrame.unionByName, converged)
        .join(initial_counts, "product")
        .select(
            "product",
            "n_rounds",
            moments.n.alias("n_kept"),
            (col("n_started") - moments.n).alias("n_removed"),
            moments.mean.alias("mean_price"),
            moments.stddev.alias("stddev_price"),
            "min_price",
            "max_price",
        )
    )
