"""Exact descriptive statistics, box plots and histograms of price distributions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from farmgate.functions.money import to_cents
from farmgate.functions.statistics import Moments
from farmgate.operators.filters import positive
from farmgate.operators.rankings import TOP_REGIONS, top_regions_by_count
from farmgate.operators.summaries import ensure_price_column
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.quantiles import ValueCounts

IQR_MULTIPLIER = 1.5
BOX_COLUMNS = (
    "n_quotes",
    "q1",
    "median",
    "q3",
    "whisker_lo",
    "whisker_hi",
    "n_outliers",
)
MARKER_COLUMNS = ("min_price", "max_price", "mean_price", "median_price")
SUMMARY_STAT_COLUMNS = (
    "n_quotes",
    "mean_price",
    "median_price",
    "stddev_price",
    "min_price",
    "max_price",
)

# An adaptive histogram has one bin per three rows, within these limits.
ROWS_PER_BIN, MIN_BINS, MAX_BINS = 3, 5, 30


def with_fences(
    quartiles: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add Tukey fences at ``iqr_multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * lit(Decimal(str(iqr_multiplier)))
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def is_within_fences() -> Column:
    """Check whether a row's price lies between its fences, inclusive."""
    return col("price").between(col("lower_fence"), col("upper_fence"))


def as_doubles(frame: DataFrame, *names: str) -> DataFrame:
    """Cast the named columns to double. Apply only after comparisons that need exact values."""
    return frame.withColumns({name: col(name).cast("double") for name in names})


def product_price_counts(quotes: DataFrame) -> ValueCounts:
    """Count occurrences of each positive price per product, as input to this module's statistics."""
    return ValueCounts.of(positive(quotes), ["product"])


def _mean_and_stddev(counts: ValueCounts) -> tuple[Column, Column]:
    """Build the mean and sample standard deviation expressions.

    Decimal prices are summed exactly. Unrounded raw prices are centred on the group's ``median``
    when computing the variance.
    """
    price, frequency = col("price"), col("copies")
    if dict(counts.frame.dtypes)["price"] != "double":
        moments = Moments.of(price, frequency)
        return moments.mean, moments.stddev
    n = F.sum(frequency)
    deviation = price - col("median")
    sum_squares = (
        F.sum(frequency * deviation * deviation) - F.sum(frequency * deviation) ** 2 / n
    )
    return F.sum(frequency * price) / n, sqrt(
        try_divide(greatest(sum_squares, lit(0.0)), n - 1)
    )


def price_profile(
    counts: ValueCounts, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute moments, box plot statistics, fences and the outlier count for each group."""
    price = col("price")
    frequency = col("copies")
    is_inlier = is_within_fences()
    mean, stddev = _mean_and_stddev(counts)
    box_cols = ("q1", "median", "q3", "lower_fence", "upper_fence")
    return (
        counts.frame.join(
            broadcast_if_small(with_fences(counts.quartiles(), iqr_multiplier)),
            counts.keys,
        )
        .groupBy(*counts.keys, *box_cols)
        .agg(
            F.sum(frequency).alias("n_quotes"),
            mean.alias("mean_price"),
            stddev.alias("stddev_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.min(when(is_inlier, price)).alias("whisker_lo"),
            F.max(when(is_inlier, price)).alias("whisker_hi"),
            F.sum(when(is_inlier, 0).otherwise(frequency)).alias("n_outliers"),
        )
        .transform(as_doubles, *box_cols)
        .withColumn("median_price", col("median"))
    )


def describe_prices(quotes: DataFrame) -> DataFrame:
    """Compute count, mean, median, sample stddev, min and max of each product's positive prices."""
    profile = price_profile(product_price_counts(quotes))
    return profile.select("product", *SUMMARY_STAT_COLUMNS)


def box_by_product(quotes: DataFrame) -> DataFrame:
    """Compute box plots of each product's positive prices. Whiskers end at observed prices."""
    return price_profile(product_price_counts(quotes)).select("product", *BOX_COLUMNS)


def box_by_region(rows: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """Compute box plot statistics per product for the top ``k`` regions by row count."""
    keys = ["region", "product"]
    top_k_regions = broadcast(top_regions_by_count(rows, k).select("region"))
    counts = ValueCounts.of(
        ensure_price_column(rows).join(top_k_regions, "region", "left_semi"), keys
    )
    return price_profile(counts).select(*keys, *BOX_COLUMNS)


class _ExactBins(NamedTuple):
    """Equal-width bins over a range in cents. Integer arithmetic bins boundary prices exactly."""

    low: int
    high: int
    n_bins: int

    @classmethod
    def spanning(
        cls, min_price: Decimal | None, max_price: Decimal | None, n_bins: int
    ) -> _ExactBins:
        low = int((min_price or 0) * 100)
        high = int((max_price or 0) * 100)
        return (
            cls(low, high, n_bins) if low < high else cls(low - 50, high + 50, n_bins)
        )

    def bin_of(self, price: Column) -> Column:
        scaled = (to_cents(price) - self.low) * self.n_bins
        bin_idx = call_function("div", scaled, lit(self.high - self.low))
        return least(bin_idx + 1, lit(self.n_bins)).cast("int")

    def upper_edge(self, bin_number: Column) -> Column:
        scaled = (
            bin_number.cast("bigint") * (self.high - self.low) + self.low * self.n_bins
        )
        return scaled / (100 * self.n_bins)

    def tally(self, rows: DataFrame, frequency: Column) -> DataFrame:
        """Count quotes per product and bin, including empty bins."""
        bin_number = col("bin")
        return (
            rows.groupBy("product", self.bin_of(col("price")).alias("bin"))
            .agg(F.sum(frequency).alias("n"))
            .groupBy("product")
            .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled"))
            .withColumn("bin", explode(sequence(lit(1), lit(self.n_bins))))
            .select(
                "product",
                "bin",
                self.upper_edge(bin_number - 1).alias("bin_lo"),
                self.upper_edge(bin_number).alias("bin_hi"),
                coalesce(try_element_at("filled", bin_number), lit(0)).alias(
                    "n_quotes"
                ),
            )
        )


class _FloatBins(_ExactBins):
    """Equal-width bins for unrounded prices, which may have fractional cents."""

    @classmethod
    def spanning(cls, min_price: float, max_price: float, n_bins: int) -> _ExactBins:
        margin = 0 if min_price < max_price else 50
        return cls(min_price * 100 - margin, max_price * 100 + margin, n_bins)

    def bin_of(self, price: Column) -> Column:
        fraction = try_divide(price * 100 - self.low, lit(self.high - self.low))
        return least(floor(fraction * self.n_bins) + 1, lit(self.n_bins)).cast("int")


def histogram_with_markers(
    counts: ValueCounts, markers: Sequence, n_bins: int = MAX_BINS
) -> DataFrame:
    """Build a ``product_histogram`` from one product's price counts and ``MARKER_COLUMNS`` values."""
    min_price, max_price, mean, median = markers
    bins_cls = _FloatBins if isinstance(min_price, float) else _ExactBins
    return (
        bins_cls.spanning(min_price, max_price, n_bins)
        .tally(counts.frame, col("copies"))
        .withColumns({"mean_price": lit(mean), "median_price": lit(median)})
        .transform(as_doubles, "mean_price", "median_price")
        .drop("product")
    )


def product_histogram(
    quotes: DataFrame, product: str, n_bins: int = MAX_BINS
) -> DataFrame:
    """Build an equal-width histogram of a product's positive prices, with mean and median markers."""
    counts = product_price_counts(quotes.where(col("product") == product))
    mean, _ = _mean_and_stddev(counts)
    markers = counts.frame.agg(F.min("price"), F.max("price"), mean).first()
    return histogram_with_markers(
        counts, (*markers, counts.quartiles().select("median").scalar()), n_bins
    )


def adaptive_histogram(rows: DataFrame) -> DataFrame:
    """Build per-product histograms on shared bins, scaling the number of bins with the row count."""
    priced = ensure_price_column(rows).where(col("price").isNotNull())
    min_price, max_price, n_rows = priced.agg(
        F.min("price"), F.max("price"), count("*")
    ).first()
    n_bins = max(MIN_BINS, min(MAX_BINS, n_rows // ROWS_PER_BIN))
    return _ExactBins.spanning(min_price, max_price, n_bins).tally(priced, lit(1))
