"""Approximate aggregations in bounded memory, and uniform sampling for charts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from farmgate.functions.dates import month_start
from farmgate.functions.money import from_cents, to_cents
from farmgate.operators.distributions import as_doubles, is_within_fences, with_fences
from farmgate.operators.filters import filter_with_date, filter_with_region, positive
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.quantiles import QUARTILE_PROBABILITIES

REACH_SKETCH_SCHEMA = "product string, month date, n_quotes bigint, regions binary"

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14

# Partial results from many scan tasks are combined into this many groups before the final merge.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))


def approx_fences(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the quartiles and outlier fences of each product's positive prices.

    Each quartile is an observed price with a rank error of at most about n / ``accuracy``. The
    count of outliers beyond the resulting fences is exact.
    """
    valid_quotes = positive(quotes)
    estimates = percentile_approx(
        to_cents(col("price")), list(QUARTILE_PROBABILITIES.values()), accuracy
    )
    quartiles = valid_quotes.groupBy("product").agg(
        *(
            from_cents(estimates[index]).alias(name)
            for index, name in enumerate(QUARTILE_PROBABILITIES)
        )
    )
    stat_columns = (*QUARTILE_PROBABILITIES, "lower_fence", "upper_fence")
    return (
        valid_quotes.join(broadcast_if_small(with_fences(quartiles)), "product")
        .groupBy("product", *stat_columns)
        .agg(
            count("*").alias("n_quotes"),
            count_if(~is_within_fences()).alias("n_outliers"),
        )
        .select("product", "n_quotes", *stat_columns, "n_outliers")
        .transform(as_doubles, *stat_columns)
    )


def monthly_reach_sketches(quotes: DataFrame) -> DataFrame:
    """Count positive quotes and build a HyperLogLog sketch of regions per product and month."""
    # Hash the region first because the sketch ignores empty strings.
    region_sketch = hll_sketch_agg(xxhash64("region"), _HLL_LOG2_REGISTERS)
    return (
        filter_with_region(filter_with_date(positive(quotes)))
        .groupBy("product", month_start("ref_date").alias("month"))
        .agg(count("*").alias("n_quotes"), region_sketch.alias("regions"))
    )


def regional_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct regions per month, per year and overall by merging monthly sketches."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        sketches.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("product", "period")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            hll_sketch_estimate(hll_union_agg("regions")).alias("n_regions"),
        )
    )


def frequent_regions(
    quotes: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find regions with a relative frequency of at least ``support``, using a one-pass sketch.

    Quotes without a region are excluded. Estimated counts are within ``error`` times the total,
    and no region with a frequency below ``support - error`` is returned.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = lit(math.ceil(7 / error))
    max_items = lit(math.ceil(1 / (support - error)))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    return (
        filter_with_region(quotes)
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", col("region"), n_counters).alias(
                "sketch"
            ),
        )
        # Group by a constant so empty input returns no rows; a global aggregate would return one.
        .groupBy(lit("all"))
        .agg(F.sum("n").alias("n_total"), merged_sketch.alias("sketch"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), max_items)),
            "n_total",
        )
        .toDF("region", "est_quotes", "n_total")
        .where(col("est_quotes") >= (support - error / 2) * col("n_total"))
    )


def sample_series(quotes: DataFrame, size: int = 500) -> DataFrame:
    """Return a uniform sample of ``size`` dated quotes per product, independent of row order.

    Selects the quotes with the lowest id hashes. Sampling runs in two stages, so the final task
    for a product only processes the candidates selected within each merge group.
    """

    def take_lowest_hashes(df: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy("ticket", "id")
        )
        return df.withColumn("place", rank).where(col("place") <= size)

    return (
        filter_with_date(quotes)
        .withColumns({"ticket": xxhash64("id"), "merge_group": _merge_group()})
        .transform(take_lowest_hashes, "product", "merge_group")
        .transform(take_lowest_hashes, "product")
        .select("id", "product", "ref_date", "price")
    )
