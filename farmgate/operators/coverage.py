"""Completeness and timeliness metrics for the quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    inline,
    lead,
    struct,
    when,
)

from farmgate.functions.dates import month_index, month_start
from farmgate.functions.regions import state_of
from farmgate.operators.filters import filter_with_date, filter_with_region
from farmgate.scaling.quantiles import ValueCounts
from farmgate.schemas import SERIES_KEY


def publication_gaps(quotes: DataFrame) -> DataFrame:
    """Find gaps of one or more whole calendar months in which a series has no quotes."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    return (
        filter_with_region(filter_with_date(quotes))
        .groupBy(*SERIES_KEY, month_index("ref_date").alias("month"))
        .agg(
            F.min("ref_date").alias("first_date"), F.max("ref_date").alias("last_date")
        )
        .select(
            *SERIES_KEY,
            "last_date",
            lead("first_date").over(series_window).alias("next_date"),
            (lead("month").over(series_window) - col("month") - 1).alias(
                "missing_months"
            ),
        )
        .where(col("missing_months") > 0)
    )


def publication_lag(quotes: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarize the lag in days from market date to collection, per product and month.

    Quotes with a negative lag are counted in ``n_ahead`` and excluded from the median and maximum.
    """
    keys = ["product", "month"]
    lag = col("lag")
    frequency = col("copies")
    lags = quotes.select(
        "product",
        month_start("ref_date").alias("month"),
        datediff(col("collected_at").cast("date"), "ref_date").alias("lag"),
    )
    counts = ValueCounts.of(lags, keys, "lag")
    medians = counts.where(lag >= 0).quartiles()
    return (
        counts.frame.groupBy(*keys)
        .agg(
            F.sum(frequency).alias("n_quotes"),
            F.sum(when(lag < 0, frequency).otherwise(0)).alias("n_ahead"),
            F.sum(when(lag > late_after_days, frequency).otherwise(0)).alias("n_late"),
            F.max(when(lag >= 0, lag)).alias("max_lag_days"),
        )
        .join(medians, keys, "left")
        .withColumn("median_lag_days", col("median").cast("double"))
        .select(
            *keys, "n_quotes", "n_ahead", "n_late", "median_lag_days", "max_lag_days"
        )
    )


def regional_coverage(quotes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Count dated quotes, regions and months per product and state, including zero counts."""
    coverage = (
        filter_with_region(filter_with_date(quotes))
        .groupBy(*SERIES_KEY, month_start("ref_date").alias("month"))
        .agg(count("*").alias("n"), F.max("ref_date").alias("last_date"))
        .groupBy("product", state_of(col("region")).alias("state"))
        .agg(
            F.sum("n").alias("n_quotes"),
            count_distinct("region").alias("n_regions"),
            count_distinct("month").alias("n_months"),
            F.max("last_date").alias("last_date"),
        )
    )
    # Safe to collect into one array: the number of states does not grow with the quotes.
    states = state_codes.agg(collect_list(struct("state", "macro_region"))).scalar()
    return (
        quotes.select("product")
        .distinct()
        .withColumn("states", states)
        .select("product", inline("states"))
        .join(coverage, ["product", "state"], "left")
        .fillna(0)
    )
