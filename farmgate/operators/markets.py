"""Compare prices across regions and crops. Only per-sack prices are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    isnotnull,
    last,
    struct,
    when,
)

from farmgate.functions.dates import month_start
from farmgate.functions.money import percent_change
from farmgate.functions.regions import state_of
from farmgate.functions.statistics import mean, rounded_mean
from farmgate.operators.filters import filter_comparable, filter_with_region


def macro_region_gap(quotes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compare each macro-region's monthly mean price with the national mean.

    Only quotes from states listed in ``state_codes`` are included.
    """
    n_quotes = col("n_quotes")
    total = col("total")
    window = Window.partitionBy("product", "month")
    national_mean = F.sum(total).over(window).cast("double") / F.sum(n_quotes).over(
        window
    )
    return (
        filter_with_region(filter_comparable(quotes))
        .withColumns(
            {"month": month_start("ref_date"), "state": state_of(col("region"))}
        )
        .groupBy("product", "month", "state")
        .agg(count("*").alias("n_quotes"), F.sum("price").alias("total"))
        .join(state_codes, "state")
        .groupBy("product", "month", "macro_region")
        .agg(F.sum(n_quotes).alias("n_quotes"), F.sum(total).alias("total"))
        .withColumns(
            {
                "avg_price": total.cast("double") / n_quotes,
                "national_avg_price": national_mean,
            }
        )
        .withColumn("price_ratio", col("avg_price") / col("national_avg_price"))
        .drop("total")
    )


def arbitrage_spread(quotes: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced regions and their spread per product and day.

    Groups with fewer than two regions are excluded.
    """
    price = col("price")
    return (
        filter_with_region(filter_comparable(quotes))
        .groupBy("product", "ref_date", "region")
        .agg(rounded_mean(price).alias("price"))
        .groupBy("product", "ref_date")
        .agg(
            count("*").alias("n_regions"),
            F.min(struct(price, "region"))["region"].alias("low_region"),
            F.min(price).alias("low_price"),
            F.min(struct(-price, "region"))["region"].alias("high_region"),
            F.max(price).alias("high_price"),
        )
        .where(col("n_regions") >= 2)
        .withColumn("spread_pct", percent_change(col("high_price"), col("low_price")))
    )


def soy_corn_ratio(
    quotes: DataFrame, soy: str = "soja", corn: str = "milho", max_age_days: int = 30
) -> DataFrame:
    """Divide each soy quote's price by its region's latest corn price within ``max_age_days``.

    The as-of join runs on daily aggregates, so a region's window partition has at most one row per
    day regardless of quote volume. The daily matches are then equi-joined back to the quotes.
    """
    valid_quotes = filter_with_region(filter_comparable(quotes))
    product = col("product")
    daily_corn = struct(col("ref_date").alias("corn_date"), "corn_price")
    latest_corn = last(when(isnotnull("corn_price"), daily_corn), ignorenulls=True)
    as_of_window = Window.partitionBy("region").orderBy("ref_date")
    daily_matches = (
        valid_quotes.where(product.isin(soy, corn))
        .groupBy("region", "ref_date")
        .agg(
            mean(when(product == corn, col("price"))).alias("corn_price"),
            bool_or(product == soy).alias("has_soy"),
        )
        .withColumn("latest", latest_corn.over(as_of_window))
        .where(
            col("has_soy") & (datediff("ref_date", "latest.corn_date") <= max_age_days)
        )
        .select("region", "ref_date", "latest.*")
    )
    return (
        valid_quotes.where(product == soy)
        .join(daily_matches, ["region", "ref_date"], "left")
        .select(
            "id",
            "region",
            "ref_date",
            col("price").alias("soy_price"),
            "corn_date",
            "corn_price",
            (col("price") / col("corn_price")).alias("price_ratio"),
        )
    )
