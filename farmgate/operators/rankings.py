"""Top-k reports. Ties are always broken by name, in ascending code point order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_distinct,
    current_date,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from farmgate.functions.statistics import exact_mean, rounded_mean
from farmgate.operators.filters import filter_with_region, positive
from farmgate.operators.summaries import ensure_price_column

TOP_PRODUCTS = 5
TOP_REGIONS = 15


def top_products(
    quotes: DataFrame, as_of: date | None = None, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``k`` products with the most positive quotes since a year before ``as_of``.

    ``as_of`` defaults to today. Bulletins publish no traded volume, so the quote count is used as
    a proxy for market activity.
    """
    as_of_date = current_date() if as_of is None else lit(as_of)
    return (
        positive(quotes)
        .where(col("ref_date") >= add_months(as_of_date, -12))
        .groupBy("product")
        .agg(
            count("*").alias("n_quotes"),
            count_distinct("region").alias("n_regions"),
            rounded_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy(desc("n_quotes"), "product")
        .limit(k)
    )


def top_regions(rows: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """Return the ``k`` regions with the highest mean price, sorted ascending for a bar chart."""
    region_means = (
        ensure_price_column(rows)
        .dropna(subset=["region", "price"])
        .groupBy("region")
        .agg(exact_mean("price").alias("mean"))
    )
    by_price_desc = sort_array(collect_list(struct(-col("mean"), "region", "mean")))
    return (
        region_means.orderBy(desc("mean"), "region")
        .limit(k)
        .agg(by_price_desc.alias("top"))
        .select(posexplode("top").alias("index", "entry"))
        .select(
            "entry.region",
            col("entry.mean").cast("double").alias("avg_price"),
            (col("index") + 1).alias("price_rank"),
        )
        .orderBy(desc("price_rank"))
    )


def top_regions_by_count(rows: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """Return the ``k`` regions with the highest row count."""
    counts = (
        filter_with_region(rows).groupBy("region").agg(count("*").alias("n_quotes"))
    )
    return counts.orderBy(desc("n_quotes"), "region").limit(k)
