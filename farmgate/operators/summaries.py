"""Headline metrics, price summaries per product and region, and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from farmgate.functions.money import money_label, rounded_quotient
from farmgate.functions.statistics import mean
from farmgate.schemas import MONEY, SERIES_KEY

MONEY_COLUMNS = ("price", "avg_price", "min_price", "max_price")


def ensure_price_column(rows: DataFrame) -> DataFrame:
    """Add ``price`` from ``avg_price`` if the column is missing, as it is in summary rows."""
    return (
        rows if "price" in rows.columns else rows.withColumn("price", col("avg_price"))
    )


def series_overview(rows: DataFrame) -> DataFrame:
    """Pre-aggregate rows per product and region for the headline metrics and filter facets."""
    ref_date = col("ref_date") if "ref_date" in rows.columns else lit(None).cast("date")
    return (
        ensure_price_column(rows)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            count("price").alias("n_priced"),
            F.sum("price").alias("total"),
            F.min(ref_date).alias("first"),
            F.max(ref_date).alias("last"),
        )
    )


def headline_metrics(rows: DataFrame) -> DataFrame:
    """Return a single row with the row, product and region counts and the mean price."""
    return headline_from_overview(series_overview(rows))


def headline_from_overview(overview: DataFrame) -> DataFrame:
    """Compute ``headline_metrics`` from the output of ``series_overview``."""
    return overview.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_quotes"),
        count_distinct("product").alias("n_products"),
        count_distinct("region").alias("n_regions"),
        try_divide(F.sum("total").cast("double"), F.sum("n_priced")).alias("avg_price"),
    )


def price_totals(quotes: DataFrame) -> DataFrame:
    """Compute mergeable aggregates (count, exact sum, min and max) per product and region."""
    return (
        quotes.dropna(subset=[*SERIES_KEY, "price"])
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_quotes"),
            F.sum("price").alias("price_total"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def merge_totals(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """Return updated ``price_totals`` and the prior count ``n_before`` for each affected group."""
    measures = ("n_quotes", "price_total", "min_price", "max_price")
    old = col("old")
    n_before = coalesce(old["n_quotes"], lit(0))
    return increment.join(
        existing.select(*SERIES_KEY, struct(*measures).alias("old")),
        list(SERIES_KEY),
        "left",
    ).select(
        *SERIES_KEY,
        (col("n_quotes") + n_before).alias("n_quotes"),
        (col("price_total") + coalesce(old["price_total"], lit(0))).alias(
            "price_total"
        ),
        least("min_price", old["min_price"]).alias("min_price"),
        greatest("max_price", old["max_price"]).alias("max_price"),
        n_before.alias("n_before"),
    )


def summarize_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert ``price_totals`` to the summary schema, rounding the mean to the nearest cent."""
    avg_price = rounded_quotient(col("price_total"), col("n_quotes")).cast(MONEY)
    return totals.select(
        *SERIES_KEY,
        avg_price.alias("avg_price"),
        "min_price",
        "max_price",
        "n_quotes",
        *extra_cols,
    )


def price_summary(quotes: DataFrame) -> DataFrame:
    """Compute price mean, min, max and count per product and region, regardless of sign or unit."""
    return summarize_totals(price_totals(quotes))


def price_vs_quote_count(quotes: DataFrame) -> DataFrame:
    """Compute the quote count and unrounded mean price per product and region."""
    return (
        quotes.dropna(subset=list(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(count("price").alias("n_quotes"), mean("price").alias("avg_price"))
    )


def price_vs_volume(rows: DataFrame) -> DataFrame:
    """Return rows with a price and a volume, or quote counts if there is no ``volume`` column."""
    if "volume" not in rows.columns:
        return price_vs_quote_count(rows)
    return rows.where(col("price").isNotNull() & col("volume").isNotNull())


def report_table(rows: DataFrame) -> DataFrame:
    """Replace each money column with a ``_label`` column formatted in Brazilian notation."""
    return rows.select(
        *(
            (
                money_label(col(name)).alias(f"{name}_label")
                if name in MONEY_COLUMNS
                else name
            )
            for name in rows.columns
        )
    )
