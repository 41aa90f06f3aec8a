"""Normalize and deduplicate raw records into clean quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, struct

from farmgate.functions.dates import parse_date
from farmgate.functions.money import parse_plain_number, parse_price, unit_of
from farmgate.functions.text import product_name, region_name
from farmgate.schemas import NATURAL_KEY, QUOTE_FIELDS

RECORD_ORDER = ("file_name", "pos")


def normalize_prices(records: DataFrame) -> DataFrame:
    """Add an exact ``price`` from ``price_number`` or ``price_text``; null if neither is valid."""
    return records.withColumn(
        "price", parse_price(col("price_number"), col("price_text"))
    )


def normalize_dates(records: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``ref_date``. Unparseable dates become null."""
    return records.withColumn("ref_date", parse_date(col("date_text")))


def standardize_products(records: DataFrame) -> DataFrame:
    """Trim and lower-case ``product``. Blank values become null."""
    return records.withColumn("product", product_name(col("product")))


def standardize_regions(records: DataFrame) -> DataFrame:
    """Trim, upper-case and repair ``region``. Blank values become null."""
    return records.withColumn("region", region_name(col("region")))


def normalize_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert every record to a quote, keeping its file, position and ``passthrough_cols``."""
    return (
        records.transform(normalize_prices)
        .transform(normalize_dates)
        .transform(standardize_products)
        .transform(standardize_regions)
        .select(*QUOTE_FIELDS, *RECORD_ORDER, *passthrough_cols)
    )


def tag_units(records: DataFrame) -> DataFrame:
    """Parse ``text_unit`` from ``price_text`` and flag mismatches with ``unit`` in ``differs``."""
    return (
        records.where(col("price_text").isNotNull())
        .withColumn("text_unit", unit_of(col("price_text")))
        .withColumn(
            "differs", col("unit").isNotNull() & (col("unit") != col("text_unit"))
        )
    )


def dedupe_quotes(quotes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per natural key (null-safe), with the key's row count as ``n_records``.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle.
    """
    sort_cols = (
        *order_by,
        *(name for name in ("unit", "collected_at") if name in quotes.columns),
    )
    aggs = {"first": F.min(struct(*sort_cols))}
    if other_cols := _quoted_columns_except(quotes, (*NATURAL_KEY, *sort_cols)):
        aggs["others"] = min_by(struct(*other_cols), struct(*sort_cols))
    return (
        quotes.groupBy(*NATURAL_KEY)
        .agg(
            *(expr.alias(name) for name, expr in aggs.items()),
            count("*").alias("n_records"),
        )
        .select(*NATURAL_KEY, *(f"{name}.*" for name in aggs), "n_records")
        .select(*_quoted_columns_except(quotes, ()), "n_records")
    )


def clean_quotes(records: DataFrame) -> DataFrame:
    """Normalize records, drop those without a price, and deduplicate, keeping the first record.

    Zero and negative prices, null dates and null names are left for downstream steps to handle.
    Additional columns of any type, including ``extra``, pass through from the retained record.
    """
    known_cols = (
        *QUOTE_FIELDS,
        *RECORD_ORDER,
        "date_text",
        "price_number",
        "price_text",
        "n_records",
    )
    quotes = normalize_records(records, *_quoted_columns_except(records, known_cols))
    return dedupe_quotes(quotes.where(col("price").isNotNull()), RECORD_ORDER)


def _quoted_columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names not in ``excluded``, quoted as they may contain dots or spaces."""
    other_cols = (name for name in df.columns if name.lower() not in excluded)
    return ["`" + name.replace("`", "``") + "`" for name in other_cols]


def cleaning_audit(records: DataFrame) -> DataFrame:
    """Count the input, missing-price, duplicate and retained records of each file."""
    input_counts = (
        normalize_prices(records)
        .groupBy("file_name")
        .agg(count("*").alias("n_in"), count("price").alias("n_priced"))
    )
    retained_counts = (
        normalize_records(records)
        .where(col("price").isNotNull())
        .groupBy(*NATURAL_KEY)
        .agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_kept"),
            count_if(col("ref_date").isNull()).alias("n_kept_undated"),
        )
    )
    return (
        input_counts.join(retained_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "n_in",
            (col("n_in") - col("n_priced")).alias("n_no_price"),
            (col("n_priced") - col("n_kept")).alias("n_repeated"),
            "n_kept",
            "n_kept_undated",
        )
    )


def coerce_positive_prices(records: DataFrame) -> DataFrame:
    """Keep records whose price is a plain positive number, adding it as an unrounded ``price``.

    Unlike ``normalize_prices``, this does not repair number formats, so ``87,50`` is dropped.
    """
    price = col("price")
    return records.withColumn(
        "price", coalesce("price_number", parse_plain_number(col("price_text")))
    ).where((price > 0) & (price < float("inf")))
