"""Quote filters: the standard filters used by the analyses, and user-selected filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farmgate.operators.summaries import series_overview
from farmgate.scaling.numbering import add_row_numbers
from farmgate.scaling.scratch import materialize
from farmgate.schemas import SACK_UNIT, SERIES_KEY


def positive(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a price above zero."""
    return quotes.where(col("price") > 0)


def filter_with_date(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null market date."""
    return quotes.where(col("ref_date").isNotNull())


def filter_with_region(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null region."""
    return quotes.where(col("region").isNotNull())


def filter_comparable(quotes: DataFrame, unit: str = SACK_UNIT) -> DataFrame:
    """Keep dated quotes with a positive price in ``unit``. Quotes in other units are dropped."""
    return filter_with_date(positive(quotes)).where(col("unit") == unit)


def search_quotes(quotes: DataFrame, term: str) -> DataFrame:
    """Keep quotes whose product or region matches a case-insensitive regular expression.

    An empty term keeps all rows.
    """
    if not term:
        return quotes
    pattern = f"(?iU){term}"
    return quotes.where(col("product").rlike(pattern) | col("region").rlike(pattern))


def filter_members(
    quotes: DataFrame, products: Sequence[str] = (), regions: Sequence[str] = ()
) -> DataFrame:
    """Keep quotes for the given products and regions. An empty list disables that filter."""
    for column, allowed_values in (("product", products), ("region", regions)):
        if allowed_values:
            quotes = quotes.where(col(column).isin(*allowed_values))
    return quotes


def filter_period(quotes: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep quotes dated between ``start`` and ``end``, inclusive.

    This is a no-op if either bound is missing or there is no ``ref_date`` column, as in a summary.
    """
    if start is None or end is None or "ref_date" not in quotes.columns:
        return quotes
    return quotes.where(col("ref_date").between(start, end))


@dataclass(frozen=True)
class QuoteFilter:
    """The quote filter criteria available to a dashboard user."""

    term: str = ""
    products: Sequence[str] = ()
    regions: Sequence[str] = ()
    start: date | None = None
    end: date | None = None

    def apply(self, quotes: DataFrame) -> DataFrame:
        """Return the quotes that match all active filters."""
        return (
            quotes.transform(filter_members, self.products, self.regions)
            .transform(filter_period, self.start, self.end)
            .transform(search_quotes, self.term)
        )


def build_facets(quotes: DataFrame) -> DataFrame:
    """Build the filter options (products, regions, date bounds) as (facet, choice, sort_pos) rows."""
    return facets_of(
        materialize(series_overview(quotes).select(*SERIES_KEY, "first", "last"))
    )


def facets_of(series: DataFrame) -> DataFrame:
    """Build the same output as ``build_facets`` from a materialized ``series_overview``."""
    key_values = series.unpivot([], list(SERIES_KEY), "facet", "choice").distinct()
    date_bounds = series.agg(
        F.min("first").cast("string").alias("first_date"),
        F.max("last").cast("string").alias("last_date"),
    ).unpivot([], ["first_date", "last_date"], "facet", "choice")
    return add_row_numbers(
        key_values.unionByName(date_bounds).dropna(), ["facet"], ["choice"], "sort_pos"
    )
