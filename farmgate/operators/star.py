"""Build, repair and roll up the star schema.

Dimensions joined directly from storage need no broadcast hint. Spark knows their file sizes,
broadcasts them while they are small, and otherwise falls back to a skew-aware shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    struct,
    when,
    year,
)

from farmgate.functions.regions import place_of, state_of
from farmgate.operators.constraints import fill_quote_defaults
from farmgate.scaling.joins import anti_join, broadcast_if_small
from farmgate.scaling.numbering import assign_ids
from farmgate.schemas import DEFAULT_SOURCE, FACT_KEY

REGION_KEY = ("name", "state")
UNKNOWN = "unknown"


def split_regions(quotes: DataFrame) -> DataFrame:
    """Add the place ``name`` and ``state`` columns parsed from ``region``."""
    region = col("region")
    return quotes.withColumns({"name": place_of(region), "state": state_of(region)})


def new_commodities(batch: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Build dimension rows for new products, each with its alphabetically first unit."""
    products = (
        fill_quote_defaults(
            batch.select(col("product").alias("name"), "unit").distinct()
        )
        .dropna(subset=["name"])
        .groupBy("name")
        .agg(F.min("unit").alias("unit"))
    )
    return assign_ids(
        anti_join(products, dim_commodity, ["name"]), ["name"], dim_commodity
    )


def new_regions(batch: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Build dimension rows for new regions, using a null-safe comparison on state."""
    regions = (
        split_regions(batch.select("region").dropna()).select(*REGION_KEY).distinct()
    )
    new_rows = assign_ids(
        anti_join(regions, dim_region, REGION_KEY), REGION_KEY, dim_region
    )
    return new_rows.withColumn("macro_region", lit(None).cast("string"))


def build_fact(
    batch: DataFrame,
    dim_commodity: DataFrame,
    dim_region: DataFrame,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Build one fact row per distinct quote that has a date, a price and a known product.

    Quotes with an unmatched region are kept with a null ``region_id``. If a dimension has
    duplicate natural keys, the lowest id is used.
    """
    quotes = (
        split_regions(batch.dropna(subset=["product", "ref_date", "price"]))
        .select("product", *REGION_KEY, "ref_date", "price")
        .distinct()
    )
    commodities = (
        dim_commodity.groupBy("name").agg(F.min("id")).toDF("product", "commodity_id")
    )
    regions = (
        dim_region.groupBy(*REGION_KEY)
        .agg(F.min("id"))
        .toDF("place", "code", "region_id")
    )
    region_matches = (col("name") == col("place")) & col("state").eqNullSafe(
        col("code")
    )
    return (
        quotes.join(broadcast_if_small(commodities), "product")
        .join(regions, region_matches, "left")
        .select(
            (monotonically_increasing_id() + 1).alias("id"),
            *FACT_KEY,
            lit(None).cast("decimal(14,2)").alias("volume"),
            lit(source).alias("source"),
            localtimestamp().alias("created_at"),
        )
    )


def find_duplicate_regions(dim_region: DataFrame) -> DataFrame:
    """Map each duplicate (``retired_id``) to the lowest id for its name and state (``kept_id``)."""
    regions = dim_region.withColumn("place", struct(*REGION_KEY))
    canonical_ids = (
        regions.groupBy("place")
        .agg(F.min("id").alias("kept_id"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    return (
        regions.join(broadcast_if_small(canonical_ids), "place")
        .where(col("id") != col("kept_id"))
        .select(col("id").alias("retired_id"), "kept_id", *REGION_KEY)
    )


def remap_region_ids(facts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each retired ``region_id`` in the facts with its canonical id."""
    id_mapping = duplicates.select(col("retired_id").alias("region_id"), "kept_id")
    return (
        facts.join(id_mapping, "region_id", "left")
        .withColumn("region_id", coalesce("kept_id", "region_id"))
        .select(facts.columns)
    )


def join_dimensions(
    facts: DataFrame, dim_commodity: DataFrame, dim_region: DataFrame
) -> DataFrame:
    """Add ``product``, ``region_name`` and ``state``, with nulls for unmatched foreign keys."""
    products = dim_commodity.select("id", "name").toDF("commodity_id", "product")
    regions = dim_region.select("id", "name", "state").toDF(
        "region_id", "region_name", "state"
    )
    return facts.join(products, "commodity_id", "left").join(
        regions, "region_id", "left"
    )


def roll_up_prices(
    facts: DataFrame,
    dim_commodity: DataFrame,
    dim_region: DataFrame,
    state_codes: DataFrame,
) -> DataFrame:
    """Roll up yearly mean and volume-weighted product prices by state, macro-region and country.

    Exact duplicate rows are dropped. Facts are pre-aggregated per region before the dimension
    joins, so even a skewed region contributes only a few rows to them.
    """
    price = col("price")
    valid_volume = when(col("volume") > 0, col("volume"))
    region_totals = (
        facts.where((price > 0) & isnotnull("ref_date") & isnotnull("commodity_id"))
        .distinct()
        .groupBy("commodity_id", "region_id", year("ref_date").alias("ref_year"))
        .agg(
            count("*").alias("n"),
            F.sum(price).alias("total"),
            F.sum(valid_volume).alias("volume"),
            F.sum(price * valid_volume).alias("turnover"),
        )
    )
    enriched = (
        join_dimensions(region_totals, dim_commodity, dim_region)
        .where(col("product").isNotNull())
        .join(state_codes, "state", "left")
        .fillna(UNKNOWN, ["macro_region", "state"])
    )
    levels = ["product", "ref_year", "macro_region", "state"]
    scope = (
        when(isnull("macro_region"), "country")
        .when(isnull("state"), "macro_region")
        .otherwise("state")
    )
    measures = {
        "n_facts": F.sum("n"),
        "avg_price": F.sum("total").cast("double") / F.sum("n"),
        "total_volume": F.sum("volume").cast("decimal(38,2)"),
        "weighted_price": F.sum("turnover").cast("double")
        / F.sum("volume").cast("double"),
    }
    return (
        enriched.groupingSets([levels, levels[:3], levels[:2]], *levels)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(*levels[:2], scope.alias("scope"), *levels[2:], *measures)
    )
