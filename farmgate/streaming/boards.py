"""Streaming aggregations that maintain the monthly change, summary and latest price tables.

Each pre-aggregates before the shuffle, so a hot key sends few rows per task to the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from farmgate import schemas
from farmgate.operators.cleaning import normalize_records
from farmgate.operators.filters import filter_with_date, filter_with_region, positive
from farmgate.operators.timeseries import monthly_prices, with_monthly_change
from farmgate.plans.running_summary import IncrementalSummary
from farmgate.schemas import MONEY, NATURAL_KEY, SERIES_KEY
from farmgate.session import state_on_disk
from farmgate.sources.tables import KeyedTable, Table
from farmgate.streaming.distinct import deduplicate_stream
from farmgate.streaming.feed import Feed


def monthly_change_table(spark: SparkSession, path: str) -> Table:
    """Return the sink table for ``start_monthly_change``."""
    schema = (
        f"product string, month date, avg_price {MONEY}, n_quotes bigint, "
        f"prev_avg_price {MONEY}, pct_change decimal(18,2)"
    )
    return Table(spark, path, schema)


def start_monthly_change(feed: Feed, table: Table) -> StreamingQuery:
    """Maintain monthly average prices and month-over-month changes as quotes arrive.

    The state is a sum and a count per product and month. A late quote also affects the next month's
    change, so each micro-batch recomputes all changes from this small aggregate.
    """

    def write_batch(monthly_df: DataFrame, label: str) -> None:
        table.replace(with_monthly_change(monthly_df), label)

    return feed.start(
        monthly_prices(feed.rows(schemas.HISTORY)), write_batch, "complete"
    )


def latest_price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``start_latest_prices``."""
    return KeyedTable(spark, path, schemas.HISTORY, key=SERIES_KEY)


def start_latest_prices(feed: Feed, table: KeyedTable) -> StreamingQuery:
    """Upsert the latest quote per product and region, ranked by date, collection time, then id."""
    quote = struct("ref_date", "collected_at", "id", "price", "unit")
    latest_df = (
        filter_with_region(filter_with_date(positive(feed.rows(schemas.HISTORY))))
        .groupBy(*SERIES_KEY)
        .agg(F.max(quote).alias("quote"))
    )
    with state_on_disk(feed.spark):
        return feed.start(
            latest_df.select(*SERIES_KEY, "quote.*"), table.upsert, "update"
        )


def start_summary(feed: Feed, summary: IncrementalSummary) -> StreamingQuery:
    """Update the summary from incoming raw records, counting each distinct quote once.

    The state store holds the keys of counted quotes. Records with a null product, region or price
    are dropped before they reach it.
    """
    quotes_df = normalize_records(feed.rows(schemas.RAW_RECORD)).select(*NATURAL_KEY)
    valid_df = quotes_df.dropna(subset=[*SERIES_KEY, "price"])
    with state_on_disk(feed.spark):
        return feed.start(deduplicate_stream(valid_df, NATURAL_KEY), summary.add)
