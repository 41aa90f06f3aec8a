"""A persisted price summary, updated incrementally without reprocessing earlier quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from farmgate.operators.summaries import merge_totals, price_totals, summarize_totals
from farmgate.scaling.joins import with_broadcast_hint
from farmgate.scaling.scratch import store
from farmgate.schemas import MONEY, SERIES_KEY
from farmgate.sources.tables import KeyedTable

_SCHEMA = (
    "product string, region string, n_quotes bigint, price_total decimal(30,2), "
    f"min_price {MONEY}, max_price {MONEY}, n_before bigint, increment string"
)


class IncrementalSummary:
    """Stores exact sums per product and region, so merges match a full rebuild to the cent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, key=SERIES_KEY)

    def add(self, quotes: DataFrame, increment: str) -> int:
        """Upsert the totals of a named increment and return the number of changed groups.

        An increment that was already applied is skipped. Its quotes are still read, because Spark
        requires every micro-batch of a stateful stream to be consumed.
        """
        totals = store(price_totals(quotes))
        if increment in self.table.labels():
            return 0
        matched = self.table.read().join(
            with_broadcast_hint(totals), list(SERIES_KEY), "left_semi"
        )
        updates = merge_totals(matched, totals.frame).withColumn(
            "increment", lit(increment)
        )
        return self.table.upsert(updates, increment)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return summarize_totals(self.table.read())

    def read_with_actions(self, last_increment: str) -> DataFrame:
        """Return the summary with the ``action`` that the last increment applied to each group."""
        action = (
            when(col("increment") != last_increment, "unchanged")
            .when(col("n_before") == 0, "inserted")
            .otherwise("updated")
        )
        return summarize_totals(
            self.table.read().withColumn("action", action), "action"
        )
