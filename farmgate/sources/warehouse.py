"""Parquet warehouse containing the price history, a star schema and the summary table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farmgate import schemas
from farmgate.scaling.concurrency import run_concurrently
from farmgate.sources.history import History
from farmgate.sources.tables import Table

TABLE_NAMES = ("quotes", "dim_commodity", "dim_region", "fact_price", "summary")


class Warehouse:
    """The five warehouse tables under one root directory.

    ``History`` defines its own layout. Fact table files are sorted by date, so Parquet
    statistics let a date filter skip most of each file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quotes = History(spark, f"{folder}/quotes")
        self.dim_commodity = Table(
            spark, f"{folder}/dim_commodity", schemas.DIM_COMMODITY
        )
        self.dim_region = Table(spark, f"{folder}/dim_region", schemas.DIM_REGION)
        self.fact_price = Table(
            spark, f"{folder}/fact_price", schemas.FACT, sort_by=["ref_date"]
        )
        self.summary = Table(
            spark, f"{folder}/summary", f"{schemas.SUMMARY}, updated_at timestamp_ntz"
        )

    def table(self, name: str) -> Table:
        """Return the named table, which must be one of ``TABLE_NAMES``."""
        if name not in TABLE_NAMES:
            raise LookupError(
                f"no table {name!r}; the warehouse has {', '.join(TABLE_NAMES)}"
            )
        return getattr(self, name)

    def restore(self, **table_dfs: DataFrame) -> dict[str, int]:
        """Overwrite the named tables with the given DataFrames and return their row counts."""
        writes = {
            name: partial(self.table(name).replace, df)
            for name, df in table_dfs.items()
        }
        return run_concurrently(self.spark, writes)

    def publish(self, *names: str, prefix: str = "") -> None:
        """Register tables (all by default) in the catalog so every session sees new loads."""
        for name in names or TABLE_NAMES:
            self.table(name).publish(f"{prefix}{name}")

    def register_views(self) -> None:
        """Register session-scoped temp views of the current table versions, without any writes."""
        for name in TABLE_NAMES:
            self.table(name).read().createOrReplaceTempView(name)
