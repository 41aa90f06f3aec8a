"""Queries that write a table in one of the lake's storage layouts and read it back."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, year

from farmgate.functions.dates import is_before, month_start, timestamp_ntz_literal
from farmgate.operators.filters import positive
from farmgate.operators.history import latest_batch
from farmgate.operators.summaries import price_summary
from farmgate.plans.lake import Lake
from farmgate.plans.running_summary import IncrementalSummary
from farmgate.scaling.scratch import new_scratch_path
from farmgate.sources.curated import refresh_summary
from farmgate.sources.history import History, Lookup
from farmgate.sources.inputs import read_input
from farmgate.sources.raw import RawLayer
from farmgate.sources.warehouse import Warehouse

RAW_BATCH_CUTOFF = date(2023, 1, 15)
FIRST_LOAD_END = date(2023, 1, 1)
INCREMENT_START = date(2024, 7, 1)
DELIVERY_START = date(2024, 6, 1)
SECOND_LOAD_START = date(2024, 1, 1)
SOY_HARVEST = Lookup("soja", start=date(2022, 11, 15), end=date(2023, 4, 10))
LOOKUPS = {
    "region": Lookup(region="VALE DO TEMBIRUÇU - MT"),
    "product_price": Lookup(
        "cafe", min_price=Decimal("1500.00"), max_price=Decimal("5000.00")
    ),
    "product_date": Lookup("milho", start=date(2023, 10, 15), end=date(2024, 2, 14)),
}


def _collected_since(day: date) -> Column:
    return isnotnull("collected_at") & (
        col("collected_at") >= timestamp_ntz_literal(day)
    )


def append_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw records to month-partitioned JSON in two batches and read them back."""
    records = read_input(spark, data_dir, "raw_quotes")
    raw = RawLayer(spark, Lake.scratch(spark).raw)
    is_first_batch = is_before(col("collected_at"), RAW_BATCH_CUTOFF)
    raw.append(records.where(is_first_batch))
    raw.append(records.where(~is_first_batch))
    return raw.monthly.read().drop("extra")


def refresh_curated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary CSV and table from the latest snapshot, and return the table."""
    lake = Lake.scratch(spark)
    table = Warehouse(spark, lake.warehouse).summary
    summary = price_summary(latest_batch(read_input(spark, data_dir, "snapshot_rows")))
    refresh_summary(summary, lake.curated, table)
    return table.read().drop("updated_at")


def merge_summary_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise older quotes, merge in newer ones, and return each group with its merge action."""
    quotes = read_input(spark, data_dir, "quotes")
    is_new = _collected_since(INCREMENT_START)
    summary = IncrementalSummary(spark, new_scratch_path(spark, "summary"))
    summary.add(quotes.where(~is_new), f"before-{INCREMENT_START}")
    summary.add(quotes.where(is_new), f"since-{INCREMENT_START}")
    return summary.read_with_actions(f"since-{INCREMENT_START}")


def warehouse_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, append to and replace the history table, and query it in SQL after each load."""
    warehouse = Warehouse(spark, Lake.scratch(spark).warehouse)
    warehouse.publish("quotes", prefix="warehouse_")

    def query_load_metrics(load_name: str, rows_written: int) -> DataFrame:
        return spark.sql(
            """SELECT :load_name AS load_name, CAST(:rows_written AS bigint) AS rows_written,
                      count(*) AS rows_after, count(DISTINCT region) AS n_regions,
                      CAST(sum(price) AS decimal(38,2)) AS price_total
               FROM warehouse_quotes""",
            args={"load_name": load_name, "rows_written": rows_written},
        )

    quotes = read_input(spark, data_dir, "quotes")
    table = warehouse.quotes
    is_first_load = isnotnull("ref_date") & (col("ref_date") < FIRST_LOAD_END)
    load_metrics = [
        query_load_metrics("create", table.replace(quotes.where(is_first_load))),
        query_load_metrics("append", table.append(quotes.where(~is_first_load))),
        query_load_metrics("replace", table.replace(positive(table.read()))),
    ]
    return reduce(DataFrame.unionByName, load_metrics)


def partitioned_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by month and read back one soy harvest season."""
    history = History(spark, new_scratch_path(spark, "history"))
    history.replace(read_input(spark, data_dir, "quotes"))
    partition_columns = {"ref_year": year("ref_date"), "ref_month": F.month("ref_date")}
    return history.lookup(SOY_HARVEST).withColumns(partition_columns)


def serve_history_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history in two loads, running region, price and date lookups after each."""
    quotes = read_input(spark, data_dir, "quotes")
    history = Warehouse(spark, Lake.scratch(spark).warehouse).quotes
    results = []
    is_first_load = is_before(col("collected_at"), SECOND_LOAD_START)
    for load_no, batch in enumerate(
        (quotes.where(is_first_load), quotes.where(~is_first_load)), 1
    ):
        history.append(batch)
        for name, lookup in LOOKUPS.items():
            metadata_columns = (
                lit(load_no).alias("load_no"),
                lit(name).alias("lookup"),
            )
            results.append(history.lookup(lookup).select(*metadata_columns, "*"))
    return reduce(DataFrame.unionByName, results)


def backfill_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an overlapping, late-arriving batch and report monthly counts and price totals."""
    quotes = read_input(spark, data_dir, "quotes")
    history = History(spark, new_scratch_path(spark, "history"))
    history.replace(quotes.where(~_collected_since(INCREMENT_START)))
    history.backfill(quotes.where(_collected_since(DELIVERY_START)), label="delivery")

    month = month_start("ref_date").alias("month")
    is_added = col("label") == "delivery"
    return (
        history.read_with_labels()
        .groupBy(month)
        .agg(
            count_if(~is_added).alias("rows_before"),
            count_if(is_added).alias("rows_added"),
            count("*").alias("rows_after"),
            F.sum("price").cast("decimal(38,2)").alias("price_total"),
        )
    )
