"""Load job: load processed snapshots into the warehouse.

There are no cross-table transactions. Instead, each table gets one atomic, idempotent write, and
the write order keeps the warehouse consistent between steps: facts are only written after the
dimension rows they reference. A snapshot counts as loaded once its facts and summary are written,
and the summary is never written before the history.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_name,
    lit,
    monotonically_increasing_id,
)

from farmgate.operators.constraints import (
    line_rules,
    rejected,
    trim_texts,
    violations,
    within_limits,
)
from farmgate.operators.history import select_new_quotes
from farmgate.operators.star import build_fact, new_commodities, new_regions
from farmgate.operators.summaries import price_summary
from farmgate.plans.lake import Lake
from farmgate.scaling.concurrency import run_concurrently
from farmgate.scaling.scratch import materialize, scratch_scope
from farmgate.sources.curated import stamp_summary
from farmgate.sources.history import QuoteStore
from farmgate.sources.quarantine import Quarantine
from farmgate.sources.snapshots import Snapshots
from farmgate.sources.tables import empty_dataframe
from farmgate.sources.warehouse import TABLE_NAMES, Warehouse

log = logging.getLogger(__name__)

# Number of rows written by a load, keyed by table name.
RowsWritten = dict[str, int]
_WriteTasks = dict[str, Callable[[], int | None]]

_PRICE_COLUMNS = {"quotes": "price", "fact_price": "price", "summary": "avg_price"}
_LEDGER_COLUMNS = {
    "quotes_added": "quotes",
    "products_added": "dim_commodity",
    "regions_added": "dim_region",
    "fact_rows": "fact_price",
}


def load_steps(spark: SparkSession, lake: Lake, snapshot: str) -> Iterator[RowsWritten]:
    """Load one snapshot from its CSV: history, then dimensions, then facts and summary.

    Yields row counts after each of the three steps. Safe to interrupt during or between steps.
    An invalid delivered file raises ``DeliveryRefused`` before any table is modified.
    """
    for writes in _plan_writes(spark, lake, snapshot):
        yield _execute_writes(spark, writes)


def run_load(
    spark: SparkSession,
    lake: Lake,
    snapshot: str | None = None,
    history: QuoteStore | None = None,
) -> RowsWritten:
    """Load the given snapshot, defaulting to the latest. No-op if there are no snapshots.

    Equivalent to ``load_steps``, but writes the history and star schema concurrently, as neither
    reads the other. ``history`` overrides the warehouse's history table; the other tables are
    still written to the lake.
    """
    if snapshot is None:
        snapshot = max(Snapshots(spark, lake.processed).names(), default=None)
    if snapshot is None:
        log.warning("load: no snapshot in %s", lake.processed)
        return {}
    with scratch_scope(spark):
        ingest_writes, dim_writes, derived_writes = _plan_writes(
            spark, lake, snapshot, history
        )
        tasks = {
            "history": lambda: _execute_writes(spark, ingest_writes),
            "star": lambda: _execute_writes(spark, dim_writes)
            | {"fact_price": derived_writes["fact_price"]()},
        }
        results = run_concurrently(spark, tasks)
        rows_written = (
            results["history"]
            | results["star"]
            | {"summary": derived_writes["summary"]()}
        )
    log.info("load: snapshot %s wrote %s", snapshot, rows_written)
    return rows_written


def _plan_writes(
    spark: SparkSession, lake: Lake, snapshot: str, history: QuoteStore | None = None
) -> tuple[_WriteTasks, _WriteTasks, _WriteTasks]:
    warehouse = Warehouse(spark, lake.warehouse)
    history = history or warehouse.quotes
    products = warehouse.dim_commodity
    regions = warehouse.dim_region
    file_order = {"file": input_file_name(), "line_id": monotonically_increasing_id()}
    snapshots = Snapshots(spark, lake.processed)
    quarantine = Quarantine(spark, lake.quarantine)
    if delivery := snapshots.delivery(snapshot):
        lines = trim_texts(quarantine.admit(delivery.lines(), snapshot))
    else:
        lines = materialize(
            trim_texts(snapshots.read(snapshot, "csv")).withColumns(file_order)
        )
    batch = within_limits(lines)

    def quarantine_invalid_lines() -> None:
        invalid_lines = rejected(lines.select("*", violations(line_rules())))
        if n_quarantined := quarantine.lines.append_once(invalid_lines, snapshot):
            log.warning(
                "load: %d lines of %s set aside in %s",
                n_quarantined,
                snapshot,
                lake.quarantine,
            )

    def replace_facts() -> int:
        facts = build_fact(batch, products.read(), regions.read())
        return warehouse.fact_price.replace(facts, snapshot)

    ingest_writes = {
        "quotes": lambda: history.append(
            select_new_quotes(batch, history, [*file_order]), snapshot
        ),
        "refused": quarantine_invalid_lines,
    }
    dim_writes = {
        "dim_commodity": lambda: products.append(
            new_commodities(batch, products.read()), snapshot
        ),
        "dim_region": lambda: regions.append(
            new_regions(batch, regions.read()), snapshot
        ),
    }
    derived_writes = {
        "fact_price": replace_facts,
        "summary": lambda: warehouse.summary.replace(
            stamp_summary(price_summary(batch)), snapshot
        ),
    }
    return ingest_writes, dim_writes, derived_writes


def _execute_writes(spark: SparkSession, writes: _WriteTasks) -> RowsWritten:
    return {
        name: n
        for name, n in run_concurrently(spark, writes).items()
        if name in TABLE_NAMES
    }


def loaded_snapshots(warehouse: Warehouse) -> set[str]:
    """Return the names of the snapshots that have been fully loaded at least once."""
    return warehouse.fact_price.labels() & warehouse.summary.labels()


def pending_snapshots(spark: SparkSession, lake: Lake) -> list[str]:
    """Return snapshot names in order, starting from the oldest that is not fully loaded.

    Later snapshots are included even if already loaded, so that the fact and summary tables end
    up reflecting the latest snapshot.
    """
    loaded = loaded_snapshots(Warehouse(spark, lake.warehouse))
    return list(
        dropwhile(loaded.__contains__, Snapshots(spark, lake.processed).names())
    )


def run_backlog(
    spark: SparkSession, lake: Lake, history: QuoteStore | None = None
) -> dict[str, RowsWritten]:
    """Load all pending snapshots, resuming from the persisted state after an interruption."""
    return {
        name: run_load(spark, lake, name, history)
        for name in pending_snapshots(spark, lake)
    }


def load_totals(warehouse: Warehouse, rows_written: RowsWritten) -> DataFrame:
    """Return each table's number of rows written by a load, current row count and price total."""

    def compute_table_totals(name: str) -> DataFrame:
        price_total = (
            F.sum(_PRICE_COLUMNS[name]) if name in _PRICE_COLUMNS else lit(None)
        )
        return (
            warehouse.table(name)
            .read()
            .agg(
                lit(name).alias("table_name"),
                lit(rows_written.get(name, 0)).cast("bigint").alias("rows_written"),
                count("*").alias("rows_after"),
                price_total.cast("decimal(38,2)").alias("price_total"),
            )
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, TABLE_NAMES))


def load_ledger(warehouse: Warehouse) -> DataFrame:
    """Count the rows each loaded snapshot added per table, whichever attempt wrote them."""

    def build_entry(snapshot: str) -> DataFrame:
        counts = (
            warehouse.table(table).read_labelled(snapshot).agg(count("*")).scalar()
            for table in _LEDGER_COLUMNS.values()
        )
        return warehouse.spark.range(1, numPartitions=1).select(lit(snapshot), *counts)

    schema = ", ".join(
        ["snapshot_name string", *(f"{name} bigint" for name in _LEDGER_COLUMNS)]
    )
    entries = map(build_entry, sorted(loaded_snapshots(warehouse)))
    return reduce(DataFrame.union, entries, empty_dataframe(warehouse.spark, schema))
