"""Queries that load, validate and repair the warehouse, and reconcile it with the snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from farmgate import schemas
from farmgate.operators import history, star, summaries
from farmgate.operators.filters import positive
from farmgate.plans import load, maintenance
from farmgate.plans.lake import Lake
from farmgate.scaling.concurrency import run_concurrently
from farmgate.sources.inputs import read_input
from farmgate.sources.quarantine import Quarantine
from farmgate.sources.snapshots import Snapshots
from farmgate.sources.tables import Table
from farmgate.sources.warehouse import TABLE_NAMES, Warehouse

log = logging.getLogger(__name__)

_MERGED_LABEL = "merged"

_PRODUCT_OVERVIEW = """
SELECT :snapshot AS snapshot_name, product, coalesce(n_quotes, 0) AS n_quotes,
       coalesce(n_facts, 0) AS n_facts, CAST(fact_total AS decimal(38,2)) AS fact_total,
       coalesce(n_states, 0) AS n_states, coalesce(n_summary_rows, 0) AS n_summary_rows
FROM (SELECT DISTINCT name AS product FROM farm_dim_commodity)
LEFT JOIN (SELECT product, count(*) AS n_quotes FROM farm_quotes GROUP BY 1) USING (product)
LEFT JOIN (SELECT product, count(*) AS n_summary_rows FROM farm_summary GROUP BY 1) USING (product)
LEFT JOIN (SELECT c.name AS product, count(*) AS n_facts, sum(price) AS fact_total,
                  count(DISTINCT state) AS n_states
           FROM farm_fact_price JOIN farm_dim_commodity c ON c.id = commodity_id
           LEFT JOIN farm_dim_region r ON r.id = region_id GROUP BY 1) USING (product)"""


def _read_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_batch(read_input(spark, data_dir, "snapshot_rows"))


def _read_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name) for name in ("dim_commodity", "dim_region")
    ]


def _seed_warehouse(
    spark: SparkSession, data_dir: str, lake: Lake, *tables: str
) -> Warehouse:
    """Copy the named input tables into the lake's warehouse and return the warehouse."""
    warehouse = Warehouse(spark, lake.warehouse)
    warehouse.restore(**{name: read_input(spark, data_dir, name) for name in tables})
    return warehouse


def _seed_lake(spark: SparkSession, data_dir: str, lines: DataFrame) -> Lake:
    """Create a scratch lake seeded with the history, dimensions and ``lines`` as snapshots."""
    lake = Lake.scratch(spark)
    table_names = ("quotes", "dim_commodity", "dim_region")
    seed_tasks = {
        "warehouse": lambda: _seed_warehouse(spark, data_dir, lake, *table_names),
        "processed": lambda: Snapshots(spark, lake.processed).publish_lines(lines),
    }
    run_concurrently(spark, seed_tasks)
    return lake


def _merge_into(dimension: Table, new_rows: DataFrame) -> DataFrame:
    dimension.append(new_rows, _MERGED_LABEL)
    merged = dimension.read_with_labels()
    return merged.withColumn("is_new", col("label") == _MERGED_LABEL).drop("label")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on the latest snapshot and report totals for each of the five tables."""
    lines = history.latest_snapshot_lines(read_input(spark, data_dir, "snapshot_rows"))
    lake = _seed_lake(spark, data_dir, lines)
    rows_written = load.run_load(spark, lake)
    return load.load_totals(Warehouse(spark, lake.warehouse), rows_written)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots, simulate a failure after the last one's history step, and resume.

    Returns the per-snapshot load ledger, which matches that of an uninterrupted run.
    """
    lake = _seed_lake(spark, data_dir, read_input(spark, data_dir, "snapshot_rows"))
    if backlog := load.pending_snapshots(spark, lake):
        for name in backlog[:-1]:
            load.run_load(spark, lake, name)
        history_step = next(load.load_steps(spark, lake, backlog[-1]))
        log.info("drill: stopped in snapshot %s after %s", backlog[-1], history_step)
    load.run_backlog(spark, lake)
    return load.load_ledger(Warehouse(spark, lake.warehouse))


def append_new_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new quotes from the latest snapshot into the history and return the inserted rows."""
    table = _seed_warehouse(spark, data_dir, Lake.scratch(spark), "quotes").quotes
    n_inserted = table.append(
        history.select_new_quotes(_read_latest_batch(spark, data_dir), table),
        _MERGED_LABEL,
    )
    log.info("history: %d quotes inserted", n_inserted)
    return table.read_labelled(_MERGED_LABEL)


def merge_commodity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from the latest snapshot and return the full commodity dimension."""
    table = _seed_warehouse(
        spark, data_dir, Lake.scratch(spark), "dim_commodity"
    ).dim_commodity
    return _merge_into(
        table, star.new_commodities(_read_latest_batch(spark, data_dir), table.read())
    )


def merge_region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new regions from the latest snapshot and return the full region dimension."""
    table = _seed_warehouse(
        spark, data_dir, Lake.scratch(spark), "dim_region"
    ).dim_region
    return _merge_into(
        table, star.new_regions(_read_latest_batch(spark, data_dir), table.read())
    )


def split_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct region in the history into place and state."""
    regions = read_input(spark, data_dir, "quotes").select("region").dropna().distinct()
    return star.split_regions(regions)


def rebuild_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the latest snapshot and the stored dimensions."""
    lake = Lake.scratch(spark)
    batch = _read_latest_batch(spark, data_dir)
    table = Warehouse(spark, lake.warehouse).fact_price
    quarantine = Quarantine(spark, lake.quarantine).lines
    maintenance.rebuild_facts(
        batch, *_read_dimensions(spark, data_dir), table, quarantine
    )
    return table.read().select(*schemas.FACT_KEY)


def check_history_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all snapshot lines and return one row per quarantined line and violation."""
    lake = Lake.scratch(spark)
    target = Table(spark, f"{lake.warehouse}/validated_lines", schemas.SNAPSHOT_LINE)
    quarantine = Quarantine(spark, lake.quarantine).lines
    maintenance.validate_lines(
        read_input(spark, data_dir, "snapshot_rows"), target, quarantine
    )
    violation = explode("violations").alias("violation")
    return quarantine.read().select("line_id", "snapshot_name", violation)


def check_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged facts and count quarantined rows per id and violation."""
    lake = Lake.scratch(spark)
    staged = read_input(spark, data_dir, "staged_facts")
    target = Warehouse(spark, lake.warehouse).fact_price
    quarantine = Quarantine(spark, lake.quarantine).facts
    maintenance.validate_facts(
        staged, *_read_dimensions(spark, data_dir), target, quarantine
    )
    violations = quarantine.read().select(
        "id", explode("violations").alias("violation")
    )
    return violations.groupBy("id", "violation").agg(count("*").alias("n_rows"))


def repair_region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the region dimension, remap fact foreign keys, and return the retired ids."""
    return maintenance.merge_duplicate_regions(
        read_input(spark, data_dir, "dim_region"),
        read_input(spark, data_dir, "staged_facts"),
        Warehouse(spark, Lake.scratch(spark).warehouse),
    )


def star_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly simple and volume-weighted mean prices by state, macro-region and country."""
    return star.roll_up_prices(
        read_input(spark, data_dir, "staged_facts"),
        *_read_dimensions(spark, data_dir),
        read_input(spark, data_dir, "state_codes"),
    )


def price_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with a positive price and a volume, joined to their product and region names."""
    points = summaries.price_vs_volume(
        positive(read_input(spark, data_dir, "staged_facts"))
    )
    enriched = star.join_dimensions(points, *_read_dimensions(spark, data_dir))
    return enriched.select("id", "product", "region_name", "state", "volume", "price")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes added, removed or changed between the last two snapshots."""
    return history.diff_snapshots(read_input(spark, data_dir, "snapshot_rows"))


def reconcile_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest snapshot with the history per product and month."""
    return history.reconcile(
        _read_latest_batch(spark, data_dir), read_input(spark, data_dir, "quotes")
    )


def trace_quotes_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each quote in the history to its raw source records, keeping unmatched quotes."""
    records = read_input(spark, data_dir, "raw_quotes")
    return history.trace_to_raw(read_input(spark, data_dir, "quotes"), records)


def publish_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots in order, querying the catalog tables from a separate session after each."""
    lake = _seed_lake(spark, data_dir, read_input(spark, data_dir, "snapshot_rows"))
    Warehouse(spark, lake.warehouse).publish(prefix="farm_")
    reader_session = spark.newSession()
    row_counts = {
        name: reader_session.table(f"farm_{name}").count() for name in TABLE_NAMES
    }
    log.info("catalog: before any load, the reader sees %s", row_counts)

    def query_overview(snapshot: str) -> DataFrame:
        return reader_session.sql(_PRODUCT_OVERVIEW, args={"snapshot": snapshot})

    reports = Table(
        spark, f"{lake.reports}/product_overview", query_overview("").schema.toDDL()
    )
    for name in load.pending_snapshots(spark, lake):
        load.run_load(spark, lake, name)
        reports.append(query_overview(name), name)
    return reports.read()
