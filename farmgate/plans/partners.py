"""Partner job: extract quotes from other publishers' pages into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from farmgate.operators.bulletins import to_raw_records
from farmgate.operators.pages import PRODUCT_KEYS
from farmgate.operators.partner_tables import (
    TABLE_KEY,
    infer_column_mappings,
    collect_year_months,
    read_partner_quotes,
    parse_table_rows,
)
from farmgate.plans.lake import Lake
from farmgate.scaling.scratch import materialize, store
from farmgate.sources.history import QuoteStore
from farmgate.sources.raw import RawLayer
from farmgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MIN_CONFIDENCE = 0.95


def run_partners(
    pages: DataFrame,
    lake: Lake,
    history: QuoteStore | None = None,
    products: Sequence[str] = PRODUCT_KEYS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Append quotes from partner tables to the raw layer and return the deferred tables.

    A table is deferred if its column mapping confidence is below ``min_confidence``. A later run
    ingests it once the history confirms the mapping. No table is appended twice, so the job is
    safe to rerun after an interruption or when the archive grows. ``history`` defaults to the
    warehouse's history table, and only the months present in the pages are read from it.
    """
    spark = pages.sparkSession
    rows = parse_table_rows(pages, products)
    history = history or Warehouse(spark, lake.warehouse).quotes
    target = RawLayer(spark, lake.raw).partners
    mappings = infer_column_mappings(
        rows, history.read_months(collect_year_months(rows))
    )
    ingested_keys = (
        target.read().select("page_id", "table_no").distinct().toDF(*TABLE_KEY)
    )
    pending = materialize(mappings.join(ingested_keys, TABLE_KEY, "left_anti"))
    is_high_confidence = col("confidence") >= min_confidence
    quotes = store(read_partner_quotes(rows, pending.where(is_high_confidence)))
    if quotes.n_rows:
        records = to_raw_records(quotes.frame.withColumn("table_no", col("table_idx")))
        # Partners assign their own page ids, so add a prefix to avoid colliding with crawled pages.
        file_name = concat(lit("partner_"), "file_name")
        target.append(records.withColumn("file_name", file_name))
    log.info("partners: %d quotes appended", quotes.n_rows)
    return pending.where(~is_high_confidence)
