"""Exploratory analysis job: compute per-product statistics and the datasets for three charts."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from farmgate.operators.distributions import (
    BOX_COLUMNS,
    SUMMARY_STAT_COLUMNS,
    MARKER_COLUMNS,
    histogram_with_markers,
    price_profile,
    product_price_counts,
)
from farmgate.operators.summaries import price_vs_volume
from farmgate.plans.lake import Lake, select_exploration_source
from farmgate.scaling.concurrency import run_concurrently
from farmgate.scaling.scratch import scratch_scope, store
from farmgate.sources.reports import write_reports
from farmgate.sources.tables import Source, Table, empty_dataframe

log = logging.getLogger(__name__)


class ExplorationResult(NamedTuple):
    """The source layer, the per-product statistics and the written chart datasets."""

    source: str
    statistics: DataFrame
    charts: dict[str, DataFrame]


def run_exploration(
    spark: SparkSession,
    lake: Lake,
    history: Source | None = None,
    product: str = "soja",
) -> ExplorationResult:
    """Describe the best available layer and write its charts under ``reports/exploration``.

    The histogram is of ``product`` and is left out if that has no prices. Without any prices
    nothing is written. Prices taken straight from the raw layer stay unrounded doubles.
    """
    source, quotes = select_exploration_source(spark, lake, history)
    stat_columns = (
        "product",
        *SUMMARY_STAT_COLUMNS,
        "lower_fence",
        "upper_fence",
        "n_outliers",
    )
    is_selected = col("product") == product
    with scratch_scope(spark):
        counts = product_price_counts(quotes)
        marker_exprs = {
            name: F.max(when(is_selected, col(name))) for name in MARKER_COLUMNS
        }
        profile = store(price_profile(counts), **marker_exprs)
        product_stats = profile.frame.select(*stat_columns)
        if not profile.n_rows:
            return ExplorationResult(
                source, empty_dataframe(spark, product_stats.schema), {}
            )
        charts = {
            "boxes": lambda: profile.frame.select("product", *BOX_COLUMNS),
            "price_vs_volume": lambda: price_vs_volume(quotes),
        }
        if None not in (markers := [profile.metrics[name] for name in MARKER_COLUMNS]):
            charts["histogram"] = lambda: histogram_with_markers(
                counts.where(is_selected), markers
            )
        stats_table = Table(
            spark, f"{lake.reports}/statistics", product_stats.schema.toDDL()
        )
        writes = {
            "charts": partial(
                write_reports, spark, charts, f"{lake.reports}/exploration"
            ),
            "statistics": partial(stats_table.replace, product_stats),
        }
        datasets = run_concurrently(spark, writes)["charts"]
    log.info(
        "explore: %d products from %s, charts %s",
        profile.n_rows,
        source,
        list(datasets),
    )
    return ExplorationResult(source, stats_table.read(), datasets)
