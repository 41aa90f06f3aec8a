"""Dashboard job: build the headline metrics, filter facets and datasets for the six tabs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit

from farmgate import schemas
from farmgate.operators.distributions import adaptive_histogram, box_by_region
from farmgate.operators.filters import QuoteFilter, facets_of
from farmgate.operators.rankings import top_regions
from farmgate.operators.summaries import (
    headline_metrics,
    headline_from_overview,
    report_table,
    series_overview,
)
from farmgate.operators.timeseries import moving_average, price_series
from farmgate.plans.lake import Lake, select_dashboard_source
from farmgate.scaling.concurrency import run_concurrently
from farmgate.scaling.scratch import materialize, scratch_scope, store
from farmgate.sources.reports import write_reports
from farmgate.sources.tables import Source, empty_dataframe

log = logging.getLogger(__name__)

# Time tabs require dated quotes; price tabs can also be built from summary rows.
TIME_TABS = {"series": price_series, "moving_average": moving_average}
PRICE_TABS = {
    "top_regions": top_regions,
    "region_boxes": box_by_region,
    "histogram": adaptive_histogram,
    "rows": report_table,
}


class DashboardResult(NamedTuple):
    """The source layer and the written ``headline``, ``facets`` and tab datasets."""

    source: str
    datasets: dict[str, DataFrame]


def run_dashboard(
    spark: SparkSession,
    lake: Lake,
    quote_filter: QuoteFilter | None = None,
    history: Source | None = None,
) -> DashboardResult:
    """Refresh ``reports/dashboard`` from the history, falling back to the curated summary.

    Headline metrics and facets cover all rows. The tabs use filtered rows, and the filter is
    applied once for all tabs. When the source is the summary, the two time tabs are empty.
    """
    source, df = select_dashboard_source(spark, lake, history)
    with scratch_scope(spark):
        scans = {
            "chosen": partial(store, (quote_filter or QuoteFilter()).apply(df)),
            "series": partial(materialize, series_overview(df)),
        }
        filtered, overview = run_concurrently(spark, scans).values()
        dated = (
            filtered.frame
            if "ref_date" in df.columns
            else empty_dataframe(spark, schemas.HISTORY)
        )
        metadata = {
            "n_filtered": lit(filtered.n_rows).cast("bigint"),
            "source": lit(source),
        }
        builders = {
            "headline": lambda: headline_from_overview(overview).withColumns(metadata),
            "facets": partial(facets_of, overview),
            **{
                name: partial(build_tab, dated) for name, build_tab in TIME_TABS.items()
            },
            **{
                name: partial(build_tab, filtered.frame)
                for name, build_tab in PRICE_TABS.items()
            },
        }
        datasets = write_reports(spark, builders, f"{lake.reports}/dashboard")
    log.info("dashboard: %d rows of %s pass the filter", filtered.n_rows, source)
    return DashboardResult(source, datasets)


def summary_datasets(summary: DataFrame) -> dict[str, DataFrame]:
    """Build the headline and price tab datasets from an unfiltered summary without writing them."""
    operators = {"headline": headline_metrics, **PRICE_TABS}
    builders = {
        name: partial(operator, summary) for name, operator in operators.items()
    }
    return run_concurrently(summary.sparkSession, builders)


def key_figures(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dashboard metrics into one long-format table: (panel, product, label, amount)."""

    def build_panel(
        name: str, df: DataFrame, label: Column | str, amount_col: str
    ) -> DataFrame:
        product = "product" if "product" in df.columns else lit(None).cast("string")
        metrics = df.select(lit(name), product, label, col(amount_col).cast("double"))
        return metrics.toDF("panel", "product", "label", "amount")

    headline = datasets["headline"].drop("source").unpivot([], None, "figure", "value")
    panels = [
        build_panel("headline", headline, "figure", "value"),
        build_panel("top_region", datasets["top_regions"], "region", "avg_price"),
        build_panel("region_median", datasets["region_boxes"], "region", "median"),
        build_panel(
            "histogram", datasets["histogram"], col("bin").cast("string"), "n_quotes"
        ),
    ]
    if "moving_average" in datasets:
        month = date_format("month", "yyyy-MM")
        panels.append(
            build_panel("moving_avg", datasets["moving_average"], month, "moving_avg")
        )
    return reduce(DataFrame.unionByName, panels)
