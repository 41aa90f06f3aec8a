"""The three recurring reports that analysts use after every load."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farmgate.operators.outliers import sigma_anomalies
from farmgate.operators.rankings import top_products
from farmgate.operators.timeseries import monthly_change
from farmgate.plans.lake import Lake
from farmgate.scaling.scratch import scratch_scope
from farmgate.sources.reports import write_reports
from farmgate.sources.tables import Source
from farmgate.sources.warehouse import Warehouse


def run_standing_reports(
    spark: SparkSession,
    lake: Lake,
    as_of: date | None = None,
    history: Source | None = None,
) -> dict[str, DataFrame]:
    """Write the history's monthly changes, top products and anomalies to ``reports/standing``."""
    quotes = (history or Warehouse(spark, lake.warehouse).quotes).read()
    builders = {
        "monthly_change": partial(monthly_change, quotes),
        "top_products": partial(top_products, quotes, as_of),
        "anomalies": partial(sigma_anomalies, quotes),
    }
    with scratch_scope(spark):
        return write_reports(spark, builders, f"{lake.reports}/standing")
