"""End-to-end pipeline: collect, transform, load and analyse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from farmgate.operators.pages import DEFAULT_HOST, PRODUCT_KEYS
from farmgate.operators.timeseries import monthly_change
from farmgate.plans.collect import run_collect
from farmgate.plans.lake import Lake
from farmgate.plans.load import run_load
from farmgate.plans.transform import run_transform
from farmgate.sources.warehouse import Warehouse


def run_chain(
    responses: DataFrame,
    lake: Lake,
    run_time: datetime,
    host: str = DEFAULT_HOST,
    products: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Run the full pipeline on stored crawl responses and return the monthly price changes.

    Stages are idempotent and share data only through the lake, so the pipeline can be rerun after
    a failure in any stage.
    """
    spark = responses.sparkSession
    run_collect(responses, lake.raw, host, products)
    run_transform(spark, lake, run_time)
    run_load(spark, lake)
    return monthly_change(Warehouse(spark, lake.warehouse).quotes.read())
