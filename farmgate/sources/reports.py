"""Report datasets for charts and dashboard tabs, stored as Parquet tables for a front end."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farmgate.scaling.concurrency import run_concurrently
from farmgate.sources.tables import Table

Builders = Mapping[str, Callable[[], DataFrame]]


def write_reports(
    spark: SparkSession, builders: Builders, folder: str
) -> dict[str, DataFrame]:
    """Build reports concurrently, overwrite their tables, and return the written data by name."""

    def write_report(name: str) -> DataFrame:
        report_df = builders[name]()
        table = Table(spark, f"{folder}/{name}", report_df.schema.toDDL())
        table.replace(report_df)
        return table.read()

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in builders}
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a report, inferring the schema from its Parquet files."""
    return spark.read.parquet(*Table(spark, path, schema="").current_folders())
