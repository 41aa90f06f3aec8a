"""Data lake layer paths and source selection for reports."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farmgate import schemas
from farmgate.operators.cleaning import coerce_positive_prices
from farmgate.operators.filters import positive
from farmgate.scaling.scratch import new_scratch_path
from farmgate.sources.curated import open_curated
from farmgate.sources.raw import RawLayer
from farmgate.sources.snapshots import Snapshots
from farmgate.sources.tables import Source, empty_dataframe
from farmgate.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Lake:
    """Paths of the data lake layers shared by all jobs."""

    raw: str
    processed: str
    curated: str
    warehouse: str
    quarantine: str
    reports: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return a lake with one subfolder of ``root`` per layer, named after that layer."""
        return cls(*(f"{root}/{layer.name}" for layer in fields(cls)))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the shared checkpoint folder, kept until this process exits."""
        return cls.under(new_scratch_path(spark, "lake"))


class SelectedSource(NamedTuple):
    """The name and rows of the selected layer."""

    source: str
    rows: DataFrame


def select_exploration_source(
    spark: SparkSession, lake: Lake, history: Source | None = None
) -> SelectedSource:
    """Return the rows with positive prices from the first source that exists.

    Tries the history, the latest snapshot and the raw layer, in that order. An existing history
    takes precedence even if it is empty. ``history`` overrides the warehouse's history table.
    """
    candidates = (
        ("history", history or Warehouse(spark, lake.warehouse).quotes, positive),
        ("snapshot", Snapshots(spark, lake.processed), positive),
        (
            "raw",
            RawLayer(spark, lake.raw),
            lambda raw: coerce_positive_prices(raw.records),
        ),
    )
    for name, layer, filter_positive in candidates:
        if layer.exists():
            return SelectedSource(name, filter_positive(layer.read()))
    return _empty_source(spark)


def select_dashboard_source(
    spark: SparkSession, lake: Lake, history: Source | None = None
) -> SelectedSource:
    """Return the history if it has rows, otherwise fall back to the curated summary."""
    history = history or Warehouse(spark, lake.warehouse).quotes
    if history.exists() and not (quotes := history.read()).isEmpty():
        return SelectedSource("history", quotes)
    curated = open_curated(spark, lake.curated)
    return (
        SelectedSource("curated", curated.read())
        if curated.exists()
        else _empty_source(spark)
    )


def source_report(
    spark: SparkSession, lake: Lake, history: Source | None = None
) -> DataFrame:
    """Return the currently selected source layer and its row count for each consumer."""

    def summarize_source(consumer: str, selected: SelectedSource) -> DataFrame:
        summary = selected.rows.agg(lit(consumer), lit(selected.source), count("*"))
        return summary.toDF("consumer", "source", "n_rows")

    return summarize_source(
        "exploration", select_exploration_source(spark, lake, history)
    ).unionByName(
        summarize_source("dashboard", select_dashboard_source(spark, lake, history))
    )


def _empty_source(spark: SparkSession) -> SelectedSource:
    return SelectedSource("none", empty_dataframe(spark, schemas.HISTORY))
