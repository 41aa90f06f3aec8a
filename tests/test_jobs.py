"""Tests for the data lake batch jobs: outputs, reports and recovery from interrupted runs."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from farmgate import schemas
from farmgate.operators.filters import QuoteFilter
from farmgate.operators.summaries import price_summary
from farmgate.plans import load, maintenance
from farmgate.plans.dashboard import key_figures, run_dashboard
from farmgate.plans.explore import run_exploration
from farmgate.plans.running_summary import IncrementalSummary
from farmgate.sources.tables import Table
from farmgate.sources.warehouse import Warehouse
from tests.build import frame, html_table, make_price_history, raw_json, write_files
from tests.compare import assert_rows, texts

RUN_TIME = datetime(2024, 6, 1, 3, 0, 9)
HOST = "https://precos.example"


def make_crawl_pages(spark, *run_ids):
    """Build the crawled pages for each run.

    The index has two links to the same wheat page, one to a page without prices and a broken link.
    """
    index_html = (
        "<a href=/t/>Trigo</a>" * 2 + "<a href=/a/>Aveia</a><a href=/x/>Aveia</a>"
    )
    wheat_html = html_table(
        ("Vila - RS", "10/01/2024", "80,00"), ("Vila - RS", "10/04/2024", "88,00")
    )
    pages = [
        ("index", "/", index_html),
        ("bulletin", "/t/", wheat_html),
        ("bulletin", "/a/", "<p>Em breve"),
    ]
    rows = [
        (
            run_id * 10 + n,
            run_id,
            kind,
            HOST + path,
            200,
            None,
            html.encode(),
            "2024-05-01",
        )
        for run_id in run_ids
        for n, (kind, path, html) in enumerate(pages)
    ]
    return frame(spark, schemas.STORED_PAGE, rows)


def test_late_arriving_snapshot_marks_newer_snapshots_pending(spark, lake):
    warehouse = Warehouse(spark, lake.warehouse)
    write_files(lake.processed, {f"2024010{day}_000000.csv": "" for day in "123"})
    for snapshot_name in ("20240101_000000", "20240103_000000"):
        for table in (warehouse.fact_price, warehouse.summary):
            table.replace(table.read(), snapshot_name)
    assert load.pending_snapshots(spark, lake) == ["20240102_000000", "20240103_000000"]


def test_region_deduplication_remaps_facts_and_preserves_unmatched_keys(spark, lake):
    regions_df = frame(spark, schemas.DIM_REGION, [(5, "A"), (2, "A"), (3, "A", "MT")])
    facts_df = frame(
        spark, schemas.FACT, [(1, 1, 5), (1, 1, 5), (2, 1, 3), (3, 1, None), (4, 1, 99)]
    )
    warehouse = Warehouse(spark, lake.warehouse)
    assert_rows(
        maintenance.merge_duplicate_regions(regions_df, facts_df, warehouse),
        [(5, 2, "A", None, 2)],
    )
    assert_rows(warehouse.dim_region.read().select("id"), [(2,), (3,)])
    remapped_df = warehouse.fact_price.read().select("id", "region_id")
    assert_rows(remapped_df, [(1, 2), (1, 2), (2, 3), (3, None), (4, 99)])


def test_incremental_summary_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    old_df = make_price_history(spark, a=["0.01", "0.02"], b=[1])
    new_df = make_price_history(spark, a=["0.01"], c=[2])
    summary = IncrementalSummary(spark, str(tmp_path))
    changed_counts = [
        summary.add(old_df, "old"),
        summary.add(new_df, "new"),
        summary.add(new_df, "new"),
    ]
    assert changed_counts == [2, 2, 0]
    assert texts(summary.read()) == texts(price_summary(old_df.union(new_df)))


def test_exploration_of_raw_files_omits_empty_histogram(spark, lake):
    write_files(
        lake.raw,
        {"a.json": raw_json(*(("milho", "A", "", p) for p in (1, 2, "3", 10)))},
    )
    source, stats_df, charts = run_exploration(spark, lake)
    assert source == "raw" and sorted(charts) == sorted(
        os.listdir(f"{lake.reports}/exploration")
    )
    assert texts(stats_df, "median_price", "upper_fence", "n_outliers") == [
        ("2.5", "9.25", "1")
    ]
    assert {name: texts(chart_df) for name, chart_df in charts.items()} == {
        "boxes": [("milho", "4", "1.75", "2.5", "4.75", "1.0", "3.0", "1")],
        "price_vs_volume": [("milho", "A", "4", "4.0")],
    }


def test_dashboard_shows_only_headline_metrics_when_filter_matches_no_rows(spark, lake):
    Warehouse(spark, lake.warehouse).quotes.replace(
        make_price_history(spark, soja=[1, 2])
    )
    datasets = run_dashboard(spark, lake, QuoteFilter(products=["trigo"])).datasets
    assert texts(key_figures(datasets), "panel", "label", "amount") == [
        ("headline", "avg_price", "1.5"),
        ("headline", "n_filtered", "0.0"),
        ("headline", "n_products", "1.0"),
        ("headline", "n_quotes", "2.0"),
        ("headline", "n_regions", "1.0"),
    ]
