"""Registry of streaming jobs by name, each configured with its default sink in the lake."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from farmgate.plans.lake import Lake
from farmgate.plans.running_summary import IncrementalSummary
from farmgate.sources.quarantine import Quarantine
from farmgate.sources.raw import RawLayer
from farmgate.sources.warehouse import Warehouse
from farmgate.streaming import alerts, boards, ingest
from farmgate.streaming.feed import Feed


def _start_history_stream(feed: Feed, lake: Lake) -> StreamingQuery:
    history = Warehouse(feed.spark, lake.warehouse).quotes
    return ingest.start_history_feed(
        feed, history, Quarantine(feed.spark, lake.quarantine)
    )


def _start_extraction_stream(feed: Feed, lake: Lake) -> StreamingQuery:
    return ingest.start_extraction_feed(feed, RawLayer(feed.spark, lake.raw))


def _start_monthly_change_stream(feed: Feed, lake: Lake) -> StreamingQuery:
    table = boards.monthly_change_table(
        feed.spark, f"{lake.reports}/live/monthly_change"
    )
    return boards.start_monthly_change(feed, table)


def _start_summary_stream(feed: Feed, lake: Lake) -> StreamingQuery:
    return boards.start_summary(
        feed, IncrementalSummary(feed.spark, f"{lake.reports}/live/summary")
    )


def _start_latest_prices_stream(feed: Feed, lake: Lake) -> StreamingQuery:
    table = boards.latest_price_table(feed.spark, f"{lake.reports}/live/latest_prices")
    return boards.start_latest_prices(feed, table)


def _start_alerts_stream(feed: Feed, lake: Lake) -> StreamingQuery:
    history_df = Warehouse(feed.spark, lake.warehouse).quotes.read()
    table = alerts.alert_table(feed.spark, f"{lake.reports}/live/alerts")
    return alerts.start_sigma_alerts(feed, history_df, table)


STREAMS = {
    "history": _start_history_stream,
    "extraction": _start_extraction_stream,
    "monthly_change": _start_monthly_change_stream,
    "summary": _start_summary_stream,
    "latest_prices": _start_latest_prices_stream,
    "alerts": _start_alerts_stream,
}
