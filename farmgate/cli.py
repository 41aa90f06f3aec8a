"""Run farmgate's jobs, streams and queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farmgate import schemas
from farmgate.operators.bulletins import extract_quotes
from farmgate.operators.column_roles import MODEL_SCHEMA, extract_quotes_by_role
from farmgate.operators.extra_fields import profile_extra_fields
from farmgate.operators.filters import QuoteFilter
from farmgate.operators.pages import DEFAULT_HOST, PRODUCT_KEYS
from farmgate.plans.chain import run_chain
from farmgate.plans.collect import run_collect
from farmgate.plans.dashboard import run_dashboard
from farmgate.plans.explore import run_exploration
from farmgate.plans.import_csv import run_import
from farmgate.plans.lake import Lake, source_report
from farmgate.plans.load import run_backlog, run_load
from farmgate.plans.partners import MIN_CONFIDENCE, run_partners
from farmgate.plans.standing_reports import run_standing_reports
from farmgate.plans.transform import run_transform
from farmgate.plans.upkeep import COMPACTION_THRESHOLD, run_upkeep
from farmgate.queries import (
    analysis,
    cleaning,
    dashboard,
    extraction,
    markets,
    models,
    storage,
    streams,
    warehouse,
)
from farmgate.session import batched_listing, build_session
from farmgate.sources.delivered_csv import DeliveryRefused
from farmgate.sources.history import Lookup
from farmgate.sources.jdbc import JdbcHistory
from farmgate.sources.snapshots import SnapshotConflict, SnapshotNotFound, Snapshots
from farmgate.sources.tables import PlainFiles, Table
from farmgate.sources.warehouse import TABLE_NAMES, Warehouse
from farmgate.streaming.catalog import STREAMS
from farmgate.streaming.feed import Feed

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_QUERY_MODULES = (
    extraction,
    cleaning,
    storage,
    warehouse,
    analysis,
    dashboard,
    markets,
    models,
    streams,
)
QUERIES = {
    name: function
    for area in _QUERY_MODULES
    for name, function in inspect.getmembers(area, inspect.isfunction)
    if function.__module__ == area.__name__ and not name.startswith("_")
}


def _build_lake(options: Namespace) -> Lake:
    moved = {layer.name: getattr(options, layer.name) for layer in fields(Lake)}
    return replace(
        Lake.under(options.lake), **{name: path for name, path in moved.items() if path}
    )


def _get_jdbc_history(spark: SparkSession, options: Namespace) -> JdbcHistory | None:
    return JdbcHistory.from_file(spark, options.database) if options.database else None


def _read_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    return PlainFiles(spark, options.pages, schemas.STORED_PAGE).read()


def _collect(spark: SparkSession, options: Namespace) -> None:
    """Append the quotes of stored crawl responses to the raw layer."""
    responses = _read_responses(spark, options)
    raw_dir = _build_lake(options).raw
    model = Table(spark, f"{raw_dir}/_column_model", MODEL_SCHEMA)
    extract = (
        partial(extract_quotes_by_role, model=model)
        if options.by_role
        else extract_quotes
    )
    run_collect(responses, raw_dir, options.host, options.products, extract)


def _partners(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append the quotes of other publishers' pages to the raw layer; show the tables held back."""
    pages = PlainFiles(spark, options.pages, schemas.BULLETIN)
    history = _get_jdbc_history(spark, options)
    return run_partners(
        pages.read(),
        _build_lake(options),
        history,
        options.products,
        options.min_confidence,
    )


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Clean the raw layer into a new snapshot and the curated summary."""
    run_transform(spark, _build_lake(options), options.run_time)


def _fields(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show which unknown raw fields the latest snapshot carries, and since when."""
    return profile_extra_fields(
        Snapshots(spark, _build_lake(options).processed).read(extra=True)
    )


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish CSV files written elsewhere as snapshots, and count what became of their lines."""
    outcomes = run_import(spark, options.deliveries, _build_lake(options))
    return outcomes.groupBy("delivery", "status").count()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the latest snapshot, a named one, or all pending ones into the warehouse."""
    if options.backlog:
        run_backlog(spark, _build_lake(options), _get_jdbc_history(spark, options))
    else:
        run_load(
            spark,
            _build_lake(options),
            options.snapshot,
            _get_jdbc_history(spark, options),
        )


def _chain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Collect, transform and load, then show the monthly price changes."""
    responses = _read_responses(spark, options)
    lake = _build_lake(options)
    return run_chain(responses, lake, options.run_time, options.host, options.products)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the monthly changes, top products and anomalies, and show the top products."""
    history = _get_jdbc_history(spark, options)
    return run_standing_reports(spark, _build_lake(options), options.as_of, history)[
        "top_products"
    ]


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the exploratory chart datasets and show the statistics per product."""
    history = _get_jdbc_history(spark, options)
    return run_exploration(
        spark, _build_lake(options), history, options.product
    ).statistics


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the dashboard's datasets and show its headline."""
    view = QuoteFilter(
        options.search, options.products, options.regions, options.start, options.end
    )
    history = _get_jdbc_history(spark, options)
    return run_dashboard(spark, _build_lake(options), view, history).datasets[
        "headline"
    ]


def _lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find quotes of the history by any of product, region, period and price range."""
    history = (
        _get_jdbc_history(spark, options)
        or Warehouse(spark, _build_lake(options).warehouse).quotes
    )
    return history.lookup(
        Lookup(*(getattr(options, test.name) for test in fields(Lookup)))
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a warehouse table that has grown by many small appends."""
    Warehouse(spark, _build_lake(options).warehouse).table(options.table).compact()


def _upkeep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the tables that need it, and list the folders whose data files may be removed."""
    return run_upkeep(spark, _build_lake(options), options.most_writes)


def _status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show which layer each report would be served from."""
    return source_report(spark, _build_lake(options), _get_jdbc_history(spark, options))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Give the warehouse's tables names in the catalog, which every load then keeps current."""
    Warehouse(spark, _build_lake(options).warehouse).publish(prefix=options.prefix)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse's tables."""
    Warehouse(spark, _build_lake(options).warehouse).register_views()
    return spark.sql(options.statement)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table of the lake current from a landing folder."""
    feed = Feed(spark, options.landing, options.checkpoint, every=options.every)
    with batched_listing(spark):
        STREAMS[options.name](feed, _build_lake(options)).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return QUERIES[options.name](spark, options.data)


def _format_query_list() -> str:
    lines = (
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    return "\n".join(["queries:", *lines])


def build_parser() -> ArgumentParser:
    """The command line."""
    parser = ArgumentParser(prog="farmgate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, uses_lake: bool = True, has_result: bool = True
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if uses_lake:
            sub.add_argument(
                "--lake", required=True, help="the folder that holds all layers"
            )
            for layer in fields(Lake):
                sub.add_argument(
                    f"--{layer.name}", help=f"instead of LAKE/{layer.name}"
                )
        if run in (_partners, _load, _report, _explore, _dashboard, _lookup, _status):
            sub.add_argument(
                "--database", help="TOML file of a table to use as the price history"
            )
        if has_result:
            sub.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
        return sub

    collect = command(_collect, has_result=False)
    chain = command(_chain)
    for sub in (collect, chain):
        sub.add_argument(
            "--pages", required=True, help="Parquet table of stored responses"
        )
        sub.add_argument(
            "--host", default=DEFAULT_HOST, help="put before relative links"
        )
        sub.add_argument("--products", nargs="+", default=PRODUCT_KEYS)
    collect.add_argument(
        "--by-role", action="store_true", help="infer columns, not by position"
    )
    for sub in (command(_transform, has_result=False), chain):
        sub.add_argument(
            "--run-time", type=datetime.fromisoformat, default=datetime.now()
        )

    sub = command(_partners)
    sub.add_argument("--pages", required=True, help="Parquet table of decoded pages")
    sub.add_argument("--products", nargs="+", default=PRODUCT_KEYS)
    sub.add_argument("--min-confidence", type=float, default=MIN_CONFIDENCE)

    command(_fields)
    command(_import).add_argument(
        "--deliveries", required=True, help="the folder of CSV files"
    )

    which = command(_load, has_result=False).add_mutually_exclusive_group()
    which.add_argument("--snapshot", help="its name, such as 20250701_030509")
    which.add_argument(
        "--backlog", action="store_true", help="all snapshots not yet loaded"
    )

    command(_report).add_argument(
        "--as-of", type=date.fromisoformat, help="default: today"
    )
    command(_explore).add_argument(
        "--product", default="soja", help="whose histogram to write"
    )

    sub = command(_dashboard)
    sub.add_argument(
        "--search", default="", help="regular expression on product or region"
    )
    sub.add_argument("--products", nargs="+", default=())
    sub.add_argument("--regions", nargs="+", default=())
    sub.add_argument("--start", type=date.fromisoformat)
    sub.add_argument("--end", type=date.fromisoformat)

    sub = command(_lookup)
    sub.add_argument("--product")
    sub.add_argument("--region")
    sub.add_argument("--start", type=date.fromisoformat)
    sub.add_argument("--end", type=date.fromisoformat)
    sub.add_argument("--min-price", type=Decimal)
    sub.add_argument("--max-price", type=Decimal)

    command(_compact, has_result=False).add_argument("table", choices=TABLE_NAMES)
    command(_publish, has_result=False).add_argument(
        "--prefix", default="", help="such as farm."
    )
    command(_upkeep).add_argument(
        "--most-writes", type=int, default=COMPACTION_THRESHOLD
    )
    command(_status)
    command(_sql).add_argument("statement")

    sub = command(_stream, has_result=False)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    sub.add_argument(
        "--checkpoint", required=True, help="where this stream keeps its progress"
    )
    sub.add_argument(
        "--every", help="keep running, with a batch each interval such as '1 minute'"
    )

    sub = command(_query, uses_lake=False)
    sub.formatter_class, sub.epilog = RawDescriptionHelpFormatter, _format_query_list()
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    sub.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A result is written to ``--output``, or else its first rows are shown."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s  %(message)s")
    logging.getLogger("farmgate").setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
    except (SnapshotNotFound, SnapshotConflict, DeliveryRefused) as error:
        raise SystemExit(f"farmgate: {error}") from None
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
