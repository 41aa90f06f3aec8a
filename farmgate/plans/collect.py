"""Collection job: ingest quotes from stored crawl responses into the raw layer."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, isnull, lit

from farmgate.operators.bulletins import to_raw_records, extract_quotes
from farmgate.operators.pages import (
    DEFAULT_HOST,
    PRODUCT_KEYS,
    route_links,
    routed_pages,
)
from farmgate.scaling.concurrency import run_concurrently
from farmgate.scaling.joins import with_broadcast_hint
from farmgate.scaling.scratch import materialize, scratch_scope, store
from farmgate.sources.raw import RawLayer

log = logging.getLogger(__name__)

_BATCH_KEY = ["product", "run_id"]
_MAX_PUSHDOWN_RUNS = 1000


class CollectReport(NamedTuple):
    """Per-call counts of links followed (once per product), unfetched links and quotes appended."""

    n_routes: int
    n_unfetched: int
    n_quotes: int


def run_collect(
    responses: DataFrame,
    raw_dir: str,
    host: str = DEFAULT_HOST,
    products: Sequence[str] = PRODUCT_KEYS,
    extract: Callable[[DataFrame], DataFrame] = extract_quotes,
) -> CollectReport:
    """Append quotes from finished crawl runs to the raw layer, one batch per product and run.

    Runs whose batches are all complete are skipped before any page is read, so the job can be
    rerun after a failure or when the archive grows. A batch is complete once its quotes are
    stored, or if it has no quotes and no missing pages. Duplicate links produce duplicate quotes.
    ``extract`` parses pages into quotes; the default reads each table by position.
    """
    spark = responses.sparkSession
    label = uuid.uuid4().hex
    raw = RawLayer(spark, raw_dir)
    product_keys = lit(list(products)).cast("array<string>")
    for unrecorded_label in raw.crawled.labels() - raw.collected.labels():
        stored_quotes = raw.crawled.read_labelled(unrecorded_label)
        raw.collected.append(
            stored_quotes.select(_BATCH_KEY).distinct(), unrecorded_label
        )
    with scratch_scope(spark):
        batches = (
            responses.select("run_id")
            .distinct()
            .withColumn("product", explode(product_keys))
        )
        pending = batches.join(raw.collected.read(), _BATCH_KEY, "left_anti")
        if raw.collected.exists():
            responses = _filter_by_runs(responses, pending)
        routes = store(
            route_links(responses, host, products).join(
                raw.collected.read(), _BATCH_KEY, "left_anti"
            ),
            n_unfetched=count_if(isnull("page_id")),
        )
        links = routes.frame.select("page_id", "product")
        extracted = store(extract(routed_pages(responses, links)))
        quotes_per_link = links.join(extracted.frame, ["page_id", "product"])
        unfetched = routes.frame.where(isnull("page_id"))
        completed = pending.join(unfetched, _BATCH_KEY, "left_anti").select(_BATCH_KEY)
        completed = completed.union(extracted.frame.select(_BATCH_KEY)).distinct()
        steps = {"settled": lambda: materialize(completed)}
        if extracted.n_rows:
            steps["quotes"] = lambda: raw.crawled.append(
                to_raw_records(quotes_per_link), label
            )
        results = run_concurrently(spark, steps)
        raw.collected.append(results["settled"], label)
    report = CollectReport(
        routes.n_rows, routes.metrics["n_unfetched"], results.get("quotes", 0)
    )
    log.info("collect: %d links, %d without a page, %d quotes appended", *report)
    return report


def _filter_by_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter responses to the given runs, using predicate pushdown when there are few runs."""
    run_ids = store(runs.select("run_id").distinct())
    if run_ids.n_rows > _MAX_PUSHDOWN_RUNS:
        return responses.join(with_broadcast_hint(run_ids), "run_id", "left_semi")
    return responses.where(
        col("run_id").isin([run_id for (run_id,) in run_ids.frame.collect()])
    )
