"""Extract each crawl run's bulletin pages from the stored HTTP responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    decode,
    explode,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    lower,
    posexplode,
    when,
)

from farmgate.functions.markup import links_in
from farmgate.functions.text import any_of
from farmgate.operators.bulletins import extract_quotes
from farmgate.scaling.graph import traverse_chains
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import materialize

DEFAULT_HOST = "https://boletins.example"

# Product keys to match in anchor text, and the URL suffixes of bulletin pages.
PRODUCT_KEYS = ("soja", "milho", "cafe")
PAGE_SUFFIXES = (".html", ".php", "/")

_LATIN_1, _UTF_8 = "iso-8859-1", "utf-8"


def filter_successful(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses with a non-null body."""
    return responses.where((col("http_status") == 200) & col("content").isNotNull())


def decode_pages(responses: DataFrame) -> DataFrame:
    """Decode successful responses, replacing ``content`` with ``encoding`` and ``html``.

    Uses Latin-1 if the Content-Type header declares it. Otherwise uses UTF-8 if the bytes are
    valid, and falls back to Latin-1, which can decode any byte sequence.
    """
    as_utf_8 = col("content").cast("string")
    is_latin_1 = col("content_type").rlike(f"(?i){_LATIN_1}") | ~is_valid_utf8(as_utf_8)
    decoded = {
        "encoding": when(is_latin_1, _LATIN_1).otherwise(_UTF_8),
        "html": when(is_latin_1, decode("content", _LATIN_1)).otherwise(as_utf_8),
    }
    return filter_successful(responses).withColumns(decoded).drop("content")


def absolute_url(href: Column, host: str) -> Column:
    """Prepend ``host`` to a relative href, matching how the crawler builds request URLs."""
    return when(href.startswith("http"), href).otherwise(concat(lit(host), href))


def discover_links(
    responses: DataFrame,
    host: str = DEFAULT_HOST,
    products: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Extract bulletin links that mention a product from index pages, keeping duplicates."""
    index_pages = decode_pages(responses.where(col("page_kind") == "index"))
    links = index_pages.select(
        "run_id", "page_id", posexplode(links_in(col("html"))).alias("link_pos", "link")
    )
    text = lower("link.text")
    href = col("link.href")
    is_bulletin = any_of(map(text.contains, products)) & any_of(
        map(href.endswith, PAGE_SUFFIXES)
    )
    return links.where(is_bulletin).select(
        "run_id",
        "page_id",
        "link_pos",
        text.alias("anchor_text"),
        absolute_url(href, host).alias("url"),
    )


def first_fetches(responses: DataFrame) -> DataFrame:
    """Return the lowest successful ``page_id`` per ``run_id`` and ``url``, broadcast if small."""
    requests = filter_successful(responses).groupBy("run_id", "url")
    return broadcast_if_small(requests.agg(F.min("page_id").alias("page_id")))


def route_links(
    responses: DataFrame,
    host: str = DEFAULT_HOST,
    products: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Return one row per discovered link and matching product, with the page fetched in that run.

    ``page_id`` is null where the run has no successful response for the link.
    """
    product_keys = lit(list(dict.fromkeys(products))).cast("array<string>")
    matched_products = F.filter(
        product_keys, lambda key: col("anchor_text").contains(key)
    )
    return (
        discover_links(responses, host, products)
        .withColumnRenamed("page_id", "index_page_id")
        .withColumn("product", explode(matched_products))
        .join(first_fetches(responses), ["run_id", "url"], "left")
        .select("run_id", "index_page_id", "link_pos", "product", "url", "page_id")
    )


def routed_pages(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Decode the pages referenced by ``routes``, deduplicated by page and product."""
    page_products = broadcast_if_small(routes.select("page_id", "product").distinct())
    pages = decode_pages(responses.join(page_products, "page_id"))
    return pages.select("run_id", "page_id", "fetched_at", "product", "html")


def audit_crawl_runs(
    responses: DataFrame,
    host: str = DEFAULT_HOST,
    products: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Count each run's requests, failures, quotes and routes (total, unfetched and empty)."""
    target_key = ["run_id", "page_id", "product"]
    n_links = col("n_links")
    routes = route_links(responses, host, products)
    targets = materialize(routes.groupBy(target_key).agg(count("*").alias("n_links")))
    quote_counts = (
        extract_quotes(routed_pages(responses, targets)).groupBy(target_key).count()
    )
    is_fetched = col("page_id").isNotNull()
    route_stats = (
        targets.join(quote_counts, target_key, "left")
        .groupBy("run_id")
        .agg(
            F.sum(n_links).alias("n_routes"),
            F.sum(when(~is_fetched, n_links)).alias("n_unfetched"),
            F.sum(when(is_fetched & isnull("count"), n_links)).alias("n_empty"),
            F.sum(n_links * col("count")).alias("n_quotes"),
        )
    )
    request_stats = responses.groupBy("run_id").agg(
        F.min("fetched_at").alias("started_at"),
        count("*").alias("n_requests"),
        count_if(~col("http_status").eqNullSafe(200)).alias("n_failed"),
    )
    return request_stats.join(route_stats, "run_id", "left").fillna(0)


def follow_pagination(
    responses: DataFrame,
    host: str = DEFAULT_HOST,
    products: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Follow each routed bulletin's ``rel="next"`` links and return its pages with a hop number.

    Traversal stays within one run and stops at a missing link, a missing page or a cycle.
    """
    join_key = ["run_id", "url"]
    targets = first_fetches(responses).withColumnRenamed("page_id", "target")
    fetched_links = discover_links(responses, host, products).join(targets, join_key)
    start_nodes = fetched_links.select(col("target").alias("start")).distinct()

    next_links = F.filter(links_in(col("html")), lambda link: link["rel"] == "next")
    # Most pages contain neither "next" nor HTML entities that could encode it, so skip parsing them.
    may_have_next = any_of(map(col("html").contains, ("next", "&#")))
    edges = (
        decode_pages(responses)
        .where(may_have_next)
        .select("run_id", "page_id", inline(F.slice(next_links, 1, 1)))
        .withColumn("url", absolute_url(col("href"), host))
        .join(targets, join_key)
        .select(col("page_id").alias("node"), "target")
    )
    return (
        traverse_chains(materialize(start_nodes), edges)
        .join(responses, col("node") == col("page_id"))
        .select(col("start").alias("start_page_id"), "hop", "page_id", "url")
    )
