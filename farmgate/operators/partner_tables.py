"""Extract quotes from other publishers' price tables by inferring their column mappings.

The region, date and price columns can appear in any order, alongside similar-looking columns such
as minimum and previous prices, freight, buyers and due dates. Publishers reprint quotes that are
already in the price history, so matching against it identifies the right columns. Three kinds of
``evidence`` are tried in order:

- ``reprints``: one column mapping makes the table's rows match known quotes.
- ``layout``: tables with the same URL and headings are verified by reprints and share a mapping.
- ``model``: a model trained on the verified tables predicts columns from headings and cell kinds.

Each group holds at most one table's columns, and the history is prefiltered before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    mode,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    to_date,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from farmgate.functions.dates import parse_date, year_month
from farmgate.functions.markup import tables_in
from farmgate.functions.money import parse_money
from farmgate.functions.text import any_of, region_name, unaccented
from farmgate.operators.bulletins import (
    PRICE_WORDS,
    extract_quotes_by_index,
    extract_data_rows,
)
from farmgate.operators.pages import PRODUCT_KEYS
from farmgate.scaling.joins import broadcast_if_small, prefilter_by_keys
from farmgate.scaling.scratch import materialize, store
from farmgate.schemas import MONEY
from farmgate.session import overridden

TABLE_KEY = ["page_id", "table_idx"]

_QUOTE_JOIN_KEY = ["region", "ref_date", "price"]
# Allowed cell kinds for each target column.
_CELL_KINDS_BY_ROLE = {
    "region_col": ["place", "text"],
    "date_col": ["date"],
    "price_col": ["amount", "number"],
}
_NUMERIC_CELL_PATTERN = r"(?iU)\A(r\$\s*)?\d[\d.,]*(\s*/\s*\p{L}+)?\z"
_STATE_SUFFIX_PATTERN = r"\p{L} ?[-/] ?\p{Lu}{2}\z"

# In a high-volume market, almost any price and date can match by chance. A verified mapping must
# match multiple regions, at least twice as many as any other mapping, and a minimum share of rows.
_MIN_MATCHED_REGIONS = 2
_MIN_REPRINT_SHARE = 0.1
# Rows with more candidate mappings are excluded from matching. Their quotes are still extracted.
_MAX_CANDIDATE_MAPPINGS = 1000
_MAX_LOG_ODDS = 50.0


def parse_table_rows(
    pages: DataFrame, products: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Parse each page once and return table rows with at least three cells and a date or number.

    A table's ``product`` comes from its caption if exactly one matches, otherwise from its page.
    """
    caption = unaccented(col("table.caption"))
    first_row = col("table.first_row.text")
    headings = when(
        ~_has_values(_parse_cells(first_row)), transform(first_row, unaccented)
    )
    product_keys = lit(list(products)).cast("array<string>")
    matches = F.filter(
        product_keys, lambda product: caption.contains(unaccented(product))
    )
    title = concat_ws(" ", caption, "headings")
    title_keywords = (*PRICE_WORDS, unaccented(col("product")))
    # Explode the expression directly. With an intermediate column, Spark would infer a non-empty
    # filter and parse each page twice.
    exploded_tables = posexplode(tables_in(col("html"))).alias("table_idx", "table")
    tables = (
        pages.select("page_id", "url", "product", "fetched_at", exploded_tables)
        .withColumn("headings", headings)
        .withColumn(
            "product", when(size(matches) == 1, matches[0]).otherwise(col("product"))
        )
        .withColumn("is_titled", any_of(map(title.contains, title_keywords)))
        .select(
            *TABLE_KEY,
            "url",
            "product",
            "fetched_at",
            "headings",
            "is_titled",
            "table.rows",
        )
    )
    # Limit the Arrow batch size: a Python worker keeps a whole batch of pages and tables in memory.
    with overridden(
        pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "1m"
    ):
        rows = materialize(
            extract_data_rows(tables).withColumn("cells", _parse_cells(col("cells")))
        )
    return rows.where(_has_values(col("cells")))


def collect_year_months(rows: DataFrame) -> list[int]:
    """Collect the distinct ``year_month`` values of all dates in the ``parse_table_rows`` output.

    Only these months of the history can contain matching quotes.
    """
    dates = rows.select(explode("cells.day").alias("day")).dropna()
    return [
        month for (month,) in dates.select(year_month(col("day"))).distinct().collect()
    ]


def infer_column_mappings(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Infer region_col, date_col and price_col for each price table from ``parse_table_rows``.

    Also returns the url, product, ``n_rows``, ``n_reprints``, ``evidence`` and ``confidence``,
    which is 1 unless the model predicted the mapping. Reprints also determine the product. The
    model only scores tables whose caption or headings mention prices or the product, and breaks
    ties by the leftmost column. date_col is null for tables without a parseable date; tables
    without a region or price column are dropped.
    """
    tables = materialize(
        _profile_tables(rows).join(
            _match_columns_to_history(rows, history), TABLE_KEY, "left"
        )
    )
    is_verified = col("is_ahead") & (
        col("n_reprints") >= _MIN_REPRINT_SHARE * col("n_rows")
    )
    verified = tables.where(is_verified)
    predictions = _predict_columns(
        tables.where(col("is_titled") & ~is_verified.eqNullSafe(True)),
        _train_model(verified),
    )
    layouts = (
        verified.groupBy("layout")
        .agg(F.min("reading").alias("usual"), F.max("reading").alias("other"))
        .where("usual = other")
    )

    def build_result(evidence: str, mapping_col: str, confidence: Column) -> Column:
        columns = (col(mapping_col)[role].alias(role) for role in _CELL_KINDS_BY_ROLE)
        return struct(
            *columns, lit(evidence).alias("evidence"), confidence.alias("confidence")
        )

    selected_mapping = (
        when(is_verified, build_result("reprints", "reading", lit(1.0)))
        .when(
            _is_valid_mapping(col("usual")), build_result("layout", "usual", lit(1.0))
        )
        .otherwise(build_result("model", "guess", col("confidence")))
    )
    product = when(is_verified, col("reprinted")).otherwise(col("product"))
    n_reprints = when(is_verified, col("n_reprints")).otherwise(0)
    return (
        tables.join(broadcast_if_small(layouts), "layout", "left")
        .join(predictions, TABLE_KEY, "left")
        .withColumns(
            {"chosen": selected_mapping, "product": product, "n_reprints": n_reprints}
        )
        .select(*TABLE_KEY, "url", "product", "n_rows", "n_reprints", "chosen.*")
        .dropna(subset=["region_col", "price_col"])
    )


def read_partner_quotes(rows: DataFrame, column_mappings: DataFrame) -> DataFrame:
    """Extract raw quotes from the tables in ``column_mappings``, with evidence and confidence."""
    text_rows = rows.select(
        *TABLE_KEY, "row_idx", "fetched_at", col("cells.text").alias("cells")
    )
    mappings = column_mappings.select(
        *TABLE_KEY, "product", *_CELL_KINDS_BY_ROLE, "evidence", "confidence"
    )
    joined = text_rows.join(broadcast_if_small(mappings), TABLE_KEY)
    return extract_quotes_by_index(joined, *map(col, _CELL_KINDS_BY_ROLE)).drop(
        *_CELL_KINDS_BY_ROLE
    )


def _parse_cells(texts: Column) -> Column:
    """Parse cells into (col_idx, text, day, amount, kind). Blanks and percentages get a null kind."""

    def parse_cell(text: Column, col_idx: Column) -> Column:
        amount = when(text.rlike(_NUMERIC_CELL_PATTERN), parse_money(text))
        fields = {
            "col_idx": col_idx,
            "text": text,
            "day": parse_date(text),
            "amount": amount,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def with_kind(cell: Column) -> Column:
        numeric_kind = when(cell["text"].rlike(r"\D"), "amount").otherwise("number")
        return cell.withField(
            "kind",
            when(cell["day"].isNotNull(), "date")
            .when(cell["amount"].isNotNull(), numeric_kind)
            .when(cell["text"].rlike(_STATE_SUFFIX_PATTERN), "place")
            .when(cell["text"].rlike(r"\p{L}{3}"), "text"),
        )

    return transform(transform(texts, parse_cell), with_kind)


def _has_values(cells: Column) -> Column:
    return exists(
        cells, lambda cell: cell["day"].isNotNull() | cell["amount"].isNotNull()
    )


def _filter_by_kind(cells_col: str, kinds: Sequence[str]) -> Column:
    return F.filter(cells_col, lambda cell: cell["kind"].isin(kinds))


def _match_columns_to_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return each table's column mapping (``reading``) and product that match the most regions.

    Tables with no match in the history are omitted.
    """
    cells_by_role = {
        role: _filter_by_kind("cells", kinds)
        for role, kinds in _CELL_KINDS_BY_ROLE.items()
    }
    n_regions, n_dates, n_prices = (size(role).cast("double") for role in cells_by_role)
    candidate_rows = rows.withColumns(cells_by_role).where(
        n_regions * n_dates * n_prices <= _MAX_CANDIDATE_MAPPINGS
    )
    for role in cells_by_role:
        candidate_rows = candidate_rows.withColumn(role, explode(role))
    candidates = store(
        candidate_rows.select(
            *TABLE_KEY,
            struct(*(col(role)["col_idx"].alias(role) for role in cells_by_role)).alias(
                "reading"
            ),
            region_name(col("region_col.text")).alias("region"),
            col("date_col.day").alias("ref_date"),
            col("price_col.amount").alias("price"),
        )
    )
    history_keys = history.select(
        "product", "region", "ref_date", col("price").cast(MONEY)
    )
    known_quotes = prefilter_by_keys(
        history_keys, candidates, _QUOTE_JOIN_KEY
    ).distinct()
    scored_mapping = struct(
        "n_places", "n_reprints", "reading", col("product").alias("reprinted")
    )
    best = get("votes", 0)
    runner_up = get("votes", 1)
    is_unambiguous = best["n_places"] >= greatest(
        lit(_MIN_MATCHED_REGIONS), 2 * runner_up["n_places"]
    )
    return (
        candidates.frame.join(known_quotes, _QUOTE_JOIN_KEY)
        .groupBy(*TABLE_KEY, "reading", "product")
        .agg(count_distinct("region").alias("n_places"), count("*").alias("n_reprints"))
        .groupBy(*TABLE_KEY)
        .agg(sort_array(collect_list(scored_mapping), asc=False).alias("votes"))
        .withColumns({"best": best, "is_ahead": is_unambiguous})
        .select(*TABLE_KEY, "best.*", "is_ahead")
    )


def _profile_tables(rows: DataFrame) -> DataFrame:
    """Return each table's ``layout`` hash and its ``columns`` with their kinds and features.

    A column's features are its full heading, its heading tokens and its most frequent ``trait``:
    a cell's kind combined with its relative rank among values of that kind in the same row.
    """
    amounts = _filter_by_kind("cells", ["amount"])["amount"]
    kind = col("kind")
    row_bounds = {"least": array_min(amounts), "most": array_max(amounts)}
    row_bounds |= {"earliest": array_min("cells.day"), "latest": array_max("cells.day")}

    def build_rank_label(value_col: str, min_col: str, max_col: str) -> Column:
        above_min = col(value_col) > col(min_col)
        below_max = col(value_col) < col(max_col)
        return concat_ws(" ", kind, when(above_min, "above"), when(below_max, "below"))

    trait = (
        when((kind == "amount") & (2 * col("amount") < col("most")), "amount dwarfed")
        .when(kind == "amount", build_rank_label("amount", "least", "most"))
        .when(col("day") > to_date("fetched_at"), "date ahead")
        .when(kind == "date", build_rank_label("day", "earliest", "latest"))
        .when(kind != "text", kind)
    )
    # Any column can contain placeholders like "no trade", so use "text" only if no other kind occurs.
    trait_mode = coalesce(mode(trait, deterministic=True), F.max(kind))
    heading = coalesce(get("headings", "col_idx"), lit(""))
    tokens = array_distinct(regexp_extract_all(heading, lit(r"\p{L}+"), 0))
    token_features = transform(tokens, lambda token: concat_ws(":", kind, token))
    features = concat(array("trait", concat_ws("=", kind, heading)), token_features)
    table_cols = [*TABLE_KEY, "url", "headings", "product", "is_titled"]
    return (
        rows.withColumns(row_bounds)
        .select(*table_cols, *row_bounds, "fetched_at", inline("cells"))
        .groupBy(*table_cols, "col_idx")
        .agg(trait_mode.alias("trait"), count("*").alias("n_cells"))
        .withColumn("kind", substring_index("trait", " ", 1))
        .withColumn("features", features)
        .groupBy(*table_cols)
        .agg(
            F.max("n_cells").alias("n_rows"),
            collect_list(struct("col_idx", "kind", "features")).alias("columns"),
        )
        .withColumn("layout", xxhash64("url", "headings"))
        .drop("headings")
    )


def _is_valid_mapping(mapping: Column) -> Column:
    """Check that the mapping is non-null and no mapped column's kind conflicts with its role."""

    def has_kind_mismatch(column: Column) -> Column:
        return any_of(
            (column["col_idx"] == mapping[role]) & ~column["kind"].isin(*kinds, "text")
            for role, kinds in _CELL_KINDS_BY_ROLE.items()
        )

    return mapping.isNotNull() & (size(F.filter("columns", has_kind_mismatch)) == 0)


def _explode_features(tables: DataFrame) -> DataFrame:
    columns = tables.select(*TABLE_KEY, "reading", inline("columns")).dropna(
        subset=["kind"]
    )
    return columns.withColumn("feature", explode("features"))


def _train_model(verified: DataFrame) -> DataFrame:
    """Compute each feature's smoothed log odds of indicating a target column."""
    is_target = any_of(
        col("col_idx") == col("reading")[role] for role in _CELL_KINDS_BY_ROLE
    )
    odds = (count_if(is_target) + 0.5) / (count_if(~is_target) + 0.5)
    return (
        _explode_features(verified).groupBy("feature").agg(log(odds).alias("log_odds"))
    )


def _predict_columns(tables: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely column for each role in each table.

    The confidence accounts for the possibility that no column is correct.
    """
    log_odds = least(F.sum(zeroifnull("log_odds")), lit(_MAX_LOG_ODDS))
    predictions, probabilities = [], []
    for role, kinds in _CELL_KINDS_BY_ROLE.items():
        odds = when(col("kind").isin(kinds), col("odds"))
        sort_key = when(odds.isNotNull(), struct(odds, -col("col_idx")))
        predictions.append(max_by("col_idx", sort_key).alias(role))
        probabilities.append(F.max(odds) / (1 + F.sum(odds)))
    return (
        _explode_features(tables)
        .join(broadcast_if_small(model), "feature", "left")
        .groupBy(*TABLE_KEY, "col_idx", "kind")
        .agg(exp(F.round(log_odds, 6)).alias("odds"))
        .groupBy(*TABLE_KEY)
        .agg(
            struct(*predictions).alias("guess"),
            F.round(least(*probabilities), 6).alias("confidence"),
        )
    )
