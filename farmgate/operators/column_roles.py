"""Infer which columns of a price table contain the region, the date and the price.

Positional parsing reads the wrong value as soon as a bulletin appends a column, so this module
uses weak supervision instead. Columns are labelled heuristically when their cells match a pattern
(a state code, a parseable date, a currency symbol) or their header names a role. A naive Bayes
model is trained on the cells and headers of those columns and classifies the unlabelled ones.
Heuristic labels always take precedence over the model, so other pages cannot override them, and
a percentage column is never the price. Position is not a feature; it is only a tie-breaker.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from farmgate.functions.dates import parse_date
from farmgate.operators.bulletins import (
    header_at,
    extract_quotes_by_index,
    select_price_tables,
    extract_data_rows,
)
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import materialize, store
from farmgate.sources.tables import Table

ROLES = ("date", "price", "region")

_CLASSES = (*ROLES, "other")
_TABLE_KEY = ("page_id", "table_idx")
_COLUMN_KEY = (*_TABLE_KEY, "col_idx")
_COLUMN_METADATA = (*_COLUMN_KEY, "header", "example_of", "is_percentage")

MODEL_SCHEMA = ", ".join(["feature string", *(f"{name} double" for name in _CLASSES)])

# A column is labelled with a role if at least this fraction of its cells match the role's pattern,
# and labelled "other" if it has at least this many cells and none matches any pattern.
_MIN_PATTERN_MATCH_RATIO = 0.3
_MIN_CELLS_WITHOUT_MATCH = 5

# Header keywords that identify each role.
_HEADER_WORDS = {
    "date": "data|dia",
    "price": "preços?|precos?|cotação|cotacao|valor",
    "region": "praça|praca|região|regiao|município|municipio|cidade|local|localidade",
}

# Smoothing term: the likelihood of a feature never seen in a class's training examples.
_UNSEEN_LIKELIHOOD = 1e-4

# Runs of words, digits and spaces each collapse to one symbol: "R$ 1.041,20/sc" has the shape
# "a$ 9.9,9/a", and every region with a state code has the shape "a - a".
_SHAPE_RULES = ((r"(?U)\s+", " "), (r"\p{L}[\p{L} ']*\p{L}|\p{L}", "a"), (r"\d+", "9"))


def infer_column_roles(tables: DataFrame, model: Table | None = None) -> DataFrame:
    """Infer the column index and header of each role for every price table with data rows.

    Each role is assigned a different column. ``confidence`` is the lowest of the three
    probabilities, and ``is_positional`` is true if positional parsing selects the same columns.
    A table whose only candidates are percentages has no price column. If ``model`` is given, the
    first call with training examples saves the trained model there, and later calls reuse it.
    """
    columns = materialize(_extract_column_features(tables))
    features = columns.select(*_COLUMN_METADATA, inline("features"))
    if model is not None and model.read().isEmpty():
        model.replace(_train_model(features))
    likelihoods = _train_model(features) if model is None else model.read()
    return _assign_roles(
        _predict_role_probabilities(features, broadcast_if_small(likelihoods))
    )


def extract_quotes_by_role(pages: DataFrame, model: Table | None = None) -> DataFrame:
    """Extract quotes like ``extract_quotes``, but using each table's inferred column roles."""
    tables = materialize(select_price_tables(pages).drop("caption", "header_text"))
    index_cols = {role: f"{role}_col" for role in ROLES}
    roles = infer_column_roles(tables, model).select(*_TABLE_KEY, *index_cols.values())
    rows = extract_data_rows(tables.join(roles, list(_TABLE_KEY)))
    quotes = extract_quotes_by_index(
        rows, **{role: col(name) for role, name in index_cols.items()}
    )
    return quotes.drop(*index_cols.values())


def _match_role_pattern(cell: Column) -> Column:
    return (
        when(cell.rlike(r"(?i)r\$.*\d|\d/(sc|kg|t)"), "price")
        .when(cell.rlike(r" - \p{L}{2}\z"), "region")
        .when(parse_date(cell).isNotNull(), "date")
    )


def _cell_shape(cell: Column) -> Column:
    return reduce(lambda text, rule: regexp_replace(text, *rule), _SHAPE_RULES, cell)


def _build_feature(kind: str, value: Column, weight: Column) -> Column:
    return struct(
        concat(lit(f"{kind}:"), value).alias("feature"), weight.alias("weight")
    )


def _extract_column_features(tables: DataFrame) -> DataFrame:
    """Compute each column's weighted ``features`` and its heuristic label ``example_of``, if any."""
    cell = col("cell")
    shape_counts = (
        extract_data_rows(tables)
        .select(*_TABLE_KEY, "headers", posexplode("cells").alias("col_idx", "cell"))
        .withColumns(
            {
                "header": header_at(col("headers"), col("col_idx")),
                "sign": _match_role_pattern(cell),
            }
        )
        .groupBy(*_COLUMN_KEY, "header", "sign", _cell_shape(cell).alias("shape"))
        .agg(count("*").alias("n"))
    )
    n, cell_role = col("n"), col("sign")
    n_cells = F.sum(n)
    labels = [
        when(
            F.sum(when(cell_role == role, n)) >= _MIN_PATTERN_MATCH_RATIO * n_cells,
            role,
        )
        for role in ROLES
    ]
    is_percentage = (
        F.sum(when(col("shape").endswith("%"), n).otherwise(0)) > n_cells / 2
    )
    header_labels = [
        when(col("header").rlike(rf"(?iU)\b({keywords})\b"), role)
        for role, keywords in _HEADER_WORDS.items()
    ]
    labels = [when(is_percentage, "other"), *labels, *header_labels]
    is_other = (count(cell_role) == 0) & (n_cells >= _MIN_CELLS_WITHOUT_MATCH)
    columns = shape_counts.groupBy(*_COLUMN_KEY, "header").agg(
        coalesce(*labels, when(is_other, "other")).alias("example_of"),
        is_percentage.alias("is_percentage"),
        collect_list(struct("shape", "n")).alias("shapes"),
        n_cells.alias("n_cells"),
    )
    # Cells in a column are highly correlated, so their total weight is fixed at twice the header's.
    shape_features = transform(
        "shapes",
        lambda entry: _build_feature(
            "shape", entry["shape"], 2 * entry["n"] / col("n_cells")
        ),
    )
    header_feature = _build_feature(
        "header", coalesce(lower("header"), lit("")), lit(1.0)
    )
    features = array_append(shape_features, header_feature).alias("features")
    return columns.select(*_COLUMN_METADATA, features)


def _train_model(features: DataFrame) -> DataFrame:
    """Compute the smoothed log-likelihood of each training feature, with one column per class."""
    weights = (
        F.sum(when(col("example_of") == label, col("weight")).otherwise(0)).alias(label)
        for label in _CLASSES
    )
    feature_weights = store(
        features.where(col("example_of").isNotNull()).groupBy("feature").agg(*weights),
        **{label: coalesce(F.sum(label), lit(0.0)) for label in _CLASSES},
    )
    likelihoods = {
        label: col(label) / (feature_weights.metrics[label] + 1) for label in _CLASSES
    }
    return feature_weights.frame.withColumns(
        {
            label: log(likelihood + _UNSEEN_LIKELIHOOD)
            for label, likelihood in likelihoods.items()
        }
    )


def _predict_role_probabilities(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each column's role probabilities. Features not seen in training are ignored."""
    scores = (
        features.join(model, "feature", "left")
        .fillna(0.0, list(_CLASSES))
        .groupBy(*_COLUMN_METADATA)
        .agg(
            *(exp(F.sum(col("weight") * col(label))).alias(label) for label in _CLASSES)
        )
    )
    total = reduce(add, map(col, _CLASSES))
    return scores.withColumns({role: F.round(col(role) / total, 6) for role in ROLES})


def _assign_roles(columns: DataFrame) -> DataFrame:
    """Greedily assign each role to its most likely unassigned column."""
    tables = columns.groupBy(*_TABLE_KEY).agg(
        count("*").cast("int").alias("n_columns"),
        collect_list(struct(*_COLUMN_METADATA[len(_TABLE_KEY) :], *ROLES)).alias(
            "free"
        ),
    )
    for role in ROLES:
        tables = tables.withColumn(
            role, _most_likely_column(col("free"), role)
        ).withColumn("free", array_remove("free", col(role)))
    default_indexes = {"region": lit(0), "date": lit(1), "price": col("n_columns") - 1}
    inferred_indexes = {role: col(role)["col_idx"] for role in default_indexes}
    return tables.select(
        *_TABLE_KEY,
        "n_columns",
        *(index.alias(f"{role}_col") for role, index in inferred_indexes.items()),
        *(col(role)["header"].alias(f"{role}_header") for role in default_indexes),
        least(*(col(role)[role] for role in default_indexes)).alias("confidence"),
        (array(*inferred_indexes.values()) == array(*default_indexes.values())).alias(
            "is_positional"
        ),
    )


def _most_likely_column(columns: Column, role: str) -> Column:
    """Select the best column for a role. Ties go to the rightmost for price, else the leftmost."""
    direction = 1 if role == "price" else -1
    if role == "price":
        columns = F.filter(columns, lambda column: ~column["is_percentage"])

    def build_sort_key(column: Column) -> Column:
        label = column["example_of"]
        priority = when(label == role, 1).when(label.isin(*ROLES), -1).otherwise(0)
        return struct(
            priority,
            column[role],
            direction * column["col_idx"],
            column.alias("column"),
        )

    return array_max(transform(columns, build_sort_key))["column"]
