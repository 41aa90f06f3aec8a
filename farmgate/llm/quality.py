"""Document quality scoring with hierarchical empirical Bayes.

A text model provides each document's log-likelihood ratio. The prior comes from related documents:
the fraction of good documents under the same path, shrunk towards the host's rate, which is in turn
shrunk towards the corpus rate. Shrinkage at each level is estimated from the between-group
variance, so a host with three pages stays near the corpus mean, while one with a million is
dominated by its own data. Apart from text scoring, every step is a grouped aggregation over a few
numbers per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_replace,
    regexp_substr,
    struct,
    try_parse_url,
    xxhash64,
)

from farmgate.llm.corpus import limit_arrow_batch_size, text_or_empty, without
from farmgate.llm.text_model import TextModel
from farmgate.scaling.joins import broadcast_if_small, with_broadcast_hint
from farmgate.scaling.scratch import MaterializedResult, store

# Prior strength is a pseudo-count of one to a million documents. Probabilities are floored so that
# a prior never rules out either outcome.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e6
_MIN_PROBABILITY = 0.005


def url_levels(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory; each is null if missing."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_substr(try_parse_url(url, lit("PATH")), lit("^/[^/]+/"))


def score_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) using its text, ``path`` and ``host``.

    Returns doc_id, host, path, text_hash, ``text_score`` (the probability of being good given only
    the text), ``host_prior``, ``path_prior``, the posterior ``score``, and ``kept`` (whether the
    score is at least ``threshold``). Priors are leave-one-out to avoid double counting: a document
    is excluded from its path's prior, and its path from its host's prior.

    A null host or path forms its own group. Null text is treated as empty. Duplicate rows are each
    counted and returned. Texts are never truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    text_score = col("text_score")
    evidence = model.evidence(text_or_empty())
    with limit_arrow_batch_size(docs.sparkSession):
        scored = store(
            docs.select(
                _document_key(host, path).alias("row"), evidence.alias("evidence")
            ).withColumns(
                {
                    "text_score": _sigmoid(col("evidence") + model.base_log_odds),
                    "host_key": struct("row.host"),
                    "path_key": struct("row.path"),
                }
            ),
            total=F.sum(text_score),
            squares=F.sum(text_score * text_score),
        )
    paths, hosts = _group_totals(scored.frame)
    corpus_mean = (scored.metrics["total"] or 0.0) / max(scored.n_rows, 1)
    host_strength, path_strength = _estimate_prior_strengths(scored, paths, hosts)
    site_stats = broadcast_if_small(
        paths.frame.join(with_broadcast_hint(hosts), "host_key")
    )
    return (
        scored.frame.join(site_stats, ["host_key", "path_key"])
        .withColumns(_compute_priors(corpus_mean, host_strength, path_strength))
        .withColumn("score", _sigmoid(col("evidence") + _logit(col("path_prior"))))
        .select("row.*", "text_score", "host_prior", "path_prior", "score")
        .withColumn("kept", col("score") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, leaving all columns unchanged."""
    rejected = score_quality(docs, model, host, path, threshold).where(~col("kept"))
    rejected_keys = rejected.select(struct("doc_id", "host", "path", "text_hash"))
    return without(docs, _document_key(host, path), rejected_keys)


def _document_key(host: Column, path: Column) -> Column:
    return struct(
        "doc_id",
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _group_totals(scored: DataFrame) -> tuple[MaterializedResult, MaterializedResult]:
    """Count total and expected good documents per path and host, with sums to estimate variance."""
    paths = store(
        scored.groupBy("host_key", "path_key").agg(
            count("*").alias("path_n"), F.sum("text_score").alias("path_good")
        ),
        explained=F.sum(col("path_good") ** 2 / col("path_n")),
    )
    hosts = store(
        paths.frame.groupBy("host_key").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_good").alias("host_good"),
            F.sum(col("path_n") ** 2).alias("path_n_squares"),
        ),
        explained=F.sum(col("host_good") ** 2 / col("host_n")),
        host_n_squares=F.sum(col("host_n") ** 2),
        typical_path_sizes=F.sum(col("path_n_squares") / col("host_n")),
    )
    return paths, hosts


def _estimate_prior_strengths(
    scored: MaterializedResult, paths: MaterializedResult, hosts: MaterializedResult
) -> tuple[float, float]:
    """Estimate the host and path prior strengths, as pseudo-counts given to the parent level.

    Each strength is the within-group variance divided by the variance of the true group means,
    both estimated from one-way ANOVA moments. Groups that differ only by chance are fully shrunk.
    """
    n_docs = scored.n_rows
    if not n_docs:
        return _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_strength(
        groups: MaterializedResult,
        n_parents: int,
        parent_ss: float,
        size_correction: float,
    ) -> float:
        if groups.n_rows in (n_docs, n_parents):
            return _STRONGEST_PRIOR
        group_ss = groups.metrics["explained"]
        within_var = (scored.metrics["squares"] - group_ss) / (n_docs - groups.n_rows)
        noise_ss = (groups.n_rows - n_parents) * within_var
        between_var = (group_ss - parent_ss - noise_ss) / (n_docs - size_correction)
        if between_var <= 0:
            return _STRONGEST_PRIOR
        return min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    host_metrics = hosts.metrics
    return (
        estimate_strength(
            hosts,
            1,
            scored.metrics["total"] ** 2 / n_docs,
            host_metrics["host_n_squares"] / n_docs,
        ),
        estimate_strength(
            paths,
            hosts.n_rows,
            host_metrics["explained"],
            host_metrics["typical_path_sizes"],
        ),
    )


def _compute_priors(
    corpus_mean: float, host_strength: float, path_strength: float
) -> dict[str, Column]:
    """Return the leave-one-out ``host_prior`` and ``path_prior`` columns.

    The host prior updates the corpus mean with the host's other paths, and the path prior updates
    that with the path's other documents. The variance of the host estimate and the variance of
    paths around it add up, which determines the host prior's effective sample size for the path.
    """
    host_weight = host_strength + col("host_n") - col("path_n")
    host_prior = (
        host_strength * corpus_mean + col("host_good") - col("path_good")
    ) / host_weight
    effective_n = 1 / (1 / host_weight + 1 / path_strength)
    path_prior = (effective_n * host_prior + col("path_good") - col("text_score")) / (
        effective_n + col("path_n") - 1
    )
    return {"host_prior": host_prior, "path_prior": path_prior}


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    p_positive, p_negative = (
        greatest(p, lit(_MIN_PROBABILITY)) for p in (probability, 1 - probability)
    )
    return log(p_positive / p_negative)
