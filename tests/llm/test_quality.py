"""Tests for text model accuracy on held-out labels and for shrinkage of host and path priors."""

import random
import tracemalloc
from math import exp
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, pmod

from farmgate.llm import queries, text_model
from farmgate.llm.corpus import read_table
from farmgate.llm.quality import drop_low_quality, score_quality, url_levels
from farmgate.llm.text_model import train_text_model
from tests.build import frame
from tests.compare import assert_rows, collect_tuples
from tests.llm.samples import make_documents


class StubTextModel:
    """Text model stub that parses the text as a number and returns it as the evidence."""

    base_log_odds = 0.0

    def evidence(self, text):
        return coalesce(text.try_cast("double"), lit(0.0))


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(3)) == 0
    model = train_text_model(docs, labels.where(~is_held_out))
    scored = score_quality(docs, model, *queries.site_levels())
    holdout_df = scored.join(labels.where(is_held_out), "doc_id")
    keep_rates = dict(
        collect_tuples(holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.25


def test_edge_case_rows_get_valid_probabilities(spark, corpus_dir, table):
    scores = queries.quality_scores(spark, corpus_dir).collect()
    assert_rows([row[:1] for row in scores], table("documents", "doc_id"))
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scores)


def test_ambiguous_texts_use_site_priors_weighted_by_sample_size(spark):
    sites = {
        ("good", "/a/"): (45, 5),
        ("good", "/b/"): (40, 10),
        ("good", "/spam/"): (6, 24),
        ("bad", "/a/"): (5, 45),
        ("bad", "/b/"): (2, 48),
        ("bad", "/new/"): (0, 0),
        ("sparse", "/a/"): (0, 1),
        (None, None): (0, 0),
    }
    rows = [
        (None, text, path, host)
        for (host, path), (n_good, n_bad) in sites.items()
        for text in ["9"] * n_good + ["-9"] * n_bad + ["0"]
    ]
    docs = make_documents(spark, rows)
    levels = queries.site_levels()
    scored = score_quality(docs, StubTextModel(), *levels).collect()
    ambiguous = {
        (row.host, row.path): row.score for row in scored if row.text_score == 0.5
    }
    corpus_mean = sum(row.text_score for row in scored) / len(scored)

    assert ambiguous["good", "/a/"] > 0.8 and ambiguous["good", "/spam/"] < 0.35
    assert ambiguous[None, None] == pytest.approx(corpus_mean)
    assert ambiguous["bad", "/new/"] < 0.15 < ambiguous["sparse", "/a/"] < corpus_mean
    assert all(
        row.kept == (row.text_score > 0.5) for row in scored if row.text_score != 0.5
    )

    filtered_df = drop_low_quality(docs, StubTextModel(), *levels)
    trusted = {("0", "/a/", "good"), ("0", "/b/", "good")}
    assert_rows(
        filtered_df,
        [row for row in collect_tuples(docs) if row[1] == "9" or row[1:4] in trusted],
    )


def prior_strength(parents):
    """Return the within- to between-group variance ratio (at least 1) for groups nested in parents."""
    groups = [group for parent in parents for group in parent]
    n = sum(map(len, groups))
    dof = len(groups) - len(parents)
    within_var = sum((p - fmean(group)) ** 2 for group in groups for p in group) / (
        n - len(groups)
    )
    between_ss = sum(
        len(g) * (fmean(g) - fmean(sum(parent, []))) ** 2
        for parent in parents
        for g in parent
    )
    size_correction = sum(
        len(group) ** 2 / len(sum(parent, [])) for parent in parents for group in parent
    )
    return max(within_var * (n - size_correction) / (between_ss - dof * within_var), 1)


def test_posteriors_match_per_document_reference(spark):
    rng, sites = random.Random(0), {}
    for host in "abcdefgh":
        host_mean = rng.gauss(0, 1.5)
        path_means = {
            f"/{n}/": rng.gauss(host_mean, 1) for n in range(rng.randint(1, 5))
        }
        sites[host] = {
            path: [rng.gauss(mean, 2) for _ in range(rng.randint(1, 25))]
            for path, mean in path_means.items()
        }
    probs = {
        host: {
            path: [1 / (1 + exp(-evidence)) for evidence in logits]
            for path, logits in paths.items()
        }
        for host, paths in sites.items()
    }
    by_host = [list(paths.values()) for paths in probs.values()]
    host_probs = [sum(paths, []) for paths in by_host]
    host_strength = prior_strength([host_probs])
    path_strength = prior_strength(by_host)

    def shrink_mean(observations, prior, strength):
        return (sum(observations) + strength * prior) / (len(observations) + strength)

    rows, expected = [], []
    for host, paths in probs.items():
        for path, path_probs in paths.items():
            other_path_probs = [
                p for other in paths if other != path for p in paths[other]
            ]
            host_prior = shrink_mean(
                other_path_probs, fmean(sum(host_probs, [])), host_strength
            )
            effective_strength = 1 / (
                1 / (host_strength + len(other_path_probs)) + 1 / path_strength
            )
            for i, evidence in enumerate(sites[host][path]):
                prior = shrink_mean(
                    path_probs[:i] + path_probs[i + 1 :], host_prior, effective_strength
                )
                odds = exp(evidence) * prior / (1 - prior)
                expected.append(
                    (len(rows), host_prior, prior, odds / (1 + odds), odds >= 1)
                )
                rows.append((len(rows), repr(evidence), path, host))

    scored = score_quality(
        make_documents(spark, rows), StubTextModel(), *queries.site_levels()
    )
    assert_rows(
        scored.select("doc_id", "host_prior", "path_prior", "score", "kept"), expected
    )
    assert scored.where("kept != (text_score >= 0.5)").count() > 10


def test_keeps_all_documents_without_labels(spark):
    docs = make_documents(spark, [(1, "Some text."), (2, None)])
    model = train_text_model(docs, frame(spark, "doc_id bigint, quality int", []))
    assert drop_low_quality(docs, model, *queries.site_levels()).count() == 2


def test_url_levels_extracts_host_and_path_prefix(spark):
    urls = [
        "https://WWW.Site.example/news/1?a=b",
        "http://site.example/about",
        "no url",
        None,
    ]
    levels = frame(spark, "url string", zip(urls)).select(*url_levels(col("url")))
    host = "site.example"
    assert collect_tuples(levels) == [
        (host, "/news/"),
        (host, None),
        (None, None),
        (None, None),
    ]


def test_logistic_fit_converges_without_copying_features():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 50)).astype(np.float32)
    is_good = features[:, 0] + rng.normal(size=len(features)) > 0
    tracemalloc.start()
    try:
        weights = text_model._fit_logistic(features, is_good, 0.3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    errors = 1 / (1 + np.exp(-features @ weights)) - is_good
    assert abs(features.T @ errors + 0.3 * weights).max() < 1e-6
    assert peak_bytes < features.nbytes / 2
