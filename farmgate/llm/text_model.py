"""A logistic regression classifier that predicts document quality from text alone."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from farmgate.llm.corpus import select_id_and_text
from farmgate.llm.words import Words, chunk_by_bytes

# Character classes whose frequencies are used as features; the last covers all other punctuation.
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_WORD_BUCKETS = 256
_SHORT_WORD_BYTES = 3
# Number of examples held in double precision at a time during training.
_EXAMPLES_PER_BATCH = 1024


class TextModel(NamedTuple):
    """Weights for ``text_features``, and the log odds of the good class in the training data."""

    weights: np.ndarray
    base_log_odds: float

    def evidence(self, text: Column) -> Column:
        """Return the log-likelihood ratio of the text under good versus bad documents."""
        weights, base_log_odds = self

        def score_batch(texts: pa.Array) -> pa.Array:
            log_odds = [
                text_features(texts[rows]) @ weights for rows in chunk_by_bytes(texts)
            ]
            return pa.array(np.concatenate(log_odds) - base_log_odds)

        return arrow_udf(score_batch, "double")(text)


def train_text_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, penalty: float = 0.3
) -> TextModel:
    """Fit the model to ``labels`` (doc_id, quality), where a quality above 0 is good.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Only their
    features (about 1 KB each) are collected to the driver. Null labels and labels with no matching
    document are ignored. With no examples, the model returns zero evidence for every text.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.select(col("doc_id").cast("bigint"), col("quality").cast("double"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "quality")
        .limit(max_examples)
    )
    examples = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", arrow_udf(_feature_lists, "array<float>")("text"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    order = pc.sort_indices(
        examples, [("doc_id", "ascending"), ("quality", "ascending")]
    )
    is_good = examples["quality"].take(order).to_numpy() > 0
    features = _feature_matrix(examples["features"], order.to_numpy())
    base_log_odds = np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    return TextModel(_fit_logistic(features, is_good, penalty), float(base_log_odds))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: an intercept, length features and square roots of style ratios.

    The ratios measure short words, repeated phrases, each character class and each bucket of a
    hashed vocabulary.
    """
    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(words.offsets), 1)
    char_classes = _BYTE_TO_CLASS[words.data]
    buckets = words.text_of * _N_WORD_BUCKETS + (words.hashes % _N_WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(buckets, minlength=len(texts) * _N_WORD_BUCKETS)
    ratios = np.column_stack(
        [
            words.per_text(words.ends - words.starts <= _SHORT_WORD_BYTES) / n_words,
            words.per_text(words.in_repeated_windows(3)) / n_words,
            *(
                np.diff(
                    np.searchsorted(
                        np.flatnonzero(char_classes == class_id), words.offsets
                    )
                )
                / n_bytes
                for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
            ),
            bucket_counts.reshape(-1, _N_WORD_BUCKETS) / n_words[:, None],
        ]
    )
    length_features = [np.log(n_words) / 10, 1 / np.sqrt(n_words)]
    return np.column_stack([np.ones(len(texts)), *length_features, np.sqrt(ratios)])


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = np.concatenate(
        [text_features(texts[rows]) for rows in chunk_by_bytes(texts)]
    )
    return pa.array(list(features.astype(np.float32)), pa.list_(pa.float32()))


def _feature_matrix(feature_lists: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Build a matrix with rows in ``order``, copying each feature list directly to its row."""
    matrix = np.empty(
        (len(feature_lists), text_features(pa.array([""])).shape[1]), np.float32
    )
    for row, features in zip(np.argsort(order), feature_lists):
        matrix[row] = features.values.to_numpy()
    return matrix


def _fit_logistic(
    features: np.ndarray, is_good: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the log loss with a ridge (L2) penalty using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(features), _EXAMPLES_PER_BATCH):
            rows = slice(start, start + _EXAMPLES_PER_BATCH)
            batch = features[rows].astype(float)
            predicted = (1 + np.tanh(batch @ weights / 2)) / 2
            gradient += batch.T @ (predicted - is_good[rows])
            hessian += (batch.T * (predicted * (1 - predicted))) @ batch
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if abs(step).max() < 1e-6:
            break
    return weights
