"""Mix sources to target weights using balanced sampling (the cube method).

For a source with sampling rate ``r``, each document is included ``floor(r)`` times, plus once more
with probability ``r - floor(r)``. Independent draws would miss the target by several long
documents. The cube method (Deville and Tillé, 2004) instead applies a random walk to the
inclusion probabilities, preserving the expected word and document counts, until nearly all are 0
or 1. This flight phase runs in parallel over hash buckets of bounded size (*lanes*). The few
undecided documents are regrouped into fewer lanes each round, and the landing phase resolves the
last ones in each source by enumeration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farmgate.llm.corpus import (
    limit_arrow_batch_size,
    text_or_empty,
    unique_column_name,
)
from farmgate.llm.words import count_words
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.numbering import add_row_numbers
from farmgate.scaling.scratch import materialize, store

LANDING_SIZE = 16
# Landing outcomes whose error is below this fraction of the undecided words are treated as ties.
_LANDING_TOLERANCE = 0.001


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, null last."""
    sources = materialize(docs.select(_source().alias("source")).distinct())
    with_null_flag = sources.withColumn("is_null", isnull("source"))
    cycle_index = (col("place") - 1) % len(cycle)
    return add_row_numbers(with_null_flag, [], ["is_null", "source"], "place").select(
        "source",
        get(lit(list(map(float, cycle))), cycle_index.cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    lane_size: int = 2048,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``fraction`` times the total word count is split across sources by ``weights``
    (source, weight). Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed to the other sources by weight.
    Returns one row per input row: doc_id, source, text_hash, size, source_size, target, copies.
    The plan is deterministic for given rows and seed, regardless of row order or partitioning.

    A null source is treated as a separate source, and sources without a positive weight get no
    copies. Null text has size 0. Rows with the same doc_id (including null), source and text are
    sampled as one unit. Documents are never truncated, so one much larger than its source's target
    can make the mix miss that target. Other columns are ignored. Empty input yields an empty plan.
    """
    if lane_size < 4 * LANDING_SIZE:
        raise ValueError(f"lane_size must be at least {4 * LANDING_SIZE}")
    with limit_arrow_batch_size(docs.sparkSession):
        units = materialize(
            docs.select(
                _sampling_unit_key().alias("unit"),
                count_words(text_or_empty()).alias("size"),
            )
            .groupBy("unit", "size")
            .agg(F.count("*").alias("n_rows"))
            .withColumn("stratum", struct("unit.source"))
        )
    targets = broadcast_if_small(
        _compute_source_targets(units, weights, fraction, max_repeats)
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units_with_probs = units.join(targets, "stratum").withColumns(
        {
            "sure_copies": floor(sampling_rate),
            "chance": sampling_rate - floor(sampling_rate),
        }
    )
    return (
        _draw_balanced_sample(units_with_probs, seed, lane_size)
        .withColumn("row", explode(sequence(lit(1), "n_rows")))
        .withColumn("copies", (col("sure_copies") + col("chance")).cast("int"))
        .select("unit.*", "size", "source_size", "target", "copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its ``copies`` in ``plan``.

    All columns are preserved, regardless of name. Rows missing from the plan are dropped.
    """
    unit_col = unique_column_name(docs, "unit")
    copies_col = unique_column_name(docs, "copies")
    sampled = plan.where("copies > 0").select(
        struct("doc_id", "source", "text_hash").alias(unit_col),
        col("copies").alias(copies_col),
    )
    return (
        docs.join(
            broadcast_if_small(sampled.distinct()),
            _sampling_unit_key() == col(unit_col),
        )
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .drop(unit_col, copies_col)
    )


def _source() -> Column:
    return col("source").cast("string")


def _sampling_unit_key() -> Column:
    return struct(
        "doc_id",
        _source().alias("source"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute targets by raising the words per unit of weight until no more sources are capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    source_weights = weights.groupBy(
        struct(_source().alias("source")).alias("stratum")
    ).agg(F.sum("weight").alias("weight"))
    sources = store(
        units.groupBy("stratum")
        .agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            F.count("*").alias("n_open"),
        )
        .join(source_weights, "stratum", "left")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        n_words=F.sum("source_size"),
    )
    words_per_weight = 0.0
    budget = fraction * (sources.metrics["n_words"] or 0)
    for _ in range(sources.n_rows):
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight, next_cap_threshold = sources.frame.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
            F.min(when(~is_capped, try_divide(cap, weight))),
        ).first()
        if not uncapped_weight:
            break
        words_per_weight = (budget - capped_words) / float(uncapped_weight)
        if words_per_weight <= next_cap_threshold:
            break
    return sources.frame.withColumn(
        "target", least(cap, weight * words_per_weight)
    ).drop("weight")


def _draw_balanced_sample(units: DataFrame, seed: int, lane_size: int) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. ``n_open`` bounds the undecided units per stratum."""
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    for iteration in count():
        bucketed = units.withColumns(
            {
                "n_lanes": ceil(col("n_open") / lane_size),
                "ticket": xxhash64(lit(seed), lit(iteration), "unit"),
            }
        ).withColumn("lane", pmod("ticket", "n_lanes"))
        sampled = store(
            bucketed.groupBy("stratum", "lane").applyInArrow(
                _sample_lane, bucketed.schema
            ),
            n_left=count_if(is_undecided),
        )
        decided_dfs.append(sampled.frame.where(~is_undecided))
        if not sampled.metrics["n_left"]:
            return reduce(DataFrame.unionByName, decided_dfs)
        units = sampled.frame.where(is_undecided).withColumn(
            "n_open", col("n_lanes") * LANDING_SIZE
        )


def _sample_lane(lane: pa.Table) -> pa.Table:
    lane = lane.sort_by("ticket")
    rng = np.random.default_rng(lane["ticket"][0].as_py() % 2**64)
    doc_counts = lane["n_rows"].to_numpy().astype(float)
    word_counts = lane["size"].to_numpy() * doc_counts
    probs = run_flight_phase(lane["chance"].to_numpy(), word_counts, doc_counts, rng)
    if lane["n_lanes"][0].as_py() == 1:
        probs = run_landing_phase(probs, word_counts, doc_counts, rng)
    column_index = lane.schema.get_field_index("chance")
    return lane.set_column(column_index, lane.field(column_index), [probs])


def run_flight_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resolve all but ``LANDING_SIZE`` units, preserving both totals and each unit's expectation.

    The word and document constraints leave one degree of freedom per three units. Disjoint triples
    step forward or backward along that direction until one of their probabilities reaches 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_SIZE:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_SIZE)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(word_counts[triples], doc_counts[triples])
        # Equal-length documents make the constraints collinear, so any swap satisfies both.
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(
            [0.0, 0.0, 1.0], doc_counts[triples[is_collinear]]
        )
        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < 1e-9, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resolve the remaining undecided units by enumerating all outcomes.

    Keeps the outcomes closest in word count, then in document count, and samples one by likelihood.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    outcomes = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    for counts, tolerance in (
        (word_counts, _LANDING_TOLERANCE * word_counts[undecided].sum()),
        (doc_counts, 1),
    ):
        error = abs((outcomes - probs[undecided]) @ counts[undecided])
        outcomes = outcomes[(error < tolerance) | (error <= error.min() + 1e-6)]
    likelihood = np.where(outcomes, probs[undecided], 1 - probs[undecided]).prod(axis=1)
    resolved = probs.copy()
    resolved[undecided] = outcomes[
        rng.choice(len(outcomes), p=likelihood / likelihood.sum())
    ]
    return resolved
