"""Near-duplicate document clustering using Order MinHash LSH and banded alignment.

Exact duplicates are first collapsed into a single node. Nodes that share an LSH bucket become
candidate pairs. Their signatures, about a tenth the size of the text, prune most false positives
without dropping true matches. The remaining pairs are verified by aligning their full texts, and
the clusters are the connected components of the verified edges.

Hot buckets are never expanded into all pairs. Each member is compared with the bucket's most
central member, which resolves a group of duplicates in linear time. If a hot bucket still spans
multiple components, its members are compared with a random member. If that does not resolve it,
an exact prefix filter finds the remaining edges among all its members. Near duplicates that share
a bucket therefore always end up in the same cluster, regardless of bucket size. The last step runs
in tasks of bounded size that return only the edges that merge components. It needs a quadratic
number of comparisons for a group of texts that all fall just below the threshold.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    nvl,
    struct,
    xxhash64,
)

from farmgate.llm.components import connected_components
from farmgate.llm.corpus import (
    select_id_and_text,
    limit_arrow_batch_size,
    text_or_empty,
    unique_column_name,
    without,
)
from farmgate.llm.order_minhash import (
    EPSILON,
    OrderMinHash,
    labelled_words,
    word_sequence,
)
from farmgate.llm.prefix_filter import find_overlapping_pairs
from farmgate.scaling.bloom import apply_bloom_filter
from farmgate.scaling.joins import broadcast_if_small, is_small, with_broadcast_hint
from farmgate.scaling.scratch import MaterializedResult, materialize, store
from farmgate.session import eager_shuffle_cleanup, overridden

HOT_BUCKET_THRESHOLD = 8
# Rank cutoffs for the first two rounds of comparisons with bucket centres. Lower-ranked centres
# are compared with a node only if they are still in a different component.
_LAST_TURNS = (2, 8)
_NULL_ID_SENTINEL = 2**63 - 1
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def near_duplicate_classes(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    crowded_above: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a cluster of transitive near duplicates.

    Returns doc_id, ``class_id`` (the smallest doc_id in the cluster), ``kept`` (true for that
    canonical document) and text_hash. ``minhash`` defines what counts as a near duplicate.
    ``crowded_above`` is the hot bucket size threshold and only affects the search strategy.

    Null, empty and blank texts have no words and form one cluster. Ids do not affect matching.
    A null doc_id sorts last, ties are broken by text_hash, and identical rows get the same result.
    Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    rows = select_id_and_text(docs).select(_document_key().alias("row"), "text")
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        sketches = materialize(
            rows.select("row", minhash.sketch(col("text")).alias("s")).select(
                "row", "s.*"
            )
        )
        nodes = materialize(
            sketches.groupBy("digest", "size")
            .agg(F.min("row"), first("buckets"), first("signature"), count("*"))
            .toDF("digest", "size", "row", "buckets", "signature", "n_rows")
            .withColumn("node", monotonically_increasing_id())
        )
    with limit_arrow_batch_size(docs.sparkSession), closing(
        _DuplicateSearch(nodes, rows, minhash)
    ) as search:
        canonical_rows = search.first_rows(crowded_above)
    canonical_key = nvl("first", "row")
    return sketches.join(with_broadcast_hint(canonical_rows), "digest", "left").select(
        nullif("row.id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        nullif(canonical_key["id"], lit(_NULL_ID_SENTINEL)).alias("class_id"),
        (col("row") == canonical_key).alias("kept"),
        "row.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one unmodified row of ``docs`` per cluster found by ``near_duplicate_classes``.

    If several rows share the canonical document's doc_id and text, an arbitrary one is kept.
    Only those rows are grouped with their texts. All columns are preserved, regardless of name.
    """
    key_col = unique_column_name(docs, "row")
    duplicate_keys = store(
        near_duplicate_classes(docs, minhash)
        .groupBy(_document_key(col("text_hash")).alias(key_col), "kept")
        .count()
        .where(~col("kept") | (col("count") > 1)),
        n_repeated=count_if("kept"),
    )
    unique_docs = without(docs, _document_key(), duplicate_keys.frame.select(key_col))
    if not duplicate_keys.metrics["n_repeated"]:
        return unique_docs
    repeated_keys = broadcast_if_small(
        duplicate_keys.frame.where("kept").select(key_col)
    )
    repeated_docs = docs.join(repeated_keys, _document_key() == col(key_col))
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def _document_key(text_hash: Column | None = None) -> Column:
    text_hash = xxhash64(text_or_empty()) if text_hash is None else text_hash
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), text_hash.alias("text_hash"))


class _DuplicateSearch:
    """A single search for near-duplicate edges among ``nodes``, whose texts are in ``rows``.

    The session retains the query plan, generated code and broadcasts of every step, and each plan
    includes the plans of the cached tables it reads. To limit that overhead, the search uses few
    steps, materializes their results and caches only the members of hot buckets.
    """

    def __init__(
        self, nodes: DataFrame, rows: DataFrame, minhash: OrderMinHash
    ) -> None:
        self._nodes = nodes
        self._rows = rows
        self._scheme = minhash
        self._threshold = minhash.threshold - EPSILON
        self._cached: list[DataFrame] = []

    def close(self) -> None:
        """Unpersist the cached DataFrames."""
        for df in reversed(self._cached):
            df.unpersist()

    def first_rows(self, crowded_above: int) -> MaterializedResult:
        """Return each node's canonical row as (digest, first), omitting single-row clusters."""
        assigned = self._nodes.join(
            with_broadcast_hint(self._classes(crowded_above)), "node", "left"
        )
        is_linked = col("component").isNotNull()
        canonical_rows = (
            assigned.where(is_linked)
            .groupBy("component")
            .agg(F.min("row").alias("first"))
        )
        return store(
            assigned.where(is_linked | (col("n_rows") > 1))
            .join(broadcast_if_small(canonical_rows), "component", "left")
            .select("digest", nvl("first", "row").alias("first"))
        )

    def _classes(self, crowded_above: int) -> MaterializedResult:
        entries = self._nodes.select("node", "size", explode("buckets").alias("bucket"))
        bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("n_members"))
        members = materialize(
            _prefiltered_join(
                entries, store(bucket_sizes.where("n_members > 1")), "bucket"
            )
        )
        is_hot = col("n_members") > crowded_above
        centrality = F.sum("n_members").over(Window.partitionBy("node"))
        hot_members = self._cache(
            members.where(is_hot).withColumn("n_mates", centrality)
        )

        members_with_reps = _with_bucket_representatives(hot_members)
        centre_pairs = self._pairs_to_centres(members_with_reps)
        in_first_round, in_first_two_rounds = (
            col("turn") <= cutoff for cutoff in _LAST_TURNS
        )
        texts = self._texts_of(hot_members.select("node"))
        components = connected_components(
            *self._verified(centre_pairs.where(in_first_round), texts)
        )
        pairs = materialize(
            _filter_cross_component_pairs(
                centre_pairs.where(in_first_two_rounds & ~in_first_round), components
            )
        )
        components = _merge_components(components, *self._verified(pairs, texts))

        remaining_pairs = (
            centre_pairs.where(~in_first_two_rounds)
            .select("a", "b")
            .union(self._pairs_at_random(members_with_reps))
        )
        small_bucket_pairs = self._pairs_within(
            _with_components(members.where(~is_hot), components)
        )
        pairs = self._plausible(
            small_bucket_pairs.union(
                _filter_cross_component_pairs(remaining_pairs, components)
            ),
            members,
        )
        components = _merge_components(
            components,
            *self._verified(pairs, self._texts_of(_explode_endpoints(pairs))),
        )
        return self._completed(components, hot_members, texts)

    def _pairs_within(self, members: DataFrame) -> DataFrame:
        """Generate candidate pairs within small buckets, skipping those already connected."""
        endpoints = members.select("bucket", "node", "size", "component")
        pairs = endpoints.toDF("bucket", "a", "size_a", "component_a").join(
            endpoints, "bucket"
        )
        is_candidate = (
            col("component_a") < col("component")
        ) & self._is_similar_in_size()
        return pairs.where(is_candidate).select("a", col("node").alias("b"))

    def _pairs_to_centres(self, members_with_reps: DataFrame) -> DataFrame:
        """Pair each member ``b`` with its bucket centres ``a``; ``turn`` 1 is the most central."""
        centre_rank = dense_rank().over(
            Window.partitionBy("b").orderBy(desc("merit"), "a")
        )
        return materialize(
            self._pairs_to("centre", members_with_reps)
            .withColumn("turn", centre_rank)
            .distinct()
        )

    def _pairs_at_random(self, members_with_reps: DataFrame) -> DataFrame:
        """Pair each member ``b`` with the random representative ``a`` of each of its buckets."""
        return self._pairs_to("drawn", members_with_reps).select("a", "b")

    def _pairs_to(
        self, representative_col: str, members_with_reps: DataFrame
    ) -> DataFrame:
        return (
            members_with_reps.select(
                f"{representative_col}.*", col("node").alias("b"), "size"
            )
            .where(self._is_similar_in_size() & (col("a") != col("b")))
            .select("a", "b", "merit")
        )

    def _is_similar_in_size(self) -> Column:
        return least("size_a", "size") >= self._threshold * greatest("size_a", "size")

    def _plausible(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the distinct pairs (a, b) of ``members`` that pass the size and signature filters.

        Both joins shuffle both sides, which is the plan shape Spark needs to split skewed keys.
        """
        nodes = self._nodes.join(
            broadcast_if_small(members.select("node").distinct()), "node"
        )
        sketches = nodes.select("node", struct("size", "signature")).hint("merge")
        return materialize(
            _normalize_pairs(pairs)
            .distinct()
            .join(sketches.toDF("a", "sketch_a"), "a")
            .join(sketches.toDF("b", "sketch_b"), "b")
            .where(self._scheme.may_be_near(col("sketch_a"), col("sketch_b")))
            .select("a", "b")
        )

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        node_keys = store(
            self._nodes.select("node", "row").join(nodes.distinct(), "node")
        )
        return materialize(
            _prefiltered_join(self._rows, node_keys, "row")
            .select("node", "text")
            .distinct()
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return the pairs (a, b) verified as near duplicates, and their count."""
        edges = store(
            pairs.join(texts.toDF("a", "text_a"), "a")
            .join(texts.toDF("b", "text_b"), "b")
            .where(self._scheme.are_near_copies(col("text_a"), col("text_b")))
            .select("a", "b")
        )
        return edges.frame, edges.n_rows

    def _still_divided(
        self, hot_members: DataFrame, components: MaterializedResult
    ) -> DataFrame:
        """Return all members of buckets that span multiple components, with their ``component``."""
        assigned = _with_components(
            hot_members.select("node", "bucket", "n_members"), components
        )
        unresolved_buckets = (
            assigned.groupBy("bucket")
            .agg(_has_multiple_components().alias("divided"))
            .where("divided")
        )
        return assigned.join(
            broadcast_if_small(unresolved_buckets), "bucket", "left_semi"
        )

    def _completed(
        self, components: MaterializedResult, hot_members: DataFrame, texts: DataFrame
    ) -> MaterializedResult:
        """Run an exact search over the unresolved hot buckets and return the updated components."""
        largest_bucket = max_by("bucket", struct("n_members", "bucket")).alias("crowd")
        nodes = store(
            self._still_divided(hot_members, components)
            .groupBy("node", "component")
            .agg(largest_bucket)
        )
        if not nodes.n_rows:
            return components
        component_sizes = nodes.frame.groupBy("component").agg(
            count("*").alias("class_size")
        )
        words = labelled_words(col("text"))
        sequence = word_sequence(col("text"))
        word_bags = materialize(
            texts.join(with_broadcast_hint(nodes), "node")
            .join(broadcast_if_small(component_sizes), "component")
            .withColumns({"words": words, "sequence": sequence})
            .drop("text")
        )
        edges = store(
            find_overlapping_pairs(
                word_bags, self._threshold, self._scheme.aligns, col("crowd")
            )
        )
        return _merge_components(components, edges.frame, edges.n_rows)

    def _cache(self, df: DataFrame) -> DataFrame:
        # Without this setting, AQE cannot coalesce the shuffle partitions of a small cached table.
        with overridden(df.sparkSession, _CACHED_PLAN_PARTITIONING_CONF, "true"):
            self._cached.append(df.persist())
        df.count()
        return df


def _with_bucket_representatives(hot_members: DataFrame) -> DataFrame:
    """Add each bucket's ``centre`` (most collisions overall) and a random member, ``drawn``."""
    member = struct(
        col("n_mates").alias("merit"),
        col("node").alias("a"),
        col("size").alias("size_a"),
    )
    representatives = hot_members.groupBy("bucket").agg(
        F.max(member).alias("centre"),
        max_by(member, xxhash64("bucket", "node")).alias("drawn"),
    )
    return hot_members.join(broadcast_if_small(representatives), "bucket")


def _prefiltered_join(
    rows: DataFrame, lookup: MaterializedResult, join_key: str
) -> DataFrame:
    """Inner join to ``lookup``, using a Bloom filter if it is large to shuffle fewer rows."""
    if not is_small(lookup):
        rows = apply_bloom_filter(rows, lookup, xxhash64(join_key))
    return rows.join(with_broadcast_hint(lookup), join_key)


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node"))


def _merge_components(
    components: MaterializedResult, edges: DataFrame, n_edges: int
) -> MaterializedResult:
    if not n_edges:
        return components
    return connected_components(
        edges.union(components.frame), n_edges + components.n_rows
    )


def _with_components(nodes: DataFrame, components: MaterializedResult) -> DataFrame:
    assigned = nodes.join(with_broadcast_hint(components), "node", "left")
    return assigned.withColumn("component", nvl("component", "node"))


def _filter_cross_component_pairs(
    pairs: DataFrame, components: MaterializedResult
) -> DataFrame:
    """Return the pairs (a, b) whose endpoints are in different components."""
    with_component_a = _with_components(
        pairs.select("a", "b").toDF("node", "b"), components
    )
    with_both_components = _with_components(
        with_component_a.toDF("a", "node", "component_a"), components
    )
    return with_both_components.where("component_a != component").select(
        "a", col("node").alias("b")
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")
