"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farmgate.llm import alignment, near_duplicates, queries
from farmgate.llm.components import connected_components
from farmgate.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from farmgate.scaling import joins
from tests.build import frame
from tests.compare import assert_rows, get_physical_plan, records, collect_tuples
from tests.llm.samples import make_documents, replace_words, prose, split_words


def edit_distance(a, b):
    offsets, b = np.arange(len(b) + 1), np.array([hash(word) for word in b])
    row = offsets
    for word in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != hash(word)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_near_pairs(docs):
    """Yield all pairs of document ids with an edit similarity of at least 0.8.

    An alignment cannot match more words than two texts share, so pairs with too little word
    overlap are pruned before computing the edit distance.
    """
    words_by_id = {doc_id: split_words(text and text.lower()) for doc_id, text in docs}
    ids, postings = np.array(list(words_by_id)), defaultdict(list)
    for i, words in enumerate(words_by_id.values()):
        for word, count in Counter(words).items():
            postings[word].append((i, count))
    postings = {word: np.array(entries).T for word, entries in postings.items()}
    lengths = np.array(list(map(len, words_by_id.values())))
    for i, (doc_id, words) in enumerate(words_by_id.items()):
        n_shared = np.zeros(len(ids), int)
        for word, count in Counter(words).items():
            n_shared[postings[word][0]] += np.minimum(postings[word][1], count)
        max_lengths = np.maximum(lengths, len(words))
        for j in np.flatnonzero(5 * n_shared[:i] >= 4 * max_lengths[:i]):
            if 5 * edit_distance(words, words_by_id[ids[j]]) <= max_lengths[j]:
                yield doc_id, int(ids[j])


def brute_force_clusters(docs):
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for a, b in brute_force_near_pairs(docs):
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [(doc_id, label, doc_id == label) for doc_id, label in labels.items()]


def test_sample_documents_match_brute_force(spark, corpus_dir, table):
    expected = brute_force_clusters(table("documents", "doc_id", "text"))
    assert_rows(queries.duplicate_classes(spark, corpus_dir), expected)


def test_edit_similarity_recall_on_larger_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        collect_tuples(
            queries.duplicate_classes(spark, data_dir).select("doc_id", "class_id")
        )
    )
    pairs = list(
        brute_force_near_pairs(
            [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]
        )
    )
    assert (
        len(pairs) > 50 and np.mean([labels[a] == labels[b] for a, b in pairs]) >= 0.97
    )


def test_detects_duplicates_when_scattered_edits_change_most_shingles(spark):
    rng, rows = random.Random(0), []
    for n, (n_words, n_edits) in enumerate(
        [(200, 20), (200, 40), (200, 41), (10, 1)] * 100
    ):
        original = prose(n, n_words)
        edited = replace_words(original, rng.sample(range(n_words), n_edits))
        rows += [(2 * n, original), (2 * n + 1, edited)]
    dropped = (
        near_duplicate_classes(make_documents(spark, rows)).where("NOT kept").collect()
    )
    n_dropped = Counter(row.doc_id // 2 % 4 for row in dropped)
    assert (
        n_dropped[0] == 100
        and n_dropped[1] >= 85
        and n_dropped[2] == 0
        and n_dropped[3] == 100
    )


@pytest.mark.parametrize("crowded_above, most_broadcast", [(1, 10**6), (8, -1)])
def test_heterogeneous_hot_buckets_match_brute_force(
    spark, monkeypatch, crowded_above, most_broadcast
):
    """Many variants are near-duplicates of their sibling but not of the shared original."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", most_broadcast)
    rng, original = random.Random(0), prose(1, 200)
    texts = [original]
    for n in range(70):
        start = rng.randrange(140)
        length = rng.randint(10, 60)
        variant = replace_words(original, range(start, start + length), f"v{n}x")
        # The sibling has none of the variant's unique shingles, so they collide only in hot buckets.
        positions = [*range(start, start + length, 3), start + length - 1]
        texts += [variant, replace_words(variant, positions, f"w{n}x")]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    result = near_duplicate_classes(
        make_documents(spark, docs), crowded_above=crowded_above
    )
    expected = brute_force_clusters(docs)
    assert len({label for _, label, _ in expected}) > 10
    assert_rows(result.drop("text_hash"), expected)


def test_clusters_duplicates_colliding_only_in_hot_buckets_of_short_passage(spark):
    """The passage accounts for few of a text's buckets, and its copy shares no other shingles."""
    originals = [f"{prose(0, 80)} {prose(n, 120)}" for n in range(1, 31)]
    copies = [replace_words(text, [*range(80, 200, 4), 199]) for text in originals]
    docs = list(enumerate(originals + copies))
    expected = brute_force_clusters(docs)
    assert len({label for _, label, _ in expected}) == len(originals)
    assert_rows(
        near_duplicate_classes(make_documents(spark, docs)).drop("text_hash"), expected
    )


def test_exact_search_of_hot_buckets_matches_brute_force_without_heuristics(
    spark, monkeypatch
):
    """Texts share a long passage, and random suffixes put pairs close to the similarity threshold."""
    rng, passage = random.Random(0), prose(1, 70)
    suffixes = (rng.choices("abcdefghijkl", k=rng.randint(24, 33)) for _ in range(120))
    docs = [(n, " ".join([passage, *words])) for n, words in enumerate(suffixes)]
    for heuristic in ("_pairs_to_centres", "_pairs_at_random"):
        original = getattr(near_duplicates._DuplicateSearch, heuristic)
        monkeypatch.setattr(
            near_duplicates._DuplicateSearch,
            heuristic,
            lambda *a, f=original: f(*a).limit(0),
        )
    expected = brute_force_clusters(docs)
    assert 10 < len({label for _, label, _ in expected}) < 100
    result = near_duplicate_classes(make_documents(spark, docs), crowded_above=1)
    assert_rows(result.drop("text_hash"), expected)


@pytest.mark.parametrize("slot_words", [1, 5])
def test_alignment_count_scales_linearly_for_templated_documents(
    spark, monkeypatch, slot_words
):
    """A 400-word template has 20 slots with six values each. Long values put pairs at the threshold."""
    rng = random.Random(0)
    template = prose(1, 400).split()
    alignment_counts = []
    original_verify = near_duplicates._DuplicateSearch._verified

    def count_and_verify(search, pairs, texts):
        alignment_counts[-1] += pairs.count()
        return original_verify(search, pairs, texts)

    def fill_template():
        values = [rng.randrange(6) for _ in range(20)]
        replacements = {
            n: f"value{n}x{values[n // 20]}" for n in range(400) if n % 20 < slot_words
        }
        return " ".join(replacements.get(n, word) for n, word in enumerate(template))

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "_verified", count_and_verify)
    for n_docs in (150, 300):
        alignment_counts.append(0)
        clusters = near_duplicate_classes(
            make_documents(spark, [(n, fill_template()) for n in range(n_docs)])
        )
        assert clusters.where("kept").count() == 1
    assert alignment_counts[1] < 2.5 * alignment_counts[0]


def test_keeps_one_row_per_cluster_and_respects_word_order(spark):
    first, second = prose(1), prose(2)
    text = f"{first} {second}"
    unique_rows = [
        (1, text),
        (2, f"{second} {first}"),
        (2, prose(3)),
        (3, None),
        (None, prose(4)),
    ]
    duplicate_rows = [
        (1, text),
        (None, text),
        (4, text.upper()),
        (5, replace_words(text, [7, 90])),
        (6, " "),
    ]
    docs = make_documents(spark, unique_rows + duplicate_rows)
    assert_rows(drop_near_duplicates(docs), collect_tuples(docs)[: len(unique_rows)])


def test_retained_texts_are_not_aggregated_or_shuffled(spark):
    docs = make_documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(2))])
    deduped = drop_near_duplicates(docs)
    assert "Aggregate" not in get_physical_plan(
        deduped
    ) and "hashpartitioning" not in get_physical_plan(deduped)
    assert_rows(deduped.select("doc_id"), [(1,), (3,)])


def test_recovers_from_loss_of_cached_blocks_and_shuffle_outputs(spark, monkeypatch):
    """Simulate executor loss by removing all cached blocks and shuffle outputs after every step."""
    variants = [
        replace_words(prose(1, 200), range(n, 200, 200 // n), f"v{n}x")
        for n in range(1, 9)
    ]
    rows = list(enumerate([prose(1, 200), *variants, prose(2), prose(2)]))
    docs = make_documents(spark, rows)
    jsc = spark.sparkContext._jsc
    evicted_rdd_ids = set()
    original_count = type(docs).count

    def count_then_evict(df):
        n_rows = original_count(df)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.add(rdd_id)
        return n_rows

    monkeypatch.setattr(type(docs), "count", count_then_evict)
    result = near_duplicate_classes(docs, crowded_above=2)
    assert evicted_rdd_ids
    assert_rows(result.drop("text_hash"), brute_force_clusters(rows))


def test_cached_tables_do_not_accumulate_during_search(spark, monkeypatch):
    rows = [(n, f"{prose(0, 80)} {prose(n, 40)}") for n in range(1, 21)]
    jsc = spark.sparkContext._jsc
    original_close = near_duplicates._DuplicateSearch.close
    n_cached = []
    n_before = len(jsc.getPersistentRDDs())

    def count_then_close(search):
        n_cached.append(len(jsc.getPersistentRDDs()) - n_before)
        original_close(search)

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "close", count_then_close)
    assert near_duplicate_classes(make_documents(spark, rows)).where(
        "kept"
    ).count() == len(rows)
    assert max(n_cached) <= 1


def test_connected_components_over_multiple_passes(spark):
    chain = [(n, n + 1) for n in range(-30, 30)]
    star = [(100, n) for n in range(101, 140)]
    labels = connected_components(
        frame(spark, "a bigint, b bigint", chain + star), 99, edges_per_task=20
    )
    members = {}
    for node, component in collect_tuples(labels.frame):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(-30, 31)],
        [*range(100, 140)],
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    *[st.lists(st.integers(0, 2), max_size=30)] * 2,
    st.integers(0, 12),
    st.integers(1, 9),
)
def test_banded_alignment_matches_full_edit_distance(a, b, band, columns_per_move):
    distance = edit_distance(a, b)
    with patch.object(alignment, "_COLUMNS_PER_MOVE", columns_per_move):
        actual = alignment.edit_distance_within(np.array(a), np.array(b), band)
    assert actual == (distance if distance <= band else None)
