"""Tests for passage deduplication against brute-force SQL, and for count-min sketch error bounds."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from farmgate.llm import queries, queries_sql
from farmgate.llm.count_min import CountMin
from farmgate.llm.substrings import remove_repeated_passages
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.samples import make_documents, split_words


def test_matches_sql_reference(spark, corpus_dir):
    result = queries.deduplicated_passages(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries_sql.DEDUPLICATED_PASSAGES)


def test_matches_brute_force_without_reshuffling_text(spark):
    rng = random.Random(0)
    texts = (" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(200))
    rows = [(rng.randrange(150), text) for text in texts]
    rows += rows[:20] + rows[-1:] * 50
    first_ids, expected = {}, []
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - 5):
            if first_ids.setdefault(tuple(words[start : start + 6]), doc_id) < doc_id:
                removed.update(range(start, start + 6))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append((doc_id, len(words), len(removed), deduped_text))

    result = remove_repeated_passages(
        make_documents(spark, rows), 6, block_bytes=500, fan_in=4
    )
    assert not re.search(r"Exchange\nInput .*text#", get_physical_plan(result))
    assert_rows(result, expected)


@pytest.mark.parametrize("block_bytes, fan_in", [(8, 2), (8, 100), (1 << 20, 100)])
def test_removes_repeated_passages_within_and_across_blocks(spark, block_bytes, fan_in):
    expected_by_row = {
        (1, "a b c a b c"): "a b c a b c",
        (1, "a\tb\nc"): "a b c",
        (2, "x a b c d e"): "x d e",
        # "b c d" occurs in document 2's original text, but not in its deduplicated text.
        (3, "b c d y"): "y",
        (4, "A b c"): "A b c",
        (5, "a b"): "a b",
        (6, None): "",
        (None, "c d e z"): "z",
    }
    result = remove_repeated_passages(
        make_documents(spark, expected_by_row), 3, block_bytes, fan_in
    )
    assert_rows(
        result.select("doc_id", "text"),
        [(n, text) for (n, _), text in expected_by_row.items()],
    )


def sketch_parts(spark, sketch, keys_by_block):
    counts_by_block = [np.unique(keys, return_counts=True) for keys in keys_by_block]
    parts = pa.concat_tables(
        sketch.block_parts(n, *key_counts)
        for n, key_counts in enumerate(counts_by_block)
    )
    return spark.createDataFrame(parts)


@pytest.mark.parametrize("max_fan", [3, 256])
def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark, max_fan):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 50_000, np.uint64)
    blocks = np.split(
        rng.permutation(np.concatenate([keys, keys[:5000], keys[[0] * 1000]])), 20
    )
    sketch = CountMin.sized(len(keys), len(blocks), max_fan)
    results = sketch.answers(sketch_parts(spark, sketch, blocks)).toArrow()

    sources = results["source"].to_numpy()
    flags = [
        sketch.may_repeat(block, results.filter(sources == n))
        for n, block in enumerate(blocks)
    ]
    is_duplicate = np.isin(blocks, keys[:5000])
    assert (
        np.array(flags)[is_duplicate].all()
        and np.array(flags)[~is_duplicate].mean() < 0.03
    )


@pytest.mark.parametrize("n_blocks", [1000, 25_000_000])
def test_parts_per_block_are_bounded_regardless_of_block_count(n_blocks):
    keys = np.random.default_rng(1).integers(0, 2**64, 500_000, np.uint64)
    sketch = CountMin.sized(len(keys) * n_blocks, n_blocks, 256)
    parts = sketch.block_parts(0, keys, np.ones(len(keys)))
    assert len(parts) <= 256 and parts.nbytes < 8 * len(keys) and sketch.n_levels <= 4
