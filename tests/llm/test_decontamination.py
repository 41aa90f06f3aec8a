"""Test the decontamination automaton against brute-force n-gram matching."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farmgate.llm import queries
from farmgate.llm.decontamination import (
    PassageMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.build import frame
from tests.compare import assert_rows, get_physical_plan, collect_tuples
from tests.llm.samples import make_documents, prose

# A tiny vocabulary makes overlapping, repeated and near-matching n-grams common.
SMALL_VOCAB_WORD_LISTS = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=24)


def normalized_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir, table):
    ngram_index = {}
    for item_id, text in table("benchmark", "item_id", "text"):
        words = normalized_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(str(item_id))

    def compute_overlap(text):
        words = normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        return (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        (n, *compute_overlap(text)) for n, text in table("documents", "doc_id", "text")
    ]
    assert_rows(result_df.drop("spans"), expected)
    assert {(row[2] > 0, row[-1]) for row in expected} == {(0, 0), (1, 0), (1, 1)}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(SMALL_VOCAB_WORD_LISTS, max_size=4),
    SMALL_VOCAB_WORD_LISTS,
    st.integers(1, 8),
)
def test_matcher_finds_all_ngrams_of_any_width(items, words, width):
    hit_positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(len(item), width)
        ngrams = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in range(len(words) - size + 1):
            if item and words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))

    matcher = PassageMatcher(
        [(str(n), " ".join(item)) for n, item in enumerate(items)], width
    )
    result = matcher.scan(" ".join(words).encode())
    assert {
        pos for first, end, *_ in result["spans"] for pos in range(first, end)
    } == hit_positions
    assert (result["n_hit"], result["item_ids"]) == (
        len(hit_positions),
        sorted(item_ids),
    )


def test_matches_thirteen_words_but_not_twelve_at_any_offset():
    item = prose(1, 60).split()
    matcher = PassageMatcher([("1", " ".join(item))], 13)
    for n_words, n_hit in ((12, 0), (13, 13)):
        for start in range(len(item) - n_words + 1):
            text = " ".join(["before", *item[start : start + n_words], "after"])
            assert matcher.scan(text.encode())["n_hit"] == n_hit


@pytest.mark.parametrize("max_bytes", [10_000, 30])
def test_spans_index_original_text_with_single_or_multiple_automata(spark, max_bytes):
    items = [
        (10, "Who wrote Faust?", "Göthe"),
        (9, "wrote faust, and", None),
        (None, "when", ""),
    ]
    benchmark_df = frame(
        spark, "item_id int, question string, answer string", items * 2
    )
    text = "🙂 É… so: WHO -- wrote\nFaust and why? Göthes göthe! When"
    docs_df = make_documents(spark, [(None, text)])
    fields = ["question", "answer"]
    (result,) = find_contamination(
        docs_df, benchmark_df, fields, max_bytes=max_bytes
    ).collect()
    assert (result.n_words, result.n_hit, result.item_ids) == (11, 6, ["10", "9"])
    passages = [text[span.start : span.end] for span in result.spans]
    assert passages == ["WHO -- wrote\nFaust and", "göthe! When"]


def test_multiple_automata_preserve_duplicate_rows_and_extra_columns(spark):
    items = [(n, prose(n, 20)) for n in range(6)]
    benchmark_df = frame(spark, "item_id bigint, text string", items)
    combined_text = " ".join(text for _, text in items)
    docs_df = make_documents(
        spark, [*items, (None, combined_text), (7, prose(7)), (8, None), (8, "")] * 2
    )
    single_pass_rows = collect_tuples(
        find_contamination(docs_df, benchmark_df).orderBy("doc_id")
    )
    multi_pass_df = find_contamination(docs_df, benchmark_df, max_bytes=300).orderBy(
        "doc_id"
    )
    assert collect_tuples(multi_pass_df) == single_pass_rows
    clean_rows = [row for row in collect_tuples(docs_df) if row[0] in (7, 8)]
    assert_rows(drop_contaminated(docs_df, benchmark_df, max_bytes=300), clean_rows)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = prose(1, 13)
    rows = [(1, f"{prose(2, 247)} {item}"), (1, f"{prose(2, 248)} {item}"), (2, None)]
    docs_df = make_documents(spark, rows)
    benchmark_df = frame(spark, "item_id bigint, text string", [(0, item)])
    assert_rows(drop_contaminated(docs_df, benchmark_df), collect_tuples(docs_df)[1:])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
