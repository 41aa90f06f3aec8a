"""Tests for the vectorised word helpers against a pure Python reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farmgate.llm.words import Words
from tests.llm.samples import split_words

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\u00a0",
    "\x00",
    "a",
    "b",
    "é",
    "abcdefgh",
    "abcdefghi",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_counts_hashes_and_repeated_bigrams_match_reference(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    words_by_doc = [split_words(text) for text in texts]
    all_words = sum(words_by_doc, [])
    assert words.counts.tolist() == list(map(len, words_by_doc))
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )
    assert words.joined(np.ones(len(all_words), bool)).to_pylist() == list(
        map(" ".join, words_by_doc)
    )

    expected = []
    for doc_words in words_by_doc:
        bigrams = list(zip(doc_words, doc_words[1:]))
        repeat_starts = {
            n for n, bigram in enumerate(bigrams) if Counter(bigrams)[bigram] > 1
        }
        expected += [bool({n - 1, n} & repeat_starts) for n in range(len(doc_words))]
    assert words.in_repeated_windows(2).tolist() == expected
