"""Tests for the token store, using the tokenizer's per-text encoding as the reference."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farmgate.llm import encoding, queries
from farmgate.llm.elias_fano import EliasFano
from farmgate.llm.encoding import BatchEncoder
from farmgate.llm.token_store import (
    TokenShard,
    read_tokens,
    tokenizer_file,
    write_tokens,
)
from tests.compare import assert_rows
from tests.llm.samples import make_documents, prose

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u180e.,'!sta1éà漢ª",
    "'ll",
    "  ",
    "<|endoftext|>",
    " word",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stored_tokens_match_tokenizer(spark, corpus_dir, table, encode):
    docs = sorted(
        (n, encode(text) + [2]) for n, text in table("documents", "doc_id", "text")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    assert_rows(
        queries.stored_tokens(spark, corpus_dir),
        [
            (n, pos, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for (n, ids), pos in zip(docs, starts)
        ],
    )


def test_store_handles_edge_case_ids_wide_tokens_and_orphan_files(
    spark, tmp_path, encode
):
    rows = [
        (-(2**63), "lowest"),
        (5, "twice"),
        (5, "twice"),
        (2**63 - 1, None),
        (None, "no id"),
    ]
    store_dir, end_id = tmp_path / "the store", 70_000
    docs = make_documents(spark, rows[::-1])
    write_tokens(docs, str(store_dir), tokenizer_file(queries.TOKENIZER), end_id)
    first_shard = min(store_dir.glob("*.bin"))
    # Simulate a partial file left by a failed task attempt.
    (store_dir / "shard-000000-lost.bin").write_bytes(b"cut off")

    stored = read_tokens(spark, str(store_dir)).orderBy("start").collect()
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored] == [
        (doc_id, [*encode(text), end_id]) for doc_id, text in rows
    ]
    uri = first_shard.with_suffix("").as_uri()
    assert TokenShard(uri)[0].tolist() == [*encode("lowest"), end_id]
    first_shard.write_bytes(b"")
    with pytest.raises(ValueError, match="length"):
        TokenShard(uri)


def test_encoder_returns_same_ids_when_cache_is_full(encode, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 5000)
    encoder = BatchEncoder(tokenizer_file(queries.TOKENIZER).read_text("utf-8"))
    for text in map(prose, (1, 2, 3, 1, 3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    tokenizer_json = tokenizer_file(name).read_text("utf-8")
    encoder = BatchEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text()
        )
    )
    def check_batch(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected

    check_batch()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)), st.integers(1, 200))
def test_elias_fano_round_trip(values, n_repeats):
    values = sorted(values * n_repeats)
    buffer = io.BytesIO()
    EliasFano.encode(np.array(values, np.uint64)).write(buffer)
    sequence = EliasFano.read(io.BytesIO(buffer.getvalue()))
    assert sequence.select(0, len(values)).tolist() == values
    for start in range(0, len(values), 85):
        assert sequence.select(start, start + 1).tolist() == [values[start]]


def test_elias_fano_offsets_use_near_optimal_space():
    offsets = np.random.default_rng(0).integers(1, 2000, 10_000).cumsum()
    buffer = io.BytesIO()
    EliasFano.encode(offsets).write(buffer)
    assert 8 * buffer.tell() / len(offsets) < np.log2(offsets[-1] / len(offsets)) + 2.2
