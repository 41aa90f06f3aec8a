"""Test line deduplication against SQL, and the line index across inserts, deletes and a reload."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farmgate.llm import line_index, queries, queries_sql
from farmgate.llm.cuckoo import CuckooFilter, may_contain
from farmgate.llm.line_index import LineIndex, LineRule
from farmgate.scaling import joins
from farmgate.session import overridden
from tests.build import frame
from tests.compare import assert_matches_sql, assert_rows, collect_tuples
from tests.llm.samples import make_documents

RULE = LineRule(min_chars=2, min_documents=3)


def reference_deduplicate(docs, rule):
    """Return the expected (doc_id, n_lines, n_dropped, text) rows and the common line count."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    lines = {n: (text or "").split("\n") for n, text in docs}
    doc_ids_by_line = {}
    for n, doc_lines in lines.items():
        for line in doc_lines:
            doc_ids_by_line.setdefault(normalize(line), set()).add(n)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    retained = {
        n: [line for line in lines[n] if canonical_ids.get(normalize(line), n) == n]
        for n in lines
    }
    rows = [
        (n, len(lines[n]), len(lines[n]) - len(retained[n]), "\n".join(retained[n]))
        for n in lines
    ]
    return rows, len(canonical_ids)


def assert_deduplicates(spark, index, docs):
    expected, n_common = reference_deduplicate(docs, index.rule)
    assert_rows(index.deduplicate(make_documents(spark, docs)), expected)
    assert (
        sum(slot > 0 for _, slots in collect_tuples(index.filters) for slot in slots)
        == n_common
    )


def test_deduplicates_corpus_with_broadcast_disabled(spark, table, monkeypatch):
    monkeypatch.setattr(line_index, "_BROADCAST_MAX_SLOTS", -1)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    docs = table("documents", "doc_id", "text")
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_deduplicates(spark, LineIndex.build(make_documents(spark, docs)), docs)


def test_deduplicated_lines_match_sql(spark, corpus_dir):
    result_df = queries.deduplicated_lines(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries_sql.DEDUPLICATED_LINES)


def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_index, "_LINES_PER_SHARD", 10)
    randrange = random.Random(0).randrange
    docs = [
        (n, "\n".join(f"line {randrange(90)}" for _ in range(8))) for n in range(40)
    ]
    initial_index = LineIndex.build(make_documents(spark, docs[:10]), RULE)

    updated_index = initial_index.insert(make_documents(spark, docs[5:17])).insert(
        make_documents(spark, docs[15:])
    )
    assert initial_index.n_shards == 1 and updated_index.n_shards > 4
    updated_index.save(str(tmp_path))
    reloaded_index = LineIndex.load(spark, str(tmp_path))
    assert_deduplicates(spark, reloaded_index, docs)

    deleted_ids_df = frame(spark, "doc_id int", zip([*range(25, 45), 0, 0, None]))
    assert_deduplicates(spark, reloaded_index.delete(deleted_ids_df), docs[1:25])


def test_duplicate_and_null_ids_with_filters_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("farmgate.llm.line_index._BROADCAST_MAX_SLOTS", 0)
    cases = [
        ((1, "ab\nx\ncd"), "x\ncd"),
        ((1, "cd\n AB\nab"), "cd"),
        ((2, "ab\ncd\nx"), "cd\nx"),
        ((2, "ab\ncd\nx"), "cd\nx"),
        ((3, "ab\nx\nab"), "ab\nx\nab"),
        ((None, "cd\nab"), "cd"),
    ]
    docs_df = make_documents(spark, [row for row, _ in cases])
    result_df = LineIndex.build(docs_df, RULE).deduplicate(docs_df)
    assert_rows(
        result_df.select("doc_id", "text"),
        [(n, expected) for (n, _), expected in cases],
    )


def test_spark_lookup_finds_keys_in_python_cuckoo_filter(spark):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(4000)]
    cuckoo = CuckooFilter([0] * 1024)
    assert all(map(cuckoo.insert, keys[:920]))
    for key in keys[:400]:
        cuckoo.delete(key)
    with pytest.raises(KeyError):
        cuckoo.delete(keys[0])

    filter_df = frame(
        spark, "slots array<smallint>, keys array<bigint>", [(cuckoo.slots, keys)]
    )
    (matched_keys,) = filter_df.select(
        F.filter("keys", lambda key: may_contain(col("slots"), key))
    ).first()
    assert set(keys[400:920]) <= set(matched_keys) and len(matched_keys) <= 525
