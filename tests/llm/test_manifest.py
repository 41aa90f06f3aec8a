"""Tests for the Merkle manifest against a pure-Python reference, using synthetic documents."""

import dataclasses
import hashlib
from itertools import batched

import pytest
from pyspark.sql.functions import col, isnull, lit

from farmgate.llm.manifest import (
    MerkleLayout,
    Manifest,
    compute_root_from_proof,
    flatten_proof,
)
from farmgate.scaling import joins
from farmgate.session import overridden
from tests.compare import assert_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id=None, text=None, lang=None, source=None, n_chars=None):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def build_merkle_tree(nodes, fanout):
    """Return the root and each input node's path, as one (sibling group, index) per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for path, pos in zip(paths, positions):
            path.append((groups[pos // fanout], pos % fanout))
        nodes, positions = [sha256_hex(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], paths


def reference_proofs(rows, fanout=8):
    """Return the expected (doc_id, leaf, subroot, root, path) for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], hash_leaf(*row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [
        build_merkle_tree([leaf for *_, leaf in group], fanout) for group in groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, leaf, subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for (_, doc_id, leaf), path in zip(group, paths)
    ]


def sibling_hashes(path):
    return [node for group, pos in path for node in group[:pos] + group[pos + 1 :]]


def assert_proofs(manifest, rows):
    proofs = manifest.prove(manifest.leaves)
    root = compute_root_from_proof(col("leaf"), col("proof"))
    actual = proofs.select("key", "leaf", "subroot", root, flatten_proof(col("proof")))
    expected = reference_proofs(rows, manifest.layout.fanout)
    assert_rows(actual, [(*fields, sibling_hashes(path)) for *fields, path in expected])
    assert manifest.root == expected[0][3]


# Ten groups need two levels above the subroots. U+FF5E sorts before the emoji in UTF-8, not UTF-16.
GROUP_SIZES = {
    None: 9,
    "": 1,
    "en": 65,
    "de": 64,
    "é": 8,
    "Z": 2,
    "～": 1,
    "😀": 3,
    "a": 1,
    "b": 7,
}
ROWS = [
    (
        7 * n - 100,
        EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
        lang,
        ("s", None)[n % 2],
        n or None,
    )
    for n, lang in enumerate(
        lang for lang, size in GROUP_SIZES.items() for _ in range(size)
    )
]


@pytest.fixture(scope="module")
def manifest(spark):
    return Manifest.build(make_documents(spark, ROWS[::-1]))


def test_proofs_match_reference_tree(manifest):
    assert_proofs(manifest, ROWS)


def test_handles_null_keys_ties_and_duplicates_without_broadcast(spark, monkeypatch):
    rows = [(1, "same", "en")] * 30 + [
        (1, "other", "en"),
        (None, "x", "en"),
        (None, None, None),
    ]
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        manifest = Manifest.build(make_documents(spark, rows), MerkleLayout(fanout=12))
        assert_proofs(manifest, rows)
    assert (
        manifest.records.count() == manifest.records.select("digest").distinct().count()
    )


@pytest.mark.parametrize("langs", [["en"], ["en", "en"], ["en", "de"]])
def test_single_leaves_and_subroots_are_not_rehashed(spark, langs):
    rows = [(n, "text", lang) for n, lang in enumerate(langs)]
    assert_proofs(Manifest.build(make_documents(spark, rows)), rows)


def test_empty_table_has_no_root(spark):
    empty = Manifest.build(make_documents(spark, []))
    assert (
        empty.root is None
        and empty.audit(make_documents(spark, ROWS[:1])).collect() == []
    )


def test_saved_manifest_detects_modified_missing_and_added_rows(
    spark, manifest, tmp_path
):
    manifest.save(str(tmp_path / "v1"))
    loaded = Manifest.load(spark, str(tmp_path / "v1"))
    modified = (ROWS[0][0], "", *ROWS[0][2:])
    added = (5000, "new", "en")
    same_id_row = (ROWS[2][0], "shares its id with an intact row")
    docs = make_documents(spark, [modified, *ROWS[2:], added, same_id_row])

    audit = collect_tuples(
        loaded.audit(docs).select("key", "verified", isnull("folded_root"))
    )
    assert len(audit) == len(ROWS)
    assert sorted(row for row in audit if not row[1]) == [
        (-100, False, False),
        (-93, False, True),
    ]
    assert_rows(
        loaded.unlisted(docs).select("doc_id"),
        [modified[:1], added[:1], same_id_row[:1]],
    )


def test_proof_requires_only_records_on_its_path(manifest):
    doc_id, _, _, root, path = reference_proofs(ROWS)[100]
    path_records = manifest.records.where(
        col("digest").isin([sha256_hex(*group) for group, _ in path])
    )
    requests = manifest.leaves.where(col("key").isin(doc_id, ROWS[0][0]))
    requests = requests.union(requests).withColumns({"parent": lit(1), "found": lit(2)})
    proofs = dataclasses.replace(manifest, records=path_records).prove(requests)
    assert_rows(
        proofs.select(
            "key", "parent", "found", compute_root_from_proof(col("leaf"), col("proof"))
        ),
        [(doc_id, 1, 2, root), (ROWS[0][0], 1, 2, None)] * 2,
    )
