"""Merkle manifest for a dataset: a single root digest and an inclusion proof for any row.

Rows are hashed into leaves. Each group's leaves are hashed, ``fanout`` siblings at a time, up to a
subroot, and the subroots are hashed the same way up to the root. The tree is stored as a
content-addressed graph: one record per internal node, mapping its digest to its child digests.

A leaf's *address* is its group's rank followed by its rank within the group, both in base
``fanout``. Each digit selects a child, so a proof is built by traversing from the root and
collecting the siblings at each level. Shared paths are traversed once for all requests, so the
root does not become a hot key, and no step collects more than ``fanout`` rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    flatten,
    get,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from farmgate.llm.corpus import unique_column_name
from farmgate.scaling.concurrency import run_concurrently
from farmgate.scaling.joins import with_broadcast_hint
from farmgate.scaling.numbering import add_row_numbers
from farmgate.scaling.scratch import materialize, store
from farmgate.session import eager_shuffle_cleanup
from farmgate.sources.tables import empty_dataframe

_RECORD_SCHEMA = "digest string, children array<string>"
_PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class MerkleLayout:
    """The ``fields`` hashed into each leaf, and how leaves are grouped, ordered and combined."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= 36:
            raise ValueError(
                "fanout must be from 2 to 36, so that one digit picks a child"
            )
        if not {self.key, self.group} <= set(self.fields):
            raise ValueError("a leaf must cover its own key and group")

    def leaf(self) -> Column:
        """Return a row's SHA-256, encoding fields as ``<UTF-8 bytes>:<value>`` or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        encoded = (concat(octet_length(v).cast("string"), lit(":"), v) for v in values)
        return _digest(*(coalesce(field, lit("-")) for field in encoded))


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree for one version of a dataset. All digests are lowercase hex strings.

    ``leaves`` has columns (key, leaf, address) and ``records`` has (digest, children). Subroots
    are ``subroot_depth`` levels below the root, and the deepest leaf is ``depth`` levels below it.
    """

    layout: MerkleLayout
    root: str | None
    subroot_depth: int
    depth: int
    leaves: DataFrame
    records: DataFrame

    @classmethod
    def build(cls, df: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
        """Build the manifest of ``df`` in a single scan, shuffling digests rather than full rows.

        Leaves are sorted by key and groups by their UTF-8 bytes, both ascending with nulls first.
        Ties on key are broken by leaf digest, and each duplicate row gets its own leaf. Null and
        empty fields hash differently, and text is never truncated. Other columns are ignored.
        A group's only leaf is also its subroot, and a single subroot is also the root. An empty
        table has a ``root`` of None.
        """
        spark = df.sparkSession
        # Prefix group names to reserve the empty string, which sorts first, for the null group.
        group = coalesce(concat(lit("+"), col(layout.group).cast("string")), lit(""))
        with eager_shuffle_cleanup(spark):
            hashed = df.select(group, layout.key, layout.leaf()).toDF(
                "group", "key", "leaf"
            )
            leaves, subroot_depth, depths = _assign_leaf_addresses(
                materialize(hashed), layout.fanout
            )
            depth = max(depths, default=0)
            nodes, levels = empty_dataframe(spark, "address string, digest string"), []
            for level in range(depth, -1, -1):
                if level in depths:
                    level_leaves = leaves.where(F.length("address") == level)
                    nodes = nodes.union(level_leaves.select("address", "leaf"))
                if level:
                    levels.append(materialize(_build_parent_nodes(nodes)))
                    nodes = levels[-1].select("address", "digest")
        root = nodes.agg(F.max("digest")).first()[0]
        records = (level.select("digest", "children") for level in levels)
        deduped = materialize(
            reduce(
                DataFrame.union, records, empty_dataframe(spark, _RECORD_SCHEMA)
            ).distinct()
        )
        return cls(layout, root, subroot_depth, depth, leaves, deduped)

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` to rows of ``leaves``, preserving any extra columns.

        A proof lists the siblings ``before`` and ``after`` each node on the path from the leaf to
        the root. Duplicate requests each get a proof. Both columns are null if a record on the
        path is missing or the address does not match a leaf.
        """
        join_key = unique_column_name(requests, "parent")
        parent_col = unique_column_name(requests, "found")
        parent_addresses = requests.select(
            _parent_address().alias("address")
        ).distinct()
        with eager_shuffle_cleanup(requests.sparkSession):
            visited = self._descend(parent_addresses)
        parents = visited.select(
            col("address").alias(join_key), struct("*").alias(parent_col)
        )
        parent = col(parent_col)
        address = col("address")
        index = conv(right(address, lit(1)), self.layout.fanout, 10).try_cast("int")
        matches_leaf = get(parent["children"], index) == col("leaf")
        is_root = (address == "") & (col("leaf") == lit(self.root))
        proof = reverse(
            array_append(parent["path"], _proof_segment(parent["children"], index))
        )
        proof_columns = {
            "subroot": when(
                is_root | matches_leaf, coalesce(parent["subroot"], "leaf")
            ),
            "proof": when(is_root, array().cast(_PROOF_TYPE)).when(matches_leaf, proof),
        }
        joined = requests.join(parents, _parent_address() == col(join_key), "left")
        return joined.withColumns(proof_columns).drop(join_key, parent_col)

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest, returning one row per leaf.

        In addition to the columns from ``prove``, ``folded_root`` is the root recomputed from the
        row of ``df`` with the leaf's key, and ``verified`` is whether it matches the manifest root.
        If several rows share a key, an unmodified one is preferred. ``folded_root`` is null for a
        leaf with no matching row.
        """
        hashed = materialize(
            df.select(self.layout.key, self.layout.leaf()).toDF("key", "leaf")
        )
        by_digest = hashed.select("leaf", col("leaf").alias("offered")).distinct()
        by_key = hashed.groupBy(struct("key").alias("boxed")).agg(
            F.min("leaf").alias("other")
        )
        requests = materialize(
            self.leaves.join(by_digest, "leaf", "left")
            .join(by_key, struct("key") == col("boxed"), "left")
            .select(
                "key", "leaf", "address", coalesce("offered", "other").alias("offered")
            )
        )
        computed_root = compute_root_from_proof(col("offered"), col("proof"))
        return (
            self.prove(requests)
            .withColumns(
                {"root": lit(self.root).cast("string"), "folded_root": computed_root}
            )
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("offered")
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows with no matching leaf: those added or modified since the build."""
        join_key = unique_column_name(df, "listed")
        leaf_digests = self.leaves.select(col("leaf").alias(join_key)).distinct()
        return df.join(leaf_digests, self.layout.leaf() == col(join_key), "left_anti")

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder, metadata last so a partial write cannot be loaded."""
        spark = self.leaves.sparkSession
        writes = {
            "leaves": lambda: self.leaves.write.parquet(f"{folder}/leaves"),
            "records": lambda: self.records.write.parquet(f"{folder}/records"),
        }
        run_concurrently(spark, writes)
        metadata = {
            "root": self.root,
            "subroot_depth": self.subroot_depth,
            "depth": self.depth,
        }
        metadata_json = lit(json.dumps(metadata | {"layout": asdict(self.layout)}))
        spark.range(1, numPartitions=1).select(metadata_json).write.text(
            f"{folder}/head"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written by ``save``."""
        metadata = json.loads(spark.read.text(f"{folder}/head").first()[0])
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in ("leaves", "records")
        }
        return cls(MerkleLayout(**metadata.pop("layout")), **metadata, **tables)

    def _descend(self, addresses: DataFrame) -> DataFrame:
        """Return (address, subroot, path, children) for these internal nodes and their ancestors.

        ``path`` holds the siblings at each level traversed, starting with the root's children.
        """
        lengths = sequence(lit(0), F.length("address"))
        prefixes = explode(transform(lengths, lambda length: left("address", length)))
        path_addresses = materialize(
            addresses.select(prefixes.alias("address")).distinct()
        )
        root_cols = {
            "address": lit(""),
            "subroot": lit(None).cast("string"),
            "path": array().cast(_PROOF_TYPE),
        }
        nodes = self.records.where(col("digest") == self.root).withColumns(root_cols)
        visited = []
        for level in range(max(self.depth, 1)):
            subroot = col("digest" if level == self.subroot_depth else "subroot").alias(
                "subroot"
            )
            visited.append(
                materialize(nodes.select("address", subroot, "path", "children"))
            )
            next_level = path_addresses.where(F.length("address") == level + 1)
            children = _explode_children(visited[-1], self.layout.fanout).join(
                next_level, "address", "left_semi"
            )
            nodes = children.join(self.records, "digest")
        return reduce(DataFrame.union, visited)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof. Returns null if either is null."""
    root = aggregate(
        proof, leaf, lambda acc, step: _digest(step["before"], acc, step["after"])
    )
    return when(leaf.isNotNull(), root)


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into one array of digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _assign_leaf_addresses(
    hashed: DataFrame, fanout: int
) -> tuple[DataFrame, int, set[int]]:
    """Return the leaves with their addresses, the subroot depth, and the set of leaf depths."""

    def tree_height(n_nodes: Column) -> Column:
        return when(n_nodes > 1, F.length(conv(n_nodes - 1, 10, fanout))).otherwise(0)

    def encode_rank(n_nodes: Column) -> Column:
        return lpad(conv(col("rank") - 1, 10, fanout), tree_height(n_nodes), "0")

    group_sizes = store(hashed.groupBy("group").agg(count("*").alias("size")))
    ranked = add_row_numbers(group_sizes.frame, [], ["group"], "rank")
    groups = store(
        ranked.select(
            "group", "size", encode_rank(lit(group_sizes.n_rows)).alias("prefix")
        ),
        subroot_depth=F.max(F.length("prefix")),
        depths=to_json(collect_set(F.length("prefix") + tree_height(col("size")))),
    )
    # Add a unique tiebreaker so that duplicate rows can also be ranked across multiple tasks.
    with_tiebreaker = hashed.withColumn("copy", monotonically_increasing_id())
    leaves = materialize(
        add_row_numbers(with_tiebreaker, ["group"], ["key", "leaf", "copy"], "rank")
        .join(with_broadcast_hint(groups), "group")
        .select(
            "key", "leaf", concat("prefix", encode_rank(col("size"))).alias("address")
        )
    )
    return (
        leaves,
        groups.metrics["subroot_depth"] or 0,
        set(json.loads(groups.metrics["depths"])),
    )


def _parent_address() -> Column:
    return left("address", F.length("address") - 1)


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    children = sort_array(collect_list(struct("address", "digest")))["digest"]
    parents = nodes.groupBy(_parent_address().alias("address")).agg(
        children.alias("children")
    )
    return parents.withColumn("digest", _digest(col("children")))


def _explode_children(nodes: DataFrame, fanout: int) -> DataFrame:
    return nodes.select("*", posexplode("children").alias("child", "digest")).select(
        concat("address", conv("child", 10, fanout)).alias("address"),
        "digest",
        "subroot",
        array_append("path", _proof_segment(col("children"), col("child"))).alias(
            "path"
        ),
    )


def _proof_segment(children: Column, child_index: Column) -> Column:
    return struct(
        F.slice(children, 1, child_index).alias("before"),
        F.slice(children, child_index + 2, size(children)).alias("after"),
    )
