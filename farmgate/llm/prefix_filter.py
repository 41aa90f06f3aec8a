"""Exact prefix filtering to find pairs of texts that may share a given fraction of their words.

Words are sorted in a global order, rarest first. At the first word a pair shares, both texts must
have enough words remaining (``left``) to reach the overlap their sizes require (Xiao, Wang, Lin and
Yu, 2008), so only a short prefix of each text needs to be indexed.

Any order gives exact results as long as all texts use it; frequencies only improve selectivity.
This avoids a join to look up word frequencies. Instead, every task receives the most frequent words
and a fixed-size hash table with approximate frequencies for the rest.

A family of similar texts has far more candidate pairs than members, so candidate pairs are never
materialized as rows. Texts are assigned to blocks of bounded size, and the index only identifies
the blocks in which a text has a candidate. The text is shuffled once to each and compared there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from farmgate.llm.words import lengths_to_offsets, concat_ranges, splitmix64
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import materialize

# The most frequent words and their ranks take 1 MB in total.
COMMON_WORDS = 1 << 16
# The hash table for the remaining words uses one byte per slot.
RARE_SLOTS = 1 << 21
# Each task holds two blocks in memory.
BAGS_PER_BLOCK = 1 << 10
WORDS_PER_BLOCK = 1 << 19
# Texts are probed in size bands that grow by this factor.
_SIZE_BAND = 1.1
# Bit signature of a text's remaining words, stored as four integers.
_TAIL_COLUMNS = [f"tail{n}" for n in range(4)]
_ENTRY_TYPE = pa.struct({name: pa.int64() for name in ("word", "left", *_TAIL_COLUMNS)})

LinkPredicate = Callable[[np.ndarray, np.ndarray], bool]


def find_overlapping_pairs(
    bags: DataFrame,
    threshold: float,
    is_link: LinkPredicate | None = None,
    family: Column | None = None,
) -> DataFrame:
    """Return pairs (a, b) from different classes sharing at least ``threshold`` of the larger bag.

    ``bags`` (node, component, class_size, words) is scanned several times. ``words`` holds a bag's
    distinct word hashes, and ``component`` identifies its class. Bags that are likely to overlap
    should have the same ``family``, which co-locates them in a few blocks without affecting results.

    If ``is_link`` is given, a pair must also satisfy that predicate on the ``sequence`` column.
    Each task then skips pairs whose classes it has already merged, so the result connects the same
    classes with far fewer pairs.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("class_size", "ascending"), ("component", "ascending")])
        pairs = np.fromiter(
            _find_pairs_in_tile(tile, threshold, is_link), (np.int64, 2)
        )
        return pa.table(
            {"a": tile["node"].take(pairs[:, 0]), "b": tile["node"].take(pairs[:, 1])}
        )

    prefixes = materialize(
        _extract_prefixes(
            _assign_blocks(bags, family), _build_word_order(bags), threshold
        )
    )
    return (
        _assign_tiles(prefixes, threshold)
        .join(bags, "node")
        .groupBy("block_a", "block")
        .applyInArrow(compare_tile, "a bigint, b bigint")
    )


def _assign_blocks(bags: DataFrame, family: Column | None) -> DataFrame:
    """Add a ``block`` column, hashing each family into as many blocks as its size requires."""
    with_family = bags.withColumn(
        "family", lit(0) if family is None else xxhash64(family)
    )
    blocks_needed = greatest(
        count("*") / BAGS_PER_BLOCK, F.sum(size("words")) / WORDS_PER_BLOCK
    )
    block_counts = broadcast_if_small(
        with_family.groupBy("family").agg(ceil(blocks_needed).alias("n_blocks"))
    )
    block = xxhash64("family", pmod(xxhash64("node"), "n_blocks"))
    return with_family.join(block_counts, "family").withColumn("block", block)


def _assign_tiles(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return (block_a, block, node, probes) for the nodes needed to compare each pair of blocks.

    Smaller classes probe larger ones. Candidates are first pruned by bag size, skipping bags whose
    sizes differ too much to match, then by the Hamming distance between their tail signatures. A
    single surviving candidate in a block is sufficient.
    """
    banded = prefixes.withColumn("band", floor(log(_SIZE_BAND, "size")))
    cell_keys = ["word", "band", "block"]
    cell_bounds = banded.groupBy(cell_keys).agg(
        F.min("size").alias("size"),
        F.max("left").alias("left"),
        F.max("rank").alias("rank"),
    )
    min_overlap = threshold * greatest("size_a", "size")
    can_link = (col("rank_a") < col("rank")) & (least("left_a", "left") >= min_overlap)
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"{name}_a"))) for name in _TAIL_COLUMNS
    )
    signature_filter = col("left_a") + col("left") - hamming_distance >= 2 * min_overlap
    same_cell = [col(f"probe.{name}") == col(f"entry.{name}") for name in cell_keys]
    probe_renames = {name: f"{name}_a" for name in prefixes.columns if name != "word"}
    hits = materialize(
        prefixes.withColumnsRenamed(probe_renames)
        .join(cell_bounds, "word")
        .where(can_link)
        .drop("size", "left", "rank")
        .alias("probe")
        .join(
            banded.alias("entry"), [*same_cell, can_link, signature_filter], "left_semi"
        )
        .select("node_a", "block_a", *cell_keys)
    )
    probed = hits.select("block_a", *cell_keys).distinct().join(banded, cell_keys)
    return (
        probed.select("block_a", "block", "node", lit(False).alias("probes"))
        .union(hits.select("block_a", "block", "node_a", lit(True)))
        .distinct()
    )


def _find_pairs_in_tile(
    tile: pa.Table, threshold: float, is_link: LinkPredicate | None
) -> Iterator[tuple[int, int]]:
    """Yield matching pairs of row indices from a tile sorted by ascending class size."""
    classes = tile["component"].to_numpy().copy()
    sequences = (
        [words.values.to_numpy() for words in tile["sequence"]] if is_link else []
    )
    for row, matches in _find_overlaps(tile, threshold):
        for other in matches[
            (matches > row) & (classes[matches] != classes[row])
        ].tolist():
            if not is_link:
                yield row, other
            elif classes[other] != classes[row] and is_link(
                sequences[row], sequences[other]
            ):
                classes[classes == classes[row]] = classes[other]
                yield row, other


def _find_overlaps(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the indexed rows that meet the overlap threshold, best first."""
    is_probe = tile["probes"].to_numpy()
    sizes = pc.list_value_length(tile["words"]).to_numpy()
    row_offsets = lengths_to_offsets(sizes)
    row_indices = np.repeat(np.arange(len(tile)), sizes)
    vocabulary, word_ids = np.unique(
        pc.list_flatten(tile["words"]).to_numpy(), return_inverse=True
    )
    is_indexed = ~is_probe[row_indices]
    postings = row_indices[is_indexed][np.argsort(word_ids[is_indexed])]
    doc_freqs = np.bincount(word_ids[is_indexed], minlength=len(vocabulary))
    posting_offsets = lengths_to_offsets(doc_freqs)
    is_in_all = doc_freqs == np.count_nonzero(~is_probe)
    for row in np.flatnonzero(is_probe).tolist():
        probe_words = word_ids[row_offsets[row] : row_offsets[row + 1]]
        selective_words = probe_words[~is_in_all[probe_words]]
        hit_rows = postings[
            concat_ranges(posting_offsets[selective_words], doc_freqs[selective_words])
        ]
        n_shared = (
            np.bincount(hit_rows, minlength=len(tile))
            + len(probe_words)
            - len(selective_words)
        )
        margin = n_shared - threshold * np.maximum(sizes, sizes[row])
        matches = np.flatnonzero(~is_probe & (margin >= 0))
        yield row, matches[np.argsort(-margin[matches])]


def _extract_prefixes(
    bags: DataFrame, word_order: _WordOrder, threshold: float
) -> DataFrame:
    """Return one row per word that could be the first its bag shares with another class."""
    rank = struct("class_size", "component").alias("rank")
    entries = word_order.prefix(col("words"), threshold)
    return bags.select(
        "node", "block", rank, size("words").alias("size"), inline(entries)
    )


def _build_word_order(bags: DataFrame) -> _WordOrder:
    shared_words = materialize(
        bags.select("component", "words")
        .mapInArrow(_count_words, "word bigint, n bigint, low bigint, high bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), (F.min("low") < F.max("high")).alias("contested"))
        .where("contested")
    )
    top_words = (
        shared_words.orderBy(desc("n"), "word")
        .limit(COMMON_WORDS)
        .select("word")
        .toArrow()
    )
    slots = (
        shared_words.groupBy(pmod("word", lit(RARE_SLOTS)).cast("int").alias("slot"))
        .agg(ceil(2 * log2(F.max("n"))).cast("tinyint").alias("level"))
        .toArrow()
    )
    freq_levels = np.zeros(RARE_SLOTS, np.int8)
    freq_levels[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return _WordOrder(top_words["word"].to_numpy(), freq_levels)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by word, yielding its bag count and its min and max class id."""
    for batch in batches:
        components = batch["component"].take(batch["words"].value_parent_indices())
        occurrences = pa.table({"word": batch["words"].flatten(), "of": components})
        aggregations = [("of", func) for func in ("count", "min", "max")]
        word_stats = occurrences.group_by("word", use_threads=False).aggregate(
            aggregations
        )
        renames = {"word": "word", "of_count": "n", "of_min": "low", "of_max": "high"}
        yield from word_stats.select(list(renames)).rename_columns(renames).to_batches()


class _WordOrder:
    """A global order of the words shared by multiple classes, small enough to send to every task."""

    def __init__(self, words_by_freq_desc: np.ndarray, freq_levels: np.ndarray) -> None:
        self._places = np.argsort(words_by_freq_desc)
        self._sorted = words_by_freq_desc[self._places]
        self._levels = freq_levels

    def prefix(self, words: Column, threshold: float) -> Column:
        """Return an array column with each bag's prefix index entries."""

        def build_entries(bag: pa.ListScalar) -> np.ndarray:
            ordered = self._commonest_first(bag.values.to_numpy())
            n_remaining = np.arange(1, len(ordered) + 1)
            return np.vstack([ordered, n_remaining, _tail_signatures(ordered)])[
                :, n_remaining >= threshold * len(bag)
            ]

        def build_prefixes(bags: pa.Array) -> pa.Array:
            bag_entries = list(map(build_entries, bags))
            flat = pa.StructArray.from_arrays(
                list(np.hstack(bag_entries)), fields=list(_ENTRY_TYPE)
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets([entries.shape[1] for entries in bag_entries]), flat
            )

        return arrow_udf(build_prefixes, from_arrow_type(pa.list_(_ENTRY_TYPE)))(words)

    def _commonest_first(self, words: np.ndarray) -> np.ndarray:
        """Sort by descending frequency, dropping words in empty slots (unique to one class)."""
        freq_levels = self._levels[words % len(self._levels)]
        words = words[freq_levels > 0]
        freq_levels = freq_levels[freq_levels > 0]
        ranks = self._places_of(words)
        return words[np.lexsort((words, -freq_levels, ranks, ranks < 0))]

    def _places_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's frequency rank, or -1 if it is not among the most frequent words."""
        if not len(self._sorted):
            return np.full(len(words), -1)
        indices = np.minimum(self._sorted.searchsorted(words), len(self._sorted) - 1)
        return np.where(self._sorted[indices] == words, self._places[indices], -1)


def _tail_signatures(words: np.ndarray) -> np.ndarray:
    """Return the cumulative XOR signature at each position, where every word flips one bit."""
    part, bit = np.divmod(
        splitmix64(words.view(np.uint64)) % (64 * len(_TAIL_COLUMNS)), 64
    )
    masks = np.zeros((len(_TAIL_COLUMNS), len(words)), np.uint64)
    masks[part, np.arange(len(words))] = 1 << bit
    return np.bitwise_xor.accumulate(masks, axis=1).view(np.int64)
