"""A DataFrame-backed Bloom filter for prefiltering a large table before a shuffle join.

Each key sets a few bits in one 64-bit word (Putze, Sanders and Singler, 2007), so the filter is
built with an aggregation and probed with one lookup in a broadcast join, both in generated code.
It uses 1.5 bytes per key, compared with about 40 for a broadcast hash table of the key hashes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from farmgate.scaling.scratch import MaterializedResult, materialize

WORDS_PER_PAGE = 512
# Caps each broadcast at 128 MB. A larger filter is applied in multiple passes.
PAGES_PER_PASS = 32_768
# Each pass rescans the table's keys. Beyond this limit, use fewer bits per key instead.
MAX_PASSES = 8

# These give false positive rates of about 1% and 17%, respectively.
_BITS_PER_KEY = 12
_MIN_BITS_PER_KEY = 4


def apply_bloom_filter(
    table: DataFrame, batch: MaterializedResult, key_hash: Column
) -> DataFrame:
    """Return rows of ``table`` whose 64-bit ``key_hash`` is in ``batch``, plus false positives.

    The filter is effective up to two billion keys. For larger batches, all rows are returned.
    """
    page_bits = 64 * WORDS_PER_PAGE
    n_keys = max(batch.n_rows, 1)
    n_pages = min(
        math.ceil(n_keys * _BITS_PER_KEY / page_bits), MAX_PASSES * PAGES_PER_PASS
    )
    bits_per_key = min(n_pages * page_bits // n_keys, _BITS_PER_KEY)
    if bits_per_key < _MIN_BITS_PER_KEY:
        return table
    page, slot, mask = _places(key_hash, n_pages, n_bits=bits_per_key // 2)
    pages = materialize(
        _build_filter_pages(batch.frame.select(page, slot, mask), n_pages)
    )
    might_contain = (col("_page") == page) & (
        col("_words")[slot].bitwiseAND(mask) == mask
    )

    def probe_pages(start: int) -> DataFrame:
        page_chunk = pages.where(
            col("_page").between(start, start + PAGES_PER_PASS - 1)
        )
        return table.join(broadcast(page_chunk), might_contain, "left_semi")

    if n_pages <= PAGES_PER_PASS:
        return probe_pages(0)
    pass_results = (
        materialize(probe_pages(start)) for start in range(0, n_pages, PAGES_PER_PASS)
    )
    return reduce(DataFrame.union, pass_results)


def _places(
    key_hash: Column, n_pages: int, n_bits: int
) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index within the page, and bit mask."""
    secondary_hash = xxhash64(key_hash)
    one = lit(1).cast("bigint")

    def extract_index(i: int, n_values: int) -> Column:
        return pmod(shiftright(secondary_hash, 6 * i), lit(n_values)).cast("int")

    bits = (
        call_function("shiftleft", one, extract_index(i, 64)) for i in range(n_bits)
    )
    page = pmod(key_hash, lit(n_pages))
    return page, extract_index(n_bits, WORDS_PER_PAGE), reduce(Column.bitwiseOR, bits)


def _build_filter_pages(key_masks: DataFrame, n_pages: int) -> DataFrame:
    """Aggregate (page, slot, mask) rows into (_page, _words). Unused words are zero."""
    slots = explode(sequence(lit(0), lit(WORDS_PER_PAGE - 1)))
    zeros = key_masks.sparkSession.range(n_pages).select("id", slots, lit(0))
    return (
        key_masks.toDF("_page", "slot", "mask")
        .union(zeros)
        .repartition("_page")
        .groupBy("_page", "slot")
        .agg(bit_or("mask").alias("word"))
        .groupBy("_page")
        .agg(sort_array(collect_list(struct("slot", "word")))["word"].alias("_words"))
    )
