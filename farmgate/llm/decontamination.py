"""Benchmark decontamination using an Aho-Corasick automaton.

Texts are tokenized into words (runs of ASCII letters, ASCII digits and non-ASCII characters), with
A-Z lowercased. The benchmark items share one automaton, so each document is scanned once regardless
of the item count. Matches are expanded to full n-gram windows, verified by exact comparison and
mapped back to code point offsets in the original text. The scan itself requires no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from farmgate.llm.corpus import text_or_empty, unique_column_name
from farmgate.scaling.joins import broadcast_if_small

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# An automaton and its windows use roughly 80 times as much memory as the raw items.
MAX_BYTES_PER_AUTOMATON = 4 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_bytes: int = MAX_BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Report the overlap between each row of ``docs`` (doc_id, text) and ``benchmark``.

    Each of an item's ``fields`` (e.g. question and answer) is split into sliding windows of
    ``window_size`` words; a shorter field is a single window. Returns doc_id, ``n_words``,
    ``n_hit`` (words covered by any matching window), the matched ``item_ids`` as sorted strings,
    the merged match ``spans`` in words and code points (zero-based, end-exclusive), and
    ``contaminated``, true if matches exist and cover at least ``min_hit_percent`` of the words.

    The benchmark size is computed eagerly. Above ``max_bytes``, it is partitioned across several
    automata, each costing one pass, with the same result; raise the limit if worker memory allows.
    Between passes, the texts are shuffled only if the matches are too large to broadcast.

    Null texts are treated as empty in both inputs. An item with a null id still matches but is not
    listed. Duplicate items count once. Each document is scanned independently and in full,
    regardless of its id or length. Other columns are ignored. Empty ``docs`` produces no rows, and
    an empty benchmark produces no matches.
    """
    texts = docs.select("doc_id", "text")
    return _with_matches(
        texts, "found", benchmark, fields, window_size, max_bytes
    ).select(
        "doc_id",
        "found.*",
        _is_contaminated(col("found"), min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_bytes: int = MAX_BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "found")
    scanned = _with_matches(
        docs, matches_col, benchmark, fields, window_size, max_bytes
    )
    return scanned.where(~_is_contaminated(col(matches_col), min_hit_percent)).drop(
        matches_col
    )


def _is_contaminated(matches: Column, min_hit_percent: int) -> Column:
    return (matches["n_hit"] > 0) & (
        100 * matches["n_hit"] >= min_hit_percent * matches["n_words"]
    )


def _with_matches(
    docs: DataFrame,
    matches_col: str,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_size: int,
    max_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(text_or_empty, fields))).alias("text"),
    ).distinct()
    (n_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    n_passes = math.ceil((n_bytes or 1) / max_bytes)
    scanned = docs.withColumn(
        matches_col, lit(None).cast(from_arrow_type(_MATCHES_TYPE))
    )
    for pass_index in range(n_passes):
        bucket = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_index
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"items": [*map(tuple, bucket.collect())]}
        )
        previous = (
            _materialize_and_join_matches(docs, scanned, matches_col)
            if pass_index
            else scanned
        )
        scanned = previous.withColumn(
            matches_col,
            _scan(broadcast, window_size, text_or_empty(), col(matches_col)),
        )
    return scanned


def _materialize_and_join_matches(
    docs: DataFrame, scanned: DataFrame, matches_col: str
) -> DataFrame:
    """Materialize a pass's matches and join them to ``docs``.

    This ensures a worker holds only one automaton at a time. Results are written once per distinct
    matching text; the texts themselves are never written.
    """
    join_key = unique_column_name(scanned, "digest")
    digest = sha2(text_or_empty(), 256)
    # A row filter would be pushed down below the scan and evaluate the UDF a second time.
    nonempty_matches = explode(
        F.filter(array(matches_col), lambda matches: matches["n_hit"] > 0)
    )
    hits = scanned.select(
        digest.alias(join_key), nonempty_matches.alias(matches_col)
    ).distinct()
    return docs.join(broadcast_if_small(hits), digest == col(join_key), "left").drop(
        join_key
    )


def _scan(
    broadcast: Broadcast, window_size: int, text: Column, previous_matches: Column
) -> Column:
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Cache the automaton in the broadcast value, which each worker reuses across tasks.
        if "matcher" not in broadcast.value:
            broadcast.value["matcher"] = PassageMatcher(
                broadcast.value["items"], window_size
            )
        matcher = broadcast.value["matcher"]
        for texts, previous_results in batches:
            rows = zip(texts.cast(pa.large_binary()), previous_results.to_pylist())
            yield pa.array(
                [matcher.scan(text.as_py(), matches) for text, matches in rows],
                _MATCHES_TYPE,
            )

    return arrow_udf(scan_batches, from_arrow_type(_MATCHES_TYPE))(
        text, previous_matches
    )


class PassageMatcher:
    """Aho-Corasick matcher built from (item_id, text) pairs.

    Using the overlapping windows as patterns would store each word ``window_size`` times. Instead,
    items are split into non-overlapping anchors of half a window, which store each word once;
    every window contains a complete anchor. An item shorter than a window is a single pattern.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, str]], window_size: int
    ) -> None:
        self._width = window_size
        self._anchor_words = (window_size + 1) // 2
        self._owners: dict[bytes, list[str | None]] = defaultdict(list)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_id, text in items:
            if words := text.encode().translate(_NORMALIZATION_TABLE).split():
                self._add(item_id, words)
        self._automaton.make_automaton()

    def scan(self, text_bytes: bytes, previous_matches: dict | None = None) -> dict:
        """Return the matches in a UTF-8 text, merged with ``previous_matches`` from prior passes."""
        normalized = text_bytes.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        hits, windows = [], set()
        for start, end in self._candidates(words):
            if (window := b" ".join(words[start:end])) in self._owners:
                hits.append((start, end))
                windows.add(window)
        item_ids = set().union(*(self._owners[window] for window in windows)) - {None}
        if previous_matches:
            hits += [
                (span["first_word"], span["end_word"])
                for span in previous_matches["spans"]
            ]
            item_ids.update(previous_matches["item_ids"])
        word_spans = _merge_hits(hits)
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in word_spans),
            "item_ids": sorted(item_ids),
            "spans": _to_code_point_spans(normalized, word_spans) if word_spans else [],
        }

    def _add(self, item_id: str | None, words: list[bytes]) -> None:
        for start in range(max(len(words) - self._width, 0) + 1):
            self._owners[b" ".join(words[start : start + self._width])].append(item_id)
        n_words = len(words) if len(words) < self._width else self._anchor_words
        for start in range(0, len(words) - n_words + 1, n_words):
            self._automaton.add_word(
                _join_words(words[start : start + n_words]), n_words
            )

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield word ranges for pattern matches and the distinct windows around matched anchors."""
        normalized = _join_words(words)
        end_word = previous_end = next_start = 0
        for end, n_words in self._automaton.iter(normalized) if self._automaton else ():
            end_word += normalized.count(" ", previous_end, end)
            previous_end = end
            yield end_word - n_words, end_word
            if n_words == self._anchor_words:
                last_start = min(end_word - n_words, len(words) - self._width)
                for start in range(
                    max(end_word - self._width, next_start), last_start + 1
                ):
                    yield start, start + self._width
                next_start = max(next_start, last_start + 1)


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with spaces, decoding one character per byte as the automaton needs str."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merge_hits(hits: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _to_code_point_spans(
    normalized: bytes, word_spans: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Add code point offsets in the original text to each word span.

    Normalization preserves byte positions, so each UTF-8 lead byte maps to one original code point.
    """
    data = np.frombuffer(normalized, np.uint8)
    in_word = data[data & 0xC0 != 0x80] != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return [
        (start, end, boundaries[2 * start], boundaries[2 * end - 1])
        for start, end in word_spans
    ]
