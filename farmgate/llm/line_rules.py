"""Line-level cleaning rules and document-level quality filtering.

Lines such as menus and notices are removed so that otherwise good articles can be retained. Pages
made up mostly of such lines are rejected. Nothing in this module requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from farmgate.llm.corpus import select_id_and_text
from farmgate.llm.words import ASCII_WHITESPACE, Words, chunk_by_bytes

SYMBOLS = "#*$%&|<>"
SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*(?:\s|$)|[。！？]"""
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/]\s"
# Navigation labels, matched against the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "share",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
)
# Regex patterns; a line must match at least one to count as a notice.
NOTICE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "under the .{1,40} licen[cs]e",
    "©",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "our newsletter",
    "click here",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
# Prefixes of words that are typical of notices.
NOTICE_STEMS = (
    """copyright right reserved licen trademark reproduc distribut transmit publi
    permission permit prohibit written prior authori warrant liab complian version attribution
    commons apache gnu cookie privacy polic terms condition consent accept agree continu
    site website brows experience personali analy traffic advertis javascript enable
    subscri newsletter email inbox click lorem ipsum dolor amet
    rechte vorbehalten urheber droits réservés derechos reservados""".split()
)
_MIN_NOTICE_RATIO = 0.3
_MAX_CREDIT_LENGTH = 80
_CHARS_PER_MENU_ENTRY = 30
_MIN_ALL_CAPS_CHARS = 20
_MAX_SYMBOL_RATIO = 0.1


def is_navigation(line: Column) -> Column:
    """Flag navigation labels and lists of short entries separated by pipes, arrows or bullets."""
    n_separators = regexp_count(line, lit(MENU_SEPARATOR_PATTERN))
    is_menu = n_separators + 1 >= greatest(length(line) / _CHARS_PER_MENU_ENTRY, lit(3))
    is_nav_label = line.rlike(rf"(?iU)\A\W*(?:{'|'.join(MENU_ENTRIES)})\W*\z")
    return is_menu | ((length(line) <= _CHARS_PER_MENU_ENTRY) & is_nav_label)


def is_boilerplate(line: Column) -> Column:
    """Flag legal or technical notices.

    A notice phrase is required but not sufficient: the line must also have a high proportion of
    notice vocabulary or be a short copyright line.
    """
    phrase_pattern = "(?iU)" + "|".join(NOTICE_PHRASES)
    remainder = regexp_replace(
        line, rf"{phrase_pattern}|\b(?:{'|'.join(NOTICE_STEMS)})\w*", ""
    )
    n_remaining, n_letters = (
        regexp_count(text, lit(r"\p{L}")) for text in (remainder, line)
    )
    is_copyright = line.rlike(r"\A\s*©") & (length(line) <= _MAX_CREDIT_LENGTH)
    return line.rlike(phrase_pattern) & (
        is_copyright | (n_remaining <= (1 - _MIN_NOTICE_RATIO) * n_letters)
    )


def is_symbol_heavy(line: Column) -> Column:
    """Flag lines in which more than 10% of the characters are markup or currency symbols."""
    return regexp_count(line, lit(f"[{SYMBOLS}]")) > _MAX_SYMBOL_RATIO * length(line)


def is_shouting(line: Column) -> Column:
    """Flag all-uppercase lines of at least ``_MIN_ALL_CAPS_CHARS`` characters."""
    is_all_caps = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}{2}")
    return (length(line) >= _MIN_ALL_CAPS_CHARS) & is_all_caps


def is_unpunctuated(line: Column) -> Column:
    """Flag lines with no sentence-ending punctuation. A sentence ending mid-line is enough to pass."""
    return ~line.rlike(SENTENCE_END_PATTERN)


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "symbols": is_symbol_heavy,
    "shouting": is_shouting,
    "unpunctuated": is_unpunctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove lines that fail a rule and check the quality of each row of ``docs`` (doc_id, text).

    Returns doc_id and these metrics, computed on the input text:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once;
    - ``base_failed``: true if there are fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of them are in repeated trigrams.

    Also returns the cleaned ``text``, ``removed_lines`` (zero-based line index, first failed rule),
    ``lost_share`` (fraction of characters removed), and ``kept``, true if the base checks pass and
    ``lost_share`` is at most ``max_lost_share``. Blank lines are preserved. A null text is treated
    as empty and so is never kept. Each row is evaluated independently and in full, regardless of
    its id or length. Other columns are ignored, and empty input produces empty output.
    """
    n_words = col("counts.n_words")
    lost_share = col("lost_share")
    too_repetitive = 100 * col("counts.n_repeat_words") > max_repeat_percent * n_words
    retained_share = coalesce(try_divide(length("cleaned"), length("text")), lit(1.0))
    n_dup_lines = size("worded") - size(array_distinct("worded"))
    failures = F.filter("verdicts", lambda result: result["rule"].isNotNull())

    def evaluate_line(line: Column, index: Column) -> Column:
        failed_rule = coalesce(
            *(when(rule(line), name) for name, rule in rules.items())
        )
        return struct(
            index.alias("line"), when(_has_word(line), failed_rule).alias("rule")
        )

    def passes_rules(_line: Column, index: Column) -> Column:
        return col("verdicts")[index]["rule"].isNull()

    return (
        select_id_and_text(docs)
        .withColumns(
            {"counts": _word_counts(col("text")), "lines": split("text", "\n")}
        )
        .withColumn("worded", F.filter("lines", _has_word))
        .withColumn("verdicts", transform("lines", evaluate_line))
        .withColumn("cleaned", array_join(F.filter("lines", passes_rules), "\n"))
        .withColumn("lost_share", 1 - retained_share)
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .select(
            "doc_id",
            "counts.n_words",
            "counts.word_chars",
            "counts.n_symbols",
            n_dup_lines.cast("bigint").alias("n_dup_lines"),
            "counts.n_repeat_words",
            "base_failed",
            (~col("base_failed") & (lost_share <= max_lost_share)).alias("kept"),
            "lost_share",
            failures.alias("removed_lines"),
            col("cleaned").alias("text"),
        )
    )


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{ASCII_WHITESPACE}]")


def _word_counts(text: Column) -> Column:
    field_names = ("n_words", "word_chars", "n_symbols", "n_repeat_words")

    def compute_chunk_counts(texts: pa.Array) -> list[np.ndarray]:
        words = Words(texts)
        n_whitespace = np.diff(words.offsets) - words.per_text(
            words.ends - words.starts
        )
        symbol_positions = np.flatnonzero(
            np.isin(words.data, list(SYMBOLS.encode()), kind="sort")
        )
        return [
            words.counts,
            pc.utf8_length(texts).to_numpy() - n_whitespace,
            np.diff(np.searchsorted(symbol_positions, words.offsets)),
            words.per_text(words.in_repeated_windows(3)),
        ]

    def compute_batch_counts(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [compute_chunk_counts(texts[chunk]) for chunk in chunk_by_bytes(texts)]
        )
        return pa.StructArray.from_arrays(list(counts), field_names)

    return arrow_udf(
        compute_batch_counts, ", ".join(f"{name} bigint" for name in field_names)
    )(text)
