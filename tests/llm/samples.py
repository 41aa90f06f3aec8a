"""Sample documents for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """block copies found high key kept line lines low n_words node rank row score size
    text_hash unit unwanted""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "no\u00a0break\u2003em\x1cseparator\x85next \x00 nul",
    "ÄÖÜ İß 漢字かな交じり文。 👩\u200d👩\u200d👧 é",
    "it's 'quoted'  <|endoftext|> x<|endoftext|>y ,.  a.b, 1.5,\u00a0 z \n\n \n end ",
    "x" * 70_000,
    "again " * 3000,
    "again " * 20,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words. Different seeds share no phrases."""
    choice = random.Random(seed).choice
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    lengths = (choice((1, 2, 3, 5)) for _ in range(n_words))
    words = ["".join(choice(syllables) for _ in range(length)) for length in lengths]
    return " ".join(
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""
    return frame(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
