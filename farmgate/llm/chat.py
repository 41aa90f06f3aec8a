"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history on each request stores an n-turn conversation up to n times.
Each turn is hashed with its position, and the cumulative XOR of those hashes identifies every
prefix. A conversation whose full hash matches a proper prefix of another is removed with an
anti-join. Deduplication uses only the hashes; the text is shuffled once, for rendering.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from farmgate.llm.corpus import text_or_empty
from farmgate.scaling.joins import with_broadcast_hint
from farmgate.scaling.numbering import add_row_numbers
from farmgate.scaling.scratch import materialize, store

# The two halves of a 128-bit hash.
_HASH_COLUMNS = ("high", "low")
_TURN_KEY = ("conv_id", "turn", "role", *_HASH_COLUMNS)
_NULL_TURN_SENTINEL = 2**63 - 1


class ChatTemplate(NamedTuple):
    """Turn format: ``start + role + separator + text + end + gap``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (conv_id, turn, role, text).

    Returns one row per conversation that is not a prefix of another: conv_id, ``n_turns``,
    ``n_copies`` (exact duplicates keep the smallest conv_id), ``text`` and ``trained_spans``.
    Spans are zero-based, end-exclusive code point ranges covering the trained role's messages and
    their end markers. Long conversations are hashed and rendered in parts of ``turns_per_part``
    turns, which are concatenated only after rendering.

    Turn numbers are used only for ordering. Null turns sort last, and ties are broken by role,
    then text hash. Duplicate rows count once. Null text becomes empty, a null role becomes
    ``unknown``, and rows with a null conv_id are dropped. Template markers in a role or text are
    escaped with a space after their first character, so a message cannot inject a turn.
    Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    hashed = _hash_turns(turns)
    numbered = materialize(_number_turns(hashed, turns_per_part))
    parts = materialize(
        numbered.groupBy("conv_id", "part").agg(
            count("*").alias("n_turns"),
            *(bit_xor(f"step_{name}").alias(name) for name in _HASH_COLUMNS),
        )
    )
    deduplicated = _distinct_conversations(parts).join(
        _proper_prefix_hashes(numbered, parts), list(_HASH_COLUMNS), "left_anti"
    )
    retained_parts = parts.select("conv_id", "part").join(
        deduplicated.drop(*_HASH_COLUMNS), "conv_id"
    )
    continuations = store(numbered.where("part > 0").select(*_TURN_KEY, "part"))
    messages = (
        hashed.join(with_broadcast_hint(continuations), list(_TURN_KEY), "left")
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(collect_set(struct(*_TURN_KEY[1:], "text")).alias("messages"))
        .join(retained_parts, ["conv_id", "part"])
    )
    rendered = _render(messages, template)
    if not continuations.n_rows:
        return rendered.drop("part")
    rendered = materialize(rendered)
    is_multipart = col("n_turns") > turns_per_part
    return (
        rendered.where(~is_multipart)
        .drop("part")
        .union(_concat_parts(rendered.where(is_multipart)))
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    return (
        turns.where(col("conv_id").isNotNull())
        .select(
            "conv_id",
            coalesce(col("turn").cast("bigint"), lit(_NULL_TURN_SENTINEL)).alias(
                "turn"
            ),
            coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
            text_or_empty().alias("text"),
        )
        .withColumns(
            {name: xxhash64(lit(name), "role", "text") for name in _HASH_COLUMNS}
        )
    )


def _number_turns(hashed: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each distinct turn's key, ``part`` and contribution to the rolling hash."""
    keys = materialize(hashed.select(*_TURN_KEY).distinct())
    return add_row_numbers(keys, _TURN_KEY[:1], _TURN_KEY[1:], "position").withColumns(
        {
            "part": floor((col("position") - 1) / turns_per_part),
            **{f"step_{name}": xxhash64("position", name) for name in _HASH_COLUMNS},
        }
    )


def _distinct_conversations(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            *(bit_xor(name).alias(name) for name in _HASH_COLUMNS),
        )
        .groupBy(*_HASH_COLUMNS, "n_turns")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )


def _proper_prefix_hashes(numbered: DataFrame, parts: DataFrame) -> DataFrame:
    """Hash the prefix before each turn, combining earlier parts with earlier turns in its part."""

    def exclusive_prefix_xor(
        column: str, order_col: str, *partition_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return bit_xor(column).over(window).bitwiseXOR(col(column))

    part_prefixes = parts.select(
        "conv_id",
        "part",
        *(
            exclusive_prefix_xor(name, "part", "conv_id").alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    prefixes = (
        exclusive_prefix_xor(f"step_{name}", "position", "conv_id", "part").bitwiseXOR(
            col(name)
        )
        for name in _HASH_COLUMNS
    )
    turn_hashes = numbered.drop(*_HASH_COLUMNS).join(part_prefixes, ["conv_id", "part"])
    return turn_hashes.select(*prefixes).toDF(*_HASH_COLUMNS).distinct()


def _render(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in filter(None, (template.start, template.end)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def format_message(message: Column) -> Column:
        header = concat(
            lit(template.start),
            escape_markers(message["role"]),
            lit(template.separator),
        )
        return struct(
            header.alias("head"),
            concat(escape_markers(message["text"]), lit(template.end)).alias("body"),
            (message["role"] == template.trained_role).alias("trained"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + len(template.gap)).alias("length"),
            when(turn["trained"], updated_spans).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    texts = transform(
        "turns", lambda t: concat(t["head"], t["body"], lit(template.gap))
    )
    return conversations.withColumn(
        "turns", transform(sort_array("messages"), format_message)
    ).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        array_join(texts, "").alias("text"),
        aggregate("turns", initial_acc, add_span)["spans"].alias("trained_spans"),
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    cumulative_length = F.sum(length("text")).over(
        Window.partitionBy("conv_id").orderBy("part")
    )

    def shift_span(span: Column) -> Column:
        return struct(
            *((span[field] + col("start")).alias(field) for field in ("start", "end"))
        )

    def collect_ordered(name: str) -> Column:
        return sort_array(collect_list(struct("part", name)))[name]

    return (
        parts.withColumn("start", (cumulative_length - length("text")).cast("int"))
        .withColumn("spans", transform("trained_spans", shift_span))
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(array_join(collect_ordered("text"), ""), flatten(collect_ordered("spans")))
    )
