"""Repair chat logs with blank, duplicate or truncated turns, or roles that do not alternate.

Each turn is encoded as a symbol, and ``BlockTables`` finds the minimum-cost edits for the sequence.
The text of a single-part conversation is shuffled once and never leaves the JVM.

Long conversations are split into parts and repaired in parallel, with the same result as repairing
them whole. Each part is reduced to a transition table over cost vectors, then one over states. Only
these small tables are scanned sequentially across parts, in a backward pass and a forward pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    row_number,
    rpad,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from farmgate.llm import block_tables
from farmgate.llm.block_tables import BlockTables, EditCosts
from farmgate.llm.corpus import limit_arrow_batch_size, text_or_empty
from farmgate.llm.words import ASCII_WHITESPACE
from farmgate.scaling.joins import with_broadcast_hint
from farmgate.scaling.numbering import add_row_numbers
from farmgate.scaling.scratch import MaterializedResult, materialize, store
from farmgate.session import eager_shuffle_cleanup

FAULTS = ("blank", "duplicate", "truncated")

_TURN_ORDER = ("turn", "role", "text")
_PART_KEY = ["conv_id", "part"]
_KEPT_TURN_TYPE = pa.struct(
    {"row": pa.int32(), "edit": pa.string(), "role": pa.string()}
)
_PLAN_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "survivors": pa.list_(_KEPT_TURN_TYPE)}
)


class RepairResult(NamedTuple):
    """Repaired conversations, stored as ``parts`` with a bounded number of turns each."""

    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: conv_id, position (zero-based), turn, role, text and edit.

        ``edit`` is K (kept), R (relabelled) or I (inserted). Inserted turns have a null ``turn``.
        """
        size = F.size("messages")
        offset = F.sum(size).over(_part_window()) - size
        offsets = self.parts.where("n_parts > 1").select(
            *_PART_KEY, offset.alias("first")
        )
        with_offsets = self.parts.join(
            with_broadcast_hint(store(offsets)), _PART_KEY, "left"
        )
        position = (zeroifnull("first") + col("pos")).alias("position")
        return with_offsets.select("conv_id", "first", posexplode("messages")).select(
            "conv_id", position, "col.*"
        )

    def report(self) -> DataFrame:
        """Return the fault counts, repair ``cost`` and ``audit`` string for each conv_id.

        ``gaps`` counts missing turn numbers between the first and last turn, and is null on bigint
        overflow. ``blank``, ``duplicate`` and ``truncated`` count turns, and ``illegal`` counts
        invalid role transitions between adjacent turns. ``audit`` lists the edit codes in order.
        """
        previous_initial = lag(right("initials", lit(1)), default="").over(
            _part_window()
        )
        initials = concat(previous_initial, "initials")
        n_legal = regexp_count(initials, lit("[sa](?=u)|u(?=a)"))
        overlaps_previous = lag("last_turn").over(_part_window()) == col("first_turn")
        span = F.max("last_turn").cast("decimal(21)") - F.min("first_turn") + 1
        n_turn_numbers = F.sum("n_numbers") - count_if("continues")
        audits = sort_array(collect_list(struct("part", "audit")))["audit"]
        boundary_cols = {
            "illegal": length(initials) - 1 - n_legal,
            "continues": overlaps_previous,
        }
        return (
            self.parts.withColumns(boundary_cols)
            .groupBy("conv_id")
            .agg(
                zeroifnull(span - n_turn_numbers).try_cast("bigint").alias("gaps"),
                *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
                array_join(audits, "").alias("audit"),
            )
        )

    def fingerprints(self) -> DataFrame:
        """Return the ``sha256`` of each conversation's repaired turns as ``role:text`` lines.

        SHA-256 is sequential, so long conversations are hashed incrementally, part by part.
        """
        lines = transform(
            "messages", lambda turn: concat_ws(":", turn["role"], turn["text"])
        )
        transcript = array_join(lines, "\n").cast("binary").alias("transcript")
        parts = self.parts.select(*_PART_KEY, "n_parts", transcript)
        single_part = parts.where("n_parts = 1").select(
            "conv_id", sha2("transcript", 256)
        )
        single_part = single_part.toDF("conv_id", "sha256")
        multipart = (
            parts.where("n_parts > 1")
            .repartition("conv_id")
            .sortWithinPartitions(_PART_KEY)
        )
        hash_input = multipart.select(
            "conv_id", "transcript", _is_last_part().alias("is_last")
        )
        with limit_arrow_batch_size(parts.sparkSession):
            return single_part.union(
                materialize(hash_input.mapInArrow(_hash_parts, single_part.schema))
            )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), turns_per_part: int = 1024
) -> RepairResult:
    """Repair each conversation in ``turns`` (conv_id, turn, role, text) at minimum edit cost.

    A turn is assigned the first fault that applies: blank if it has only ASCII whitespace,
    duplicate if an earlier turn has the same role and text, or truncated if it does not end in one
    of ``.!?``. Blank and duplicate turns are deleted. The rest are kept, relabelled or deleted, and
    empty turns are inserted, so that the role initials are empty or match ``s?(ua)+``. Cost ties go
    to the repair whose audit string sorts first. ``turns_per_part`` does not affect the result.

    Turns are ordered by number (nulls first), then role, then text. Repeated rows are duplicates.
    A null text or role becomes empty, and rows with a null conv_id are dropped.
    Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    tables = BlockTables(costs)
    spark = turns.sparkSession
    normalized = turns.where(isnotnull("conv_id")).select(
        "conv_id",
        col("turn").cast("bigint"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    with eager_shuffle_cleanup(spark):
        long_convs = store(
            normalized.groupBy("conv_id").agg(n_parts).where("n_parts > 1")
        )
        short_convs = (
            normalized.join(with_broadcast_hint(long_convs), "conv_id", "left_anti")
            if long_convs.n_rows
            else normalized
        )
        parts = _build_single_parts(short_convs)
        if long_convs.n_rows:
            parts = parts.unionByName(
                _add_boundary_states(
                    _split_into_parts(normalized, long_convs, turns_per_part), tables
                )
            )
        return RepairResult(materialize(_repair_parts(parts, tables)))


def _build_single_parts(turns: DataFrame) -> DataFrame:
    """Build one part per conversation, assuming each is short enough to fit in a single part."""
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*_TURN_ORDER))
    first_seen = F.min("position").over(Window.partitionBy("conv_id", "role", "text"))
    numbered = turns.withColumn("position", position.cast("bigint")).withColumns(
        {"first_seen": first_seen, "part": lit(0), "n_parts": lit(1)}
    )
    boundary_cols = {"state": lit(block_tables.START), "vector": lit(block_tables.END)}
    return _collect_turns_by_part(numbered).withColumns(boundary_cols)


def _split_into_parts(
    turns: DataFrame, long_convs: MaterializedResult, turns_per_part: int
) -> DataFrame:
    # Add a unique tiebreaker so that even identical rows can be numbered across multiple tasks.
    long_conv_turns = materialize(
        turns.join(with_broadcast_hint(long_convs), "conv_id")
    )
    with_ids = long_conv_turns.withColumn("copy", monotonically_increasing_id())
    numbered = add_row_numbers(
        with_ids, ["conv_id"], [*_TURN_ORDER, "copy"], "position"
    ).withColumns(
        {
            "digest": sha2("text", 256),
            "part": floor((col("position") - 1) / turns_per_part),
        }
    )
    dedup_key = ["conv_id", "role", "digest"]
    occurrences = numbered.groupBy(dedup_key).agg(
        F.min("position").alias("first_seen"), count("*")
    )
    duplicates = store(occurrences.toDF(*dedup_key, "first_seen", "n").where("n > 1"))
    return materialize(
        _collect_turns_by_part(
            numbered.join(with_broadcast_hint(duplicates), dedup_key, "left")
        )
    )


def _collect_turns_by_part(numbered: DataFrame) -> DataFrame:
    """Return one row per part with its ordered ``turns``, each tagged with a fault and symbol."""
    last_character = right(btrim("text", lit(ASCII_WHITESPACE)), lit(1))
    fault = (
        when(last_character == "", "blank")
        .when(col("first_seen") < col("position"), "duplicate")
        .when(~last_character.isin(*".!?"), "truncated")
    )
    role_position = array_position(
        lit(list(block_tables.ROLE_INITIALS)), left("role", lit(1))
    )
    role_code = when(role_position > 0, role_position - 1).otherwise(
        block_tables.OTHER_ROLE
    )
    symbol = (
        when(isnull("fault"), role_code)
        .when(col("fault") == "truncated", role_code + block_tables.TRUNCATED)
        .otherwise(block_tables.UNUSABLE)
    )
    turn = struct(
        "position", *_TURN_ORDER, "fault", symbol.cast("tinyint").alias("symbol")
    )
    return (
        numbered.withColumn("fault", fault)
        .groupBy(*_PART_KEY, "n_parts")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def _add_boundary_states(parts: DataFrame, tables: BlockTables) -> DataFrame:
    """Add the cost ``vector`` at the end of each part and the ``state`` at its start."""

    def compute_vector_maps(symbols: pa.Array) -> pa.Array:
        maps = [tables.vector_map(part).tolist() for part in symbols.to_pylist()]
        return pa.array(maps, pa.list_(pa.int32()))

    def compute_state_maps(symbols: pa.Array, vectors: pa.Array) -> pa.Array:
        maps = [
            [
                tables.trace(part, state, vector, False)[-1].state_after
                for state in block_tables.STATES
            ]
            for part, vector in zip(symbols.to_pylist(), vectors.to_pylist())
        ]
        return pa.array(maps, pa.list_(pa.int32()))

    part_symbols = parts.select(
        *_PART_KEY, "n_parts", col("turns.symbol").alias("symbols")
    )
    reverse_idx = col("n_parts") - 1 - col("part")
    backward_map = arrow_udf(compute_vector_maps, "array<int>")("symbols")
    vectors = _propagate_across_parts(
        part_symbols, backward_map, reverse_idx, block_tables.END, "vector"
    )
    forward_map = arrow_udf(compute_state_maps, "array<int>")("symbols", "vector")
    states = _propagate_across_parts(
        part_symbols.join(vectors, _PART_KEY),
        forward_map,
        col("part"),
        block_tables.START,
        "state",
    )
    return parts.join(vectors, _PART_KEY).join(states, _PART_KEY)


def _propagate_across_parts(
    parts: DataFrame, transitions: Column, step: Column, initial: int, output_col: str
) -> DataFrame:
    """Compute each part's input value by applying earlier ``transitions`` in ``step`` order."""

    def scan_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = initial
        for batch in batches:
            inputs = []
            for step_idx, table in zip(
                batch["step"].to_pylist(), batch["table"].to_pylist()
            ):
                inputs.append(value if step_idx else initial)
                value = table[inputs[-1]]
            yield batch.select(_PART_KEY).append_column(
                output_col, pa.array(inputs, pa.int32())
            )

    steps = parts.select(*_PART_KEY, step.alias("step"), transitions.alias("table"))
    schema = StructType([steps.schema[key] for key in _PART_KEY]).add(
        output_col, "integer"
    )
    sorted_steps = steps.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return with_broadcast_hint(store(sorted_steps.mapInArrow(scan_transitions, schema)))


def _repair_parts(parts: DataFrame, tables: BlockTables) -> DataFrame:
    def build_plan(symbols: list[int], state: int, vector: int, is_last: bool) -> tuple:
        edits = tables.trace(symbols, state, vector, is_last)
        output_turns = []
        row_idx = 0
        for op, _, expected_role, _ in edits:
            if op == "I":
                output_turns.append((None, op, expected_role))
                continue
            if op != "D":
                output_turns.append((row_idx, op, expected_role if op == "R" else None))
            row_idx += 1
        return (
            "".join(edit.letter for edit in edits),
            sum(edit.cost for edit in edits),
            output_turns,
        )

    def build_plans(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(build_plan, *(column.to_pylist() for column in columns)), _PLAN_TYPE
        )

    def build_message(output_turn: Column) -> Column:
        turn = get("turns", output_turn["row"])
        return struct(
            turn["turn"].alias("turn"),
            coalesce(output_turn["role"], turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            output_turn["edit"].alias("edit"),
        )

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("turns.fault", lambda x: x == fault)).alias(fault)

    plan_udf = arrow_udf(build_plans, from_arrow_type(_PLAN_TYPE))
    initials = transform("turns.role", lambda role: rpad(role, 1, " "))
    return parts.withColumn(
        "plan", plan_udf("turns.symbol", "state", "vector", _is_last_part())
    ).select(
        *_PART_KEY,
        "n_parts",
        *map(count_faults, FAULTS),
        "plan.audit",
        "plan.cost",
        array_join(initials, "").alias("initials"),
        array_min("turns.turn").alias("first_turn"),
        array_max("turns.turn").alias("last_turn"),
        F.size(array_distinct(array_compact("turns.turn"))).alias("n_numbers"),
        transform("plan.survivors", build_message).alias("messages"),
    )


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = []
        for transcript, is_last in zip(
            batch["transcript"], batch["is_last"].to_pylist()
        ):
            if lines := transcript.as_py():
                hasher.update(separator + lines)
                separator = b"\n"
            if is_last:
                digests.append(hasher.hexdigest())
                hasher, separator = hashlib.sha256(), b""
        completed = batch.select(["conv_id"]).filter(batch["is_last"])
        yield completed.append_column("sha256", pa.array(digests, pa.string()))


def _part_window() -> Window:
    return Window.partitionBy("conv_id").orderBy("part")


def _is_last_part() -> Column:
    return col("part") == col("n_parts") - 1
