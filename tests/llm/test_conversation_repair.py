"""Test conversation repair against a search over full edit scripts. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farmgate.llm import block_tables
from farmgate.llm.block_tables import BlockTables, EditCosts
from farmgate.llm.conversation_repair import FAULTS, repair_conversations
from farmgate.scaling import joins
from tests.build import frame
from tests.compare import assert_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# (role, fault) pairs, indexed by symbol.
SYMBOLS = [(role, fault) for fault in (None, "truncated") for role in "suax"] + [
    ("u", "blank")
]


def min_cost_edit_script(turns, costs=EditCosts()):
    """Return the lexicographically smallest valid (cost, script, output) for (role, fault) turns."""
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, script, position, output = heapq.heappop(queue)
        initials = "".join(role[:1] or " " for _, role in output)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials, len(script)) in seen
        ):
            continue
        seen.add((position, initials, len(script)))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, output
        edits = [
            (costs.insert, "I", 0, ((-1, role),)) for role in ("user", "assistant")
        ]
        for role, fault in turns[position : position + 1]:
            edits.append((costs.delete, "D", 1, ()))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, ((position, role),)))
                for new_role in ("user", "assistant"):
                    edits.append(
                        (penalty + costs.rerole, "R", 1, ((position, new_role),))
                    )
        for edit_cost, opcode, n_read, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + opcode,
                    position + n_read,
                    output + emitted,
                ),
            )


def reference_repair(rows):
    """Repair one conversation's (turn, role, text) rows and return (report, digest, turns)."""
    rows = sorted((n is not None, n, role or "", text or "") for n, role, text in rows)
    faults, seen = [], set()
    for *_, role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        fault_flags = (not last_char, (role, text) in seen, last_char not in ".!?")
        faults.append(
            next((fault for fault, flag in zip(FAULTS, fault_flags) if flag), None)
        )
        seen.add((role, text))
    cost, script, output = min_cost_edit_script(
        [(row[2], fault) for row, fault in zip(rows, faults)]
    )
    turns = [
        (None, role, "") if n < 0 else (rows[n][1], role, rows[n][3])
        for n, role in output
    ]
    turn_numbers = {row[1] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_bad_transitions = sum(
        a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    transcript = "\n".join(f"{role}:{text}" for _, role, text in turns)
    report = (n_gaps, *map(faults.count, FAULTS), n_bad_transitions, cost, script)
    return report, hashlib.sha256(transcript.encode()).hexdigest(), turns


def assert_trace(tables, symbols, costs=EditCosts()):
    edits = tables.trace(symbols, block_tables.START, block_tables.END, is_last=True)
    actual = sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)
    assert (
        actual
        == min_cost_edit_script([SYMBOLS[symbol] for symbol in symbols], costs)[:2]
    )


def test_trace_matches_reference_for_all_short_conversations():
    tables = BlockTables(block_length=3)
    for length in range(5):
        for symbols in product(range(len(SYMBOLS)), repeat=length):
            assert_trace(tables, symbols)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 8), min_size=5, max_size=25),
    st.builds(EditCosts, *[st.integers(1, 4)] * 4),
    st.integers(1, 4),
)
def test_tie_breaking_across_blocks_with_arbitrary_costs(symbols, costs, block_length):
    assert_trace(BlockTables(costs, block_length), symbols, costs)


def make_chat_logs():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [None, "", " \t\n", "\u00a0", "Yes.", "Yes.", "Sim? \r\n", "cut o", "。"]

    def make_turn(conv_id, n):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {n}!"
        return (
            conv_id,
            rng.choice([n, n, n, 2 * n, n - 1, None]),
            rng.choice(roles),
            text,
        )

    rows = [
        make_turn(conv_id, n) for conv_id in range(150) for n in range(conv_id % 17 + 1)
    ]
    long_text_rows = [(-1, 0, "user", "é" * 300_000 + "."), (-1, 1, "assistant", "Ok.")]
    return (
        rows + rng.sample(rows, 60) + long_text_rows + [(-2, 5, "user", "Again.")] * 40
    )


@pytest.mark.parametrize("turns_per_part, most_broadcast", [(1024, 10**6), (3, -1)])
def test_repair_matches_reference_regardless_of_part_size(
    spark, monkeypatch, turns_per_part, most_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", most_broadcast)
    by_conversation = defaultdict(list)
    for conv_id, *turn in make_chat_logs():
        by_conversation[conv_id].append(turn)
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in by_conversation.items()
    }

    conflicting_columns = dict.fromkeys(
        ["part", "position", "fault", "copy", "turns"], lit("extra")
    )
    turns_df = frame(
        spark, TURN_SCHEMA, [*make_chat_logs(), (None, 0, "user", "Lost.")]
    ).withColumns(conflicting_columns)
    repair = repair_conversations(turns_df, turns_per_part=turns_per_part)

    assert_rows(
        repair.report(), [(n, *report) for n, (report, _, _) in expected.items()]
    )
    assert_rows(
        repair.fingerprints(), [(n, digest) for n, (_, digest, _) in expected.items()]
    )
    assert_rows(
        repair.turns(),
        [
            (conv_id, position, *turn, edit)
            for conv_id, (report, _, turns) in expected.items()
            for position, (turn, edit) in enumerate(
                zip(turns, report[-1].replace("D", ""))
            )
        ],
    )
    assert repair.parts.agg(F.max(F.length("initials"))).first()[0] <= turns_per_part


def test_gap_count_is_null_on_bigint_overflow(spark):
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    report_df = repair_conversations(frame(spark, TURN_SCHEMA, rows)).report()
    assert_rows(report_df, [(1, None, 0, 0, 0, 0, 0, "KK")])


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(frame(spark, TURN_SCHEMA, []))
    assert (
        repair.report().count()
        == repair.turns().count()
        == repair.fingerprints().count()
        == 0
    )
