"""Find minimum-cost edits that make conversation roles alternate, using the Four Russians method.

A valid conversation is empty, or an optional system turn followed by user/assistant pairs.
A *cost vector* holds the minimum remaining cost from each of that pattern's four states.
Normalized by subtracting its minimum, a vector has only a few dozen possible values. Transitions
are precomputed for every block and vector, so a backward pass needs one lookup per block of turns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A turn's symbol is its role's index in ROLE_INITIALS (or OTHER_ROLE), plus TRUNCATED if truncated.
ROLE_INITIALS = "sua"
OTHER_ROLE, TRUNCATED = 3, 4
# Symbols for a turn that must be deleted and for padding the last block.
UNUSABLE, _PADDING = 8, 9

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the role assigned to an inserted or relabeled turn, and the resulting state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
_NEXT_STATES = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# ID of the cost vector at the end of a conversation.
END = 0

_Vector = tuple[int, ...]


class EditCosts(NamedTuple):
    """Edit costs and the penalty for retaining a truncated turn. Keeping other turns costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """A delete (D), insert (I), keep (K) or rerole (R) operation, with the expected role."""

    letter: str
    cost: int
    due_role: str
    state_after: int


class BlockTables:
    """Transitions between normalized cost vectors for every block of ``block_length`` symbols."""

    def __init__(self, costs: EditCosts = EditCosts(), block_length: int = 4) -> None:
        if min(costs[:3]) < 1 or costs.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")
        self._costs = costs
        self._block_length = block_length
        self._vectors = [(0, 2 * costs.insert, costs.insert, 0)]
        self._steps, self._choices, vector_ids = [], [], {self._vectors[END]: END}
        # Breadth-first search: the list grows during iteration until no new vector is reachable.
        for next_vector in self._vectors:
            transitions, choices = [], []
            for symbol in range(_PADDING):
                totals, edits = zip(
                    *(self._cheapest(state, symbol, next_vector) for state in STATES)
                )
                prev_vector = tuple(total - min(totals) for total in totals)
                if vector_ids.setdefault(prev_vector, len(vector_ids)) == len(
                    self._vectors
                ):
                    self._vectors.append(prev_vector)
                transitions.append(vector_ids[prev_vector])
                choices.append(edits)
            self._steps.append([*transitions, vector_ids[next_vector]])
            self._choices.append(choices)
        self._blocks = symbol_transitions = np.array(
            self._steps, np.min_scalar_type(len(vector_ids))
        ).T
        for _ in range(block_length - 1):
            self._blocks = symbol_transitions[:, self._blocks].reshape(
                -1, len(vector_ids)
            )

    def vector_map(self, symbols: Sequence[int]) -> np.ndarray:
        """Map each possible cost vector ID after these turns to the vector ID before them."""
        vector_ids = np.arange(len(self._vectors))
        for code in reversed(self._codes(symbols)):
            vector_ids = self._blocks[code, vector_ids]
        return vector_ids

    def trace(
        self, symbols: Sequence[int], state: int, vector_id: int, is_last: bool
    ) -> list[Edit]:
        """Return the minimum-cost edits for turns that start in ``state`` and end at ``vector_id``.

        Ties are broken lexicographically by edit letters. A backward pass records the vector at the
        end of each block; the forward pass expands each block from it before emitting the edits.
        """
        block_end_ids = []
        for code in reversed(self._codes(symbols)):
            block_end_ids.append(vector_id)
            vector_id = self._blocks.item(code, vector_id)
        edits = []
        for start in range(0, len(symbols), self._block_length):
            block = symbols[start : start + self._block_length]
            next_vector_ids = [block_end_ids.pop()]
            for symbol in block[:0:-1]:
                next_vector_ids.append(self._steps[next_vector_ids[-1]][symbol])
            for symbol in block:
                edits += self._choices[next_vector_ids.pop()][symbol][state]
                state = edits[-1].state_after
        while is_last and self._vectors[END][state]:
            edits.append(self._insertion(state))
            state = edits[-1].state_after
        return edits

    def _codes(self, symbols: Sequence[int]) -> list[int]:
        """Encode each block as an integer with one decimal digit per symbol."""
        digits = "".join(map(str, symbols))
        length = self._block_length
        blocks = (
            digits[start : start + length] for start in range(0, len(digits), length)
        )
        return [int(block.ljust(length, str(_PADDING))) for block in blocks]

    def _cheapest(
        self, state: int, symbol: int, next_vector: _Vector
    ) -> tuple[int, list[Edit]]:
        """Return the minimum remaining cost before a turn, and the edits up to and including it.

        At most two insertions are tried, since a third would return to the state after the first.
        """
        candidates, insertions = [], []
        for _ in range(3):
            for edit in self._edits_of_turn(state, symbol):
                total = (
                    len(insertions) * self._costs.insert
                    + edit.cost
                    + next_vector[edit.state_after]
                )
                candidates.append((total, [*insertions, edit]))
            insertions.append(self._insertion(state))
            state = _NEXT_STATES[state]
        return min(candidates)

    def _edits_of_turn(self, state: int, symbol: int) -> list[Edit]:
        expected_role = EXPECTED_ROLES[state]
        edits = [Edit("D", self._costs.delete, expected_role, state)]
        if symbol != UNUSABLE:
            is_truncated, role = divmod(symbol, TRUNCATED)
            initial = ROLE_INITIALS[role : role + 1]
            penalty = is_truncated * self._costs.truncated
            edits.append(
                Edit(
                    "R",
                    self._costs.rerole + penalty,
                    expected_role,
                    _NEXT_STATES[state],
                )
            )
            if initial == expected_role[0]:
                edits.append(Edit("K", penalty, expected_role, _NEXT_STATES[state]))
            elif initial == "s" and state == START:
                edits.append(Edit("K", penalty, expected_role, AFTER_SYSTEM))
        return edits

    def _insertion(self, state: int) -> Edit:
        return Edit("I", self._costs.insert, EXPECTED_ROLES[state], _NEXT_STATES[state])
