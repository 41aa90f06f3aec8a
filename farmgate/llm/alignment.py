"""Banded edit distance between two sequences of word hashes.

An alignment with d edits stays within d diagonals of the main diagonal (Ukkonen, 1985). Each column
of that band is encoded as two bit vectors marking the positive and negative vertical cost deltas.
The next column is computed from them in about a dozen bit-parallel operations (Myers, 1999).
"""

from __future__ import annotations

import numpy as np

# Number of columns processed between downward shifts of the band.
_COLUMNS_PER_MOVE = 1024


def edit_distance_within(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the Levenshtein distance between a and b, or None if it exceeds ``max_distance``.

    The band starts narrow and widens only as needed, so similar texts take roughly linear time.
    """
    a, b = _strip_common_affixes(a, b)
    width = max(len(a), len(b)) - _count_shared_words(a, b)
    if width > max_distance:
        return None
    while True:
        width = min(2 * width + 1, max_distance)
        if (distance := _banded_edit_distance(a.tolist(), b.tolist(), width)) <= width:
            return distance
        if width == max_distance:
            return None


def _strip_common_affixes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        prefix_length = np.append(a[: len(b)] == b[: len(a)], False).argmin()
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def _count_shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the number of matches."""
    a, b = np.sort(a), np.sort(b)
    occurrence_index = np.arange(len(a)) - a.searchsorted(a)
    return int(
        np.count_nonzero(
            occurrence_index < b.searchsorted(a, "right") - b.searchsorted(a)
        )
    )


def _banded_edit_distance(rows: list[int], columns: list[int], width: int) -> int:
    """Return an upper bound on the edit distance, exact if the distance is at most ``width``."""
    top = 0
    bottom = min(width, len(rows))
    top_cost = 0
    v_pos, v_neg = (1 << bottom) - 1, 0
    for start in range(0, len(columns), _COLUMNS_PER_MOVE):
        words = columns[start : start + _COLUMNS_PER_MOVE]
        shift = max(start - width, 0) - top
        dropped_mask = (1 << shift) - 1
        top_cost += (
            (v_pos & dropped_mask).bit_count()
            - (v_neg & dropped_mask).bit_count()
            + len(words)
        )
        top += shift
        n_overlap = bottom - top
        bottom = min(start + len(words) + width, len(rows))
        band_mask = (1 << bottom - top) - 1
        v_pos = v_pos >> shift | band_mask >> n_overlap << n_overlap
        v_neg = v_neg >> shift
        match_masks = dict.fromkeys(words, 0)
        for row, word in enumerate(rows[top:bottom]):
            if word in match_masks:
                match_masks[word] |= 1 << row
        for word in words:
            match_mask = match_masks[word]
            diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | ~(diag_zero | h_pos)) & band_mask
            v_neg = h_pos & diag_zero & band_mask
    return top_cost + v_pos.bit_count() - v_neg.bit_count()
