"""Longest common subsequence (LCS) alignment of lines."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import lru_cache
from itertools import accumulate, islice


def common_subsequence(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the positions in ``left`` of a longest common subsequence with ``right``.

    Each row of the dynamic programming table is a bit vector, with a zero bit wherever the LCS
    length increases (Hyyrö, 2004). The n rows are checkpointed at intervals of √n, and the
    rest are recomputed during backtracking.
    """
    common_lines = set(left).intersection(right)
    positions = [position for position, line in enumerate(left) if line in common_lines]
    columns = defaultdict(list)
    for column, line in enumerate(line for line in right if line in common_lines):
        columns[line].append(column)
    width = sum(map(len, columns.values()))
    full_mask = (1 << width) - 1

    @lru_cache(maxsize=1024)
    def get_match_mask(line: Hashable) -> int:
        return sum(1 << column for column in columns[line])

    def next_row(row: int, position: int) -> int:
        matched = row & get_match_mask(left[position])
        return ((row + matched) | (row - matched)) & full_mask

    stride = math.isqrt(len(positions)) + 1
    checkpoints = list(
        islice(accumulate(positions, next_row, initial=full_mask), 0, None, stride)
    )
    lcs_positions, remaining_mask = set(), full_mask
    for chunk_index in reversed(range(len(checkpoints))):
        chunk = positions[chunk_index * stride : (chunk_index + 1) * stride]
        rows = list(accumulate(chunk, next_row, initial=checkpoints[chunk_index]))
        for position, previous_row, row in reversed(list(zip(chunk, rows, rows[1:]))):
            increments = ~row & remaining_mask
            if increments.bit_count() > (~previous_row & remaining_mask).bit_count():
                lcs_positions.add(position)
                remaining_mask = (1 << increments.bit_length() - 1) - 1
    return lcs_positions
