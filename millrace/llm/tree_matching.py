"""Simple tree matching (Yang, 1991): maximum top-down, order-preserving alignment of two trees."""

from functools import lru_cache
from itertools import accumulate, islice
from math import isqrt

import numpy as np

from millrace.llm.dom import Node

# A node's label and the shapes of its children.
Shape = tuple[str, tuple["Shape", ...]]

# Maps each matched child's index to its index in the other tree and their subtree alignment.
Alignment = dict[int, tuple[int, "Alignment"]]


def shape_of(node: Node) -> Shape:
    """Return a tree's labels and structure, without its text content."""
    return node.label, tuple(map(shape_of, node.children))


@lru_cache(maxsize=256)
def align(shape: Shape, skeleton: Shape) -> Alignment:
    """Align two trees with matching roots. Cached because a site's pages mostly share a few shapes."""
    return match(shape, skeleton)[1]


def match(left: Shape, right: Shape) -> tuple[int, Alignment]:
    """Return the maximum number of matched node pairs and the corresponding alignment."""
    if left[0] != right[0]:
        return 0, {}
    score, alignment = 1, {}
    # Matching the common prefix is always optimal, and lets identical trees skip the DP table.
    for index, (left_child, right_child) in enumerate(zip(left[1], right[1])):
        if left_child != right_child:
            break
        child_score, child_alignment = match(left_child, right_child)
        score, alignment[index] = score + child_score, (index, child_alignment)
    prefix_len = len(alignment)
    if prefix_len < min(len(left[1]), len(right[1])):
        for left_child, right_child, child_score, child_alignment in _match_children(
            left[1][prefix_len:], right[1][prefix_len:]
        ):
            score, alignment[prefix_len + left_child] = score + child_score, (
                prefix_len + right_child,
                child_alignment,
            )
    return score, alignment


def _match_children(
    left: tuple[Shape, ...], right: tuple[Shape, ...]
) -> list[tuple[int, int, int, Alignment]]:
    """Return the left index, right index, score and alignment of each optimally matched pair.

    Only checkpoint rows of the dynamic programming table are stored and the rest are recomputed,
    so wide trees fit in memory.
    """
    shape_ids: dict[Shape, int] = {}
    right_ids = np.array(
        [shape_ids.setdefault(child, len(shape_ids)) for child in right]
    )
    block_size = max(isqrt(len(left)), 64)

    @lru_cache(maxsize=block_size)
    def match_child(child: Shape) -> list[tuple[int, Alignment]]:
        return [match(child, shape) for shape in shape_ids]

    def next_row(prev_row: np.ndarray, child: Shape) -> np.ndarray:
        scores = np.array([score for score, _ in match_child(child)], np.int32)
        row = prev_row.copy()
        np.maximum(prev_row[1:], prev_row[:-1] + scores[right_ids], out=row[1:])
        return np.maximum.accumulate(row)

    starts = range(0, len(left), block_size)
    rows = accumulate(left, next_row, initial=np.zeros(len(right) + 1, np.int32))
    pairs, j = [], len(right)
    for start, checkpoint in reversed(
        list(zip(starts, islice(rows, 0, None, block_size)))
    ):
        dp = list(
            accumulate(left[start : start + block_size], next_row, initial=checkpoint)
        )
        i = len(dp) - 1
        while i and j:
            if dp[i][j] == dp[i][j - 1]:
                j -= 1
            elif dp[i][j] == dp[i - 1][j]:
                i -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append(
                    (start + i, j, *match_child(left[start + i])[right_ids[j]])
                )
    return pairs


def merge(shape: Shape, skeleton: Shape, alignment: Alignment) -> Shape:
    """Return the skeleton plus the shape's unmatched nodes, each after its last matched sibling."""
    children, next_index = [], 0
    for index, child in enumerate(shape[1]):
        if index in alignment:
            match_index, child_alignment = alignment[index]
            children += [
                *skeleton[1][next_index:match_index],
                merge(child, skeleton[1][match_index], child_alignment),
            ]
            next_index = match_index + 1
        else:
            children.append(child)
    return skeleton[0], (*children, *skeleton[1][next_index:])


def truncate_shape(shape: Shape, max_nodes: int) -> Shape:
    """Keep the first ``max_nodes`` nodes in breadth-first order."""
    root: list = [shape[0], []]
    queue = [(shape, root)]
    for original, copy in queue:
        for child in original[1][: max_nodes - len(queue)]:
            copy[1].append([child[0], []])
            queue.append((child, copy[1][-1]))
    return from_lists(root)


def from_lists(nested: list) -> Shape:
    """Build a shape from nested lists, such as deserialized JSON."""
    return nested[0], tuple(map(from_lists, nested[1]))
