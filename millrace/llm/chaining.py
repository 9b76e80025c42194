"""Seed-chain-extend alignment that finds the passages two texts share, allowing for edits.

Seeds are merged into matches, matches are grouped into colinear chains, and each chain is aligned:
its gaps are scored by edit distance and its ends are extended for as long as the texts match.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from millrace.llm.words import ngram_hashes

# Gap penalty per word skipped in either text; a matched word scores 1.
_GAP_COST = 0.25
# Consecutive matching words required to resume an extension after an edit.
MIN_RESYNC_WORDS = 3


class Match(NamedTuple):
    """``length`` matching words at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two aligned word ranges (end-exclusive) and the number of word edits in the alignment."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def merge_seeds(
    starts: np.ndarray, source_starts: np.ndarray, lengths: np.ndarray | int
) -> list[Match]:
    """Merge overlapping or adjacent seeds on each diagonal, so an exact copy is a single match."""
    # Encode the diagonal in the high bits so seeds on different diagonals never overlap.
    positions = ((starts - source_starts).astype(np.int64) << 32) + starts
    order = np.argsort(positions)
    positions, max_ends = positions[order], np.maximum.accumulate(
        (positions + lengths)[order]
    )
    group_starts = np.flatnonzero(
        np.concatenate([[True], positions[1:] > max_ends[:-1]])
    )
    merged_lengths = (
        max_ends[np.append(group_starts[1:], len(positions)) - 1]
        - positions[group_starts]
    )
    columns = (
        starts[order[group_starts]],
        source_starts[order[group_starts]],
        merged_lengths,
    )
    return sorted(map(Match, *(column.tolist() for column in columns)))


def build_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Group matches, sorted by start, into colinear chains, highest score first.

    A sweep over the text inserts each completed match into a Fenwick tree keyed by its source end.
    The gap cost is linear, so the best predecessor is a prefix maximum: O(n log n) overall.
    """
    if len(matches) == 1:
        return [list(matches)]
    source_ends = np.unique([match.source_end for match in matches])
    end_ranks = np.searchsorted(
        source_ends, [match.source_end for match in matches]
    ).tolist()
    limits = np.searchsorted(
        source_ends, [m.source_start for m in matches], "right"
    ).tolist()
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match, limit in zip(matches, limits):
        while (completed := matches[pending[-1]]).end <= match.start:
            idx = pending.pop()
            adjusted_score = scores[idx] + _GAP_COST * (
                completed.end + completed.source_end
            )
            tree.enter(end_ranks[idx], adjusted_score, idx)
        best_score, best_idx = tree.best_below(limit)
        gain = best_score - _GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(best_idx if gain > 0 else None)

    chains, visited = [], set()
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx is not None and idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def filter_viable_chains(
    words: np.ndarray,
    source: np.ndarray,
    chains: Sequence[Sequence[Match]],
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> list[Sequence[Match]]:
    """Return the chains that could align into a passage of ``min_words``, preserving order.

    Consecutive shared n-grams in a passage are at most ``max_gap`` edits apart, so a viable chain
    needs a match inside a sufficiently long span of such n-grams in both texts.
    """
    ngram_size = min(
        MIN_RESYNC_WORDS, *(match.length for chain in chains for match in chain)
    )
    hashes = ngram_hashes(words, ngram_size)
    source_hashes = ngram_hashes(source, ngram_size)
    viable = (
        _linked_span_lengths(hashes, source_hashes, ngram_size, max_gap) >= min_words
    )
    if not viable.any():
        return []
    source_viable = (
        _linked_span_lengths(source_hashes, hashes, ngram_size, max_gap)
        >= min_identity * min_words
    )
    return [
        chain
        for chain in chains
        if any(viable[m.start] and source_viable[m.source_start] for m in chain)
    ]


def flag_unextendable_chains(
    words: np.ndarray,
    source: np.ndarray,
    chains: Sequence[Sequence[Match]],
    min_words: int,
    max_gap: int,
) -> list[bool]:
    """Flag each chain whose extension stops short of ``min_words`` and cannot resync."""
    margin = min_words + max_gap + MIN_RESYNC_WORDS
    # Pad the texts with different values so out-of-bounds positions never match each other.
    padding = np.zeros(margin, np.int64)
    words = np.concatenate([padding, words, padding])
    source = np.concatenate([~padding, source, ~padding])
    left_edges = np.array([chain[0][:2] for chain in chains]) + margin - 1
    right_edges = (
        np.array([(chain[-1].end, chain[-1].source_end) for chain in chains]) + margin
    )
    lengths = right_edges[:, 0] - left_edges[:, 0] - 1
    can_resync = False
    for (pos, source_pos), direction in ((left_edges.T, -1), (right_edges.T, 1)):
        offsets = direction * np.arange(margin)[:, None]
        equal = (
            words[pos + offsets[:min_words]] == source[source_pos + offsets[:min_words]]
        )
        prefix_lengths = np.where(equal.all(axis=0), min_words, equal.argmin(axis=0))
        window = offsets[: max_gap + MIN_RESYNC_WORDS] + direction * prefix_lengths
        hashes = ngram_hashes(words[pos + window], MIN_RESYNC_WORDS)
        source_hashes = ngram_hashes(source[source_pos + window], MIN_RESYNC_WORDS)
        lengths += prefix_lengths
        can_resync |= (hashes[:, None] == source_hashes).any(axis=(0, 1))
    return (~can_resync & (lengths < min_words)).tolist()


def align(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_identity: float,
    max_gap: int,
) -> Iterator[Passage]:
    """Yield the chain segments that meet ``min_identity`` with at most ``max_gap`` edits per gap.

    A failing segment is split at its costliest gap, so an exact match is never lost to noise.
    """
    matches = _extend_chain(words, source, chain, max_gap)
    gap_edits = [
        edit_distance(*_get_gap_words(words, source, *pair))
        for pair in pairwise(matches)
    ]
    segments = [(0, len(matches) - 1)] if matches else []
    while segments:
        low, high = segments.pop()
        first = matches[low]
        last = matches[high]
        edits = gap_edits[low:high]
        max_span = max(last.end - first.start, last.source_end - first.source_start)
        if (
            max(edits, default=0) <= max_gap
            and max_span - sum(edits) >= min_identity * max_span
        ):
            yield Passage(
                first.start, last.end, first.source_start, last.source_end, sum(edits)
            )
        else:
            split_idx = low + edits.index(max(edits))
            segments += [(split_idx + 1, high), (low, split_idx)]


def edit_distance(first: np.ndarray, second: np.ndarray) -> int:
    """Compute the word-level Levenshtein distance with a bit-parallel algorithm (Myers, 1999).

    Each row of the DP table is stored as two bit vectors marking its +1 and -1 deltas.
    """
    shorter, longer = sorted((first.tolist(), second.tolist()), key=len)
    if len(shorter) <= 1:
        return len(longer) - sum(word in longer for word in shorter)
    match_masks = dict.fromkeys(shorter, 0)
    for idx, word in enumerate(shorter):
        match_masks[word] |= 1 << idx
    row_plus = all_ones = (1 << len(shorter)) - 1
    row_minus = 0
    for word in longer:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & row_plus) + row_plus) ^ row_plus | match_mask | row_minus
        )
        col_plus = (row_minus | ~(diag_zero | row_plus)) << 1 | 1
        col_minus = (row_plus & diag_zero) << 1
        row_plus = (col_minus | ~(diag_zero | col_plus)) & all_ones
        row_minus = col_plus & diag_zero & all_ones
    return len(longer) + row_plus.bit_count() - row_minus.bit_count()


class _MaxFenwickTree:
    """A prefix-maximum Fenwick tree of (value, match index) pairs. Values can only increase."""

    def __init__(self, cells: int) -> None:
        self._nodes = [(0.0, -1)] * (cells + 1)

    def enter(self, position: int, value: float, match_idx: int) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], (value, match_idx))
            node += node & -node

    def best_below(self, position: int) -> tuple[float, int]:
        best = self._nodes[0]
        while position:
            best = max(best, self._nodes[position])
            position -= position & -position
        return best


def _linked_span_lengths(
    hashes: np.ndarray, other_hashes: np.ndarray, ngram_size: int, max_gap: int
) -> np.ndarray:
    """Return the word length of each n-gram's span of linked shared n-grams, or 0 if unshared."""
    other_hashes = np.sort(other_hashes)
    shared = np.flatnonzero(
        other_hashes.take(np.searchsorted(other_hashes, hashes), mode="clip") == hashes
    )
    # Each edit in a gap may be followed by matching words that are too few to form an n-gram.
    span_starts = np.flatnonzero(
        np.diff(shared, prepend=-np.inf) > ngram_size * (max_gap + 1)
    )
    counts = np.diff(span_starts, append=len(shared))
    lengths = np.zeros(len(hashes), np.int64)
    lengths[shared] = np.repeat(
        shared[span_starts + counts - 1] + ngram_size - shared[span_starts], counts
    )
    return lengths


def _extend_chain(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match], max_gap: int
) -> list[Match]:
    """Return the chain's verified matches and those found by extending each in both directions."""
    verified = [
        match
        for match in chain
        if _common_prefix_length(
            words[match.start : match.end], source[match.source_start :]
        )
        == match.length
    ]
    extended = [Match(0, 0, 0)]
    for match, next_match in zip(
        verified, [*verified[1:], Match(len(words), len(source), 0)]
    ):
        reversed_gaps = (
            text[::-1] for text in _get_gap_words(words, source, extended[-1], match)
        )
        for left in reversed(_align_greedily(*reversed_gaps, max_gap)):
            extended.append(
                Match(
                    match.start - left.end,
                    match.source_start - left.source_end,
                    left.length,
                )
            )
        extended.append(match)
        for right in _align_greedily(
            *_get_gap_words(words, source, match, next_match), max_gap
        ):
            extended.append(
                Match(
                    match.end + right.start,
                    match.source_end + right.source_start,
                    right.length,
                )
            )
    return extended[1:]


def _get_gap_words(
    words: np.ndarray, source: np.ndarray, left: Match, right: Match
) -> tuple[np.ndarray, np.ndarray]:
    return words[left.end : right.start], source[left.source_end : right.source_start]


def _align_greedily(words: np.ndarray, source: np.ndarray, max_gap: int) -> list[Match]:
    """Align two texts from the start, resyncing at the nearest common n-gram after each edit."""
    matches, pos, source_pos, skip = [], 0, 0, (0, 0)
    while skip and pos < len(words) and source_pos < len(source):
        pos = pos + skip[0]
        source_pos = source_pos + skip[1]
        if words[pos] == source[source_pos]:
            length = _common_prefix_length(words[pos:], source[source_pos:])
            matches.append(Match(pos, source_pos, length))
            pos = pos + length
            source_pos = source_pos + length
        skip = _find_resync_point(words[pos:], source[source_pos:], max_gap)
    return matches


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    length, limit = 0, min(len(words), len(source))
    while length < limit:
        end = min(2 * length + 256, limit)
        mismatches = words[length:end] != source[length:end]
        if mismatches[first := int(mismatches.argmax())]:
            return length + first
        length = end
    return limit


def _find_resync_point(
    words: np.ndarray, source: np.ndarray, max_gap: int
) -> tuple[int, int] | None:
    if min(len(words), len(source)) < MIN_RESYNC_WORDS:
        return None
    window_size = max_gap + MIN_RESYNC_WORDS
    return _find_nearest_common_ngram(
        tuple(words[:window_size].tolist()), tuple(source[:window_size].tolist())
    )


# Cached because repetitive texts hit the same edit many times.
@lru_cache(maxsize=256)
def _find_nearest_common_ngram(*texts: tuple[int, ...]) -> tuple[int, int] | None:
    ngrams, source_ngrams = [
        list(zip(*[text[n:] for n in range(MIN_RESYNC_WORDS)])) for text in texts
    ]
    shared = set(source_ngrams).intersection(ngrams)
    candidates = sorted(
        (ngrams.index(ngram), source_ngrams.index(ngram)) for ngram in shared
    )
    return min(candidates, key=max, default=None)
