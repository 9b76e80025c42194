"""Generate candidate pairs of open seeds and holders that could belong to a shared passage.

An open seed is an occurrence that still needs a match. Its holders are the occurrences of the same
seed in earlier documents. Most holders share only a common phrase, so the surrounding words are
compared first, in tiles of bounded size, and only the pairs that pass are emitted as rows.

A single edit changes at most n word n-grams. Counting the repeated n-grams around a seed therefore
prunes most seeds before they are paired, and most holders before they are compared.

Seeds are assigned to tiles without their context words. The context is extracted from the text
when a tile is built, and only one slice of the tiles is built at a time.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from millrace.llm.chaining import MIN_RESYNC_WORDS
from millrace.llm.steps import SliceRunner, Materializer, collect_lists_after_shuffle
from millrace.llm.tasks import Rows, map_rows
from millrace.llm.words import ngram_hashes, run_starts, mix_hash_bits, word_hashes
from millrace.operators.combine import aggregate

_EXCERPT_SCHEMA = """id long, start int, digest long, words binary, hash array<long>,
    position array<int>, before array<long>, is_open array<boolean>, opens array<boolean>"""
# Taking a substring copies the excerpt, so long texts are split into several excerpts.
_EXCERPT_WORDS = 1024
_ROUNDING_TOLERANCE = 1e-6
# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_SEED_BATCH_SIZE = 768
_PAIR_BATCH_SIZE = 768
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])


@dataclass(frozen=True)
class HolderSearch:
    """Candidate search for seeds of ``seed_words`` words. ``tile_rows`` only tunes performance."""

    seed_words: int
    min_words: int
    min_identity: float
    max_gap: int
    tile_rows: int = 1024

    def promising(self, open_seeds: DataFrame, passages: DataFrame) -> DataFrame:
        """Return the open seeds in a span with enough repeated seeds for a passage of its length.

        Every seed that also occurs in an earlier document must be open or covered by ``passages``.
        """
        bounds_agg = {"bounds": "flatten(collect_list(array(start_word, end_word)))"}
        docs = aggregate(
            open_seeds, ["id"], {"seeds": "collect_list(struct(hash, here))"}
        )
        docs = docs.join(aggregate(passages, ["id"], bounds_agg), "id", "left")
        docs = docs.select("id", "seeds.hash", "seeds.here", "bounds")
        candidates = map_rows(
            docs, self._sift, "id long, hash array<long>, here array<int>"
        )
        return candidates.selectExpr("id", "inline(arrays_zip(hash, here))")

    def pairs(
        self,
        texts: DataFrame,
        seeds: DataFrame,
        open_seeds: DataFrame,
        slice_runner: SliceRunner,
    ) -> DataFrame:
        """Pair open seeds (``id``, ``here``) with earlier occurrences (``source``, ``there``).

        ``seeds`` contains all their occurrences. Of sources with identical text, only the first is
        used.
        """

        def compare_slice(slice_index: int, num_slices: int) -> DataFrame:
            tiles = self._tiles(members, excerpts, slice_index, num_slices)
            return map_rows(
                tiles, self._compare, "id long, here int, source long, there int"
            )

        materialize = slice_runner.store
        flagged = seeds.selectExpr("id", "position", "false AS is_open").union(
            open_seeds.selectExpr("id", "here", "true AS is_open")
        )
        aggs = {
            "held": "collect_list(position) FILTER (WHERE NOT is_open)",
            "opened": "collect_list(position) FILTER (WHERE is_open)",
        }
        docs = collect_lists_after_shuffle(flagged, ["id"], aggs).join(
            texts.select("id", "text"), "id"
        )
        excerpts = materialize(map_rows(docs, self._excerpts, _EXCERPT_SCHEMA))
        members = materialize(self._members(excerpts, materialize))
        total_copies = members.selectExpr("sum(copies)").first()[0] or 0
        return slice_runner(compare_slice, total_copies * self._around_bytes)

    @cached_property
    def _reach(self) -> int:
        """Maximum distance from a seed to a passage's best ``min_words`` and their end matches."""
        max_span = math.ceil(self.min_words * (2 / self.min_identity - 1))
        return max_span + MIN_RESYNC_WORDS * (self.max_gap + 1)

    @property
    def _run(self) -> int:
        return min(MIN_RESYNC_WORDS, self.seed_words)

    @cached_property
    def _lasts(self) -> np.ndarray:
        """For each span start, the smallest offset from the seed of the span's final n-gram."""
        return np.maximum(np.arange(-self._reach, 1) + self.min_words - self._run, 0)

    @property
    def _around_bytes(self) -> int:
        return 2 * (2 * self._reach + self.seed_words)

    def _unbroken(self, n: int, num_words: int | np.ndarray) -> float | np.ndarray:
        """Return the minimum number of unedited n-grams in a passage of ``num_words`` words."""
        return (
            num_words * (1 - n * (1 - self.min_identity))
            - (n - 1)
            - _ROUNDING_TOLERANCE
        )

    def _sift(self, docs: Rows) -> Rows:
        overhang = self.seed_words - 1
        for doc_id, hashes, positions, bounds in docs:
            repeats = np.zeros(
                max(positions.max(), bounds.max(initial=0)) + self.min_words, bool
            )
            repeats[positions] = True
            for start, end in bounds.reshape(-1, 2).tolist():
                repeats[start : end - overhang] = True
            offsets = np.arange(len(repeats) + 1)
            surplus = np.append(0, np.cumsum(repeats)) - self._unbroken(
                self.seed_words, offsets
            )
            # For each span start, find the furthest end that still gives enough repeated seeds.
            threshold = surplus + self._unbroken(self.seed_words, overhang)
            ends = len(repeats) - np.searchsorted(
                np.maximum.accumulate(surplus[::-1]), threshold
            )
            ends[ends + overhang - offsets < self.min_words] = 0
            if (mask := np.maximum.accumulate(ends)[positions] > positions).any():
                yield doc_id, hashes[mask], positions[mask]

    def _excerpts(self, docs: Rows) -> Rows:
        """Split each text into excerpts, yielding each excerpt's seeds and their context words."""
        width = 2 * self._reach + self.seed_words
        padding = np.zeros(self._reach, np.uint16)
        for doc_id, positions, open_positions, text in docs:
            words = word_hashes(text)
            digest = xxh3_64_intdigest(text) >> 1
            hashes = ngram_hashes(words, self.seed_words)
            prev = np.append(digest, words)
            is_open = np.zeros(len(words) + 1, bool)
            is_open[open_positions] = True
            # A 16-bit hash collision only sends an extra candidate pair to the alignment step.
            padded = np.concatenate(
                [padding, np.maximum(words.astype(np.uint16), 1), padding]
            )
            positions = np.sort(positions)
            splits = run_starts(positions // _EXCERPT_WORDS).nonzero()[0].tolist()
            for pos in (
                positions[start:end]
                for start, end in pairwise([*splits, len(positions)])
            ):
                seeds = (
                    hashes[pos],
                    pos,
                    prev[pos],
                    is_open[pos],
                    is_open[pos] & ~is_open[pos - 1],
                )
                yield doc_id, pos[0], digest, padded[
                    pos[0] : pos[-1] + width
                ].tobytes(), *seeds

    def _members(self, excerpts: DataFrame, materialize: Materializer) -> DataFrame:
        """Assign open seeds and holders a grid, bucket (``share``) and replica count (``copies``).

        An occurrence that follows an open seed would only repeat that seed's matches among holders
        with the same preceding word. Those preceded by the seed's most common word therefore go to
        grid 1, which has only holders with a different preceding word. The rest go to grid 0, which
        has all holders.
        """
        occurrences = excerpts.selectExpr(
            "id", "digest", "inline(arrays_zip(hash, position, before, is_open, opens))"
        )
        with_grids = occurrences.join(materialize(self._grids(occurrences)), "hash")
        seed_columns = ("hash", "grid", "id", "position", "before", "opens")
        probes = with_grids.selectExpr("*", "int(NOT opens AND before = usual) AS grid")
        probes = probes.filter("is_open AND acrosses[grid] > 0").selectExpr(
            *seed_columns,
            "true AS asks",
            "pmod(xxhash64(id, position), downs[grid]) AS share",
            "acrosses[grid] AS copies",
        )
        deduplicated = aggregate(
            with_grids.filter("id < last_asking AND (downs[0] > 0 OR before != usual)"),
            ["hash", "digest", "position", "before", "usual", "downs", "acrosses"],
            {"id": "min(id)", "opens": "any(opens)"},
        )
        holders = deduplicated.selectExpr(
            "*", "explode(sequence(0, int(before != usual))) AS grid"
        )
        holders = holders.filter("downs[grid] > 0").selectExpr(
            *seed_columns,
            "false AS asks",
            "pmod(xxhash64(id, position), acrosses[grid]) AS share",
            "downs[grid] AS copies",
        )
        return probes.union(holders)

    def _tiles(
        self, members: DataFrame, excerpts: DataFrame, slice_index: int, num_slices: int
    ) -> DataFrame:
        """Build one slice of the tiles, which pair each open-seed bucket with each holder bucket.

        Grid diagonals are assigned to slices round-robin, spreading a hot seed across all slices.
        """
        first = f"pmod({slice_index} - pmod(xxhash64(hash, grid), {num_slices}) - share, {num_slices})"
        slice_members = members.filter(f"{first} < copies").selectExpr(
            "*", f"position DIV {_EXCERPT_WORDS} AS part"
        )
        parts = excerpts.selectExpr(
            "id", f"start DIV {_EXCERPT_WORDS} AS part", "start", "words"
        )
        context_expr = (
            f"substring(words, 2 * (position - start) + 1, {self._around_bytes})"
        )
        replicated = slice_members.join(parts, ["id", "part"]).selectExpr(
            "hash",
            "grid",
            "asks",
            "share",
            f"struct(id, position, before, opens, {context_expr} AS around) AS seed",
            f"explode(sequence({first}, copies - 1, {num_slices})) AS other",
        )
        assigned = replicated.selectExpr(
            "*", "if(asks, share, other) AS down", "if(asks, other, share) AS across"
        )
        side_aggs = {
            "own": "collect_list(seed) FILTER (WHERE asks)",
            "theirs": "collect_list(seed) FILTER (WHERE NOT asks)",
        }
        tiles = collect_lists_after_shuffle(
            assigned, ["hash", "grid", "down", "across"], side_aggs
        )
        fields = ("id", "position", "before", "around")
        return tiles.filter("array_max(own.id) > array_min(theirs.id)").selectExpr(
            "own.opens",
            *(
                f"{side}.{field} AS {side}_{field}"
                for side in side_aggs
                for field in fields
            ),
        )

    def _grids(self, occurrences: DataFrame) -> DataFrame:
        """Return the ``usual`` preceding word and both grids' dimensions per seed with a tile."""
        counts = {
            "asking": "count_if(is_open)",
            "following": "count_if(is_open AND NOT opens)",
            "holding": "count(*)",
            "last_asking": "max(id) FILTER (WHERE is_open)",
        }
        totals = {
            "asking": "sum(asking)",
            "holding": "sum(holding)",
            "last_asking": "max(last_asking)",
            "most": "max(struct(following, holding, before))",
        }
        seed_stats = aggregate(
            aggregate(occurrences, ["hash", "before"], counts), ["hash"], totals
        )
        num_buckets = f"size -> ceil(size / {self.tile_rows})"
        return seed_stats.selectExpr(
            "hash",
            "last_asking",
            "most.before AS usual",
            f"transform(array(asking - most.following, most.following), {num_buckets}) AS downs",
            f"transform(array(holding, holding - most.holding), {num_buckets}) AS acrosses",
        ).filter("downs[0] > 0 OR acrosses[1] > 0")

    def _compare(self, tiles: Rows) -> Rows:
        """Yield the pairs with a span around the seed that could be a passage.

        The span must be long enough, and the source must contain both its ends and enough of its
        n-grams and words.
        """
        for batch in _batch_tiles(tiles):
            (
                is_start,
                ids,
                pos,
                prev,
                probes,
                source_ids,
                source_pos,
                source_prev,
                sources,
            ) = zip(*batch)
            probes = _Side.of(ids, probes)
            sources = _Side.of(source_ids, sources)
            is_start, pos, prev, source_pos, source_prev = map(
                np.concatenate, (is_start, pos, prev, source_pos, source_prev)
            )
            # Padding past the end of one text must not match the padding of another.
            probes.values[probes.values == 0] = -1
            index = _Holders(probes.runs(self._run), sources.runs(self._run))
            rows, slots = self._with_ends(index)
            matches = np.flatnonzero(sources.slots == 0)[probes.tiles[rows]] + slots
            mask = sources.ids[matches] < probes.ids[rows]
            mask &= is_start[rows] | (source_prev[matches] != prev[rows])
            for rows, matches in self._alike(
                probes, sources, index, rows[mask], matches[mask]
            ):
                columns = (
                    probes.ids[rows],
                    pos[rows],
                    sources.ids[matches],
                    source_pos[matches],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _with_ends(self, index: "_Holders") -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and slots that share two n-grams far enough apart to bound a passage."""
        end_matches, matches = np.zeros((2, *index[0].shape), np.uint64)
        end = index.positions
        for start, min_end in reversed(list(enumerate(self._lasts + self._reach))):
            while end > min_end:
                end -= 1
                end_matches |= index[end]
            matches |= index[start] & end_matches
        matches[index.counts() < self._unbroken(self._run, self.min_words)] = 0
        bits = np.unpackbits(matches.view(np.uint8), axis=1, bitorder="little").view(
            bool
        )
        return np.divmod(np.flatnonzero(bits), bits.shape[1])

    def _alike(
        self,
        own: "_Side",
        theirs: "_Side",
        index: "_Holders",
        rows: np.ndarray,
        matches: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Filter pairs of row indices to those with enough shared n-grams and words."""
        order = np.argsort(matches)
        rows, matches = rows[order], matches[order]
        is_first = run_starts(matches)
        bitmap = _WordBitmapIndex(theirs.values[matches[is_first]])
        ranks = np.cumsum(is_first) - 1
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            has_ngram = index.shared(rows[batch], theirs.slots[matches[batch]])
            mask = self._has_words(
                has_ngram, bitmap.shared(own.values[rows[batch]], ranks[batch])
            )
            yield rows[batch][mask], matches[batch][mask]

    def _has_words(self, has_ngram: np.ndarray, has_word: np.ndarray) -> np.ndarray:
        """Check each pair for enough shared n-grams, and ``min_identity`` between two of them.

        Extending a span over shared n-grams can only improve it, so spans end where those stop.
        """
        edges = np.diff(has_ngram, prepend=False, append=False)
        pairs, positions = np.divmod(np.flatnonzero(edges), edges.shape[1])
        pairs, starts, stops = pairs[::2], positions[::2], positions[1::2]
        ngram_counts = np.bincount(pairs, stops - starts, len(edges))
        # Find each segment's bounds in the flattened word mask, and the hit count before them.
        bounds = pairs * has_word.shape[1] + np.array([starts, stops + self._run - 1])
        packed = np.append(np.packbits(has_word, bitorder="little"), 0)
        hits = np.cumsum(_POPCOUNT_TABLE.take(packed))[bounds >> 3]
        hits -= _POPCOUNT_TABLE[packed[bounds >> 3] >> (bounds & 7)]
        firsts, lasts = np.flatnonzero(starts <= self._reach), np.flatnonzero(
            stops > self._reach
        )
        low, high = (
            pairs[lasts].searchsorted(pairs[firsts], side) for side in ("left", "right")
        )
        firsts = firsts.repeat(high - low)
        lasts = lasts[
            np.arange(len(firsts)) + (high - np.cumsum(high - low)).repeat(high - low)
        ]
        lengths = bounds[1, lasts] - bounds[0, firsts]
        is_similar = (
            hits[1, lasts] - hits[0, firsts]
            > self.min_identity * lengths - _ROUNDING_TOLERANCE
        )
        has_span = np.zeros(len(edges), bool)
        has_span[pairs[firsts[is_similar & (lengths >= self.min_words)]]] = True
        return has_span & (ngram_counts >= self._unbroken(self._run, self.min_words))


class _Side(NamedTuple):
    """The open seeds or the holders in a batch of tiles. A slot is a row's index in its tile."""

    ids: np.ndarray
    tiles: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ids: Sequence[np.ndarray], contexts: Sequence[list[bytes]]) -> "_Side":
        tiles = np.repeat(np.arange(len(ids)), [len(doc_ids) for doc_ids in ids])
        slots = np.arange(len(tiles)) - np.searchsorted(tiles, tiles)
        words = np.frombuffer(
            b"".join(chain.from_iterable(contexts)), np.uint16
        ).astype(np.int64)
        return cls(np.concatenate(ids), tiles, slots, words.reshape(len(tiles), -1))

    def runs(self, length: int) -> "_Side":
        return self._replace(values=ngram_hashes(self.values.T, length).T)


class _Holders:
    """Bitmap index from each value in a row of ``own`` to the slots in its tile that contain it.

    Only the bits for earlier documents are reliable: a value found in none of them maps to the
    empty bitmap at index 0.
    """

    def __init__(self, own: _Side, theirs: _Side) -> None:
        self.positions = own.values.shape[1]
        width = theirs.slots.max() // 64 + 1
        value_ids, rows, positions = _find_shared_value_positions(own, theirs)
        is_probe = rows < len(own.ids)
        self._own = np.zeros(own.values.shape, np.intp)
        self._own[rows[is_probe], positions[is_probe]] = value_ids[is_probe]
        is_holder = ~is_probe & (run_starts(value_ids) | run_starts(rows))
        slots = theirs.slots[rows[is_holder] - len(own.ids)]
        table = np.zeros((value_ids.max(initial=0) + 1) * width, np.int64)
        np.add.at(table, value_ids[is_holder] * width + (slots >> 6), 1 << (slots & 63))
        self._table = table.view(np.uint64).reshape(-1, width)

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the holder bitmap for each row's value at ``position``."""
        return self._table.take(self._own[:, position], axis=0)

    def counts(self) -> np.ndarray:
        """Return the maximum number of values each row can share with an earlier document."""
        return np.count_nonzero(self._own, axis=1)

    def shared(self, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """For each (row, slot) pair, return a mask of the row's values that the slot contains."""
        offsets = self._first_bytes[rows]
        offsets += slots[:, None] // 8
        return _has_bit(self._table.view(np.uint8).ravel()[offsets], slots)

    @cached_property
    def _first_bytes(self) -> np.ndarray:
        return self._own * self._table[0].nbytes


class _WordBitmapIndex:
    """Bitmap index from each 16-bit word hash to the rows that contain it. No row contains -1."""

    def __init__(self, words: np.ndarray) -> None:
        self._table = np.zeros((math.ceil(len(words) / 8), 2**16 + 1), np.uint8)
        offsets = self._cells(words, np.arange(len(words)))
        for bit in range(8):
            self._table.ravel()[offsets[bit::8]] |= 1 << bit

    def shared(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a mask of whether each ``words[i, j]`` occurs in the indexed row ``rows[i]``."""
        return _has_bit(self._table.ravel()[self._cells(words, rows)], rows)

    def _cells(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return words + (rows // 8 * self._table.shape[1] + 1)[:, None]


def _has_bit(bitmap_bytes: np.ndarray, members: np.ndarray) -> np.ndarray:
    return bitmap_bytes & (1 << members[:, None] % 8).astype(np.uint8) != 0


def _find_shared_value_positions(
    own: _Side, theirs: _Side
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all occurrences of values that an open seed shares with an earlier holder in its tile.

    Return the 1-based value id, the row index across both sides, and the position of each.
    """
    ids, tiles, _, keys = map(np.concatenate, zip(own, theirs))
    order = np.argsort(ids, kind="stable")
    pos_bits = keys.shape[1].bit_length() + 1
    low_bits = pos_bits + len(ids).bit_length()
    # Key layout, from high bits to low: value hash, row rank, position, side.
    keys += tiles[:, None] << 17
    keys = mix_hash_bits(keys) & -1 << low_bits
    keys += ((np.argsort(order) << pos_bits) + (np.arange(len(ids)) < len(own.ids)))[
        :, None
    ]
    keys += 2 * np.arange(keys.shape[1])
    keys = keys.ravel("K")
    keys.sort()
    starts = run_starts(keys >> low_bits)
    is_probe = keys.astype(np.uint8) & 1
    value_ids = np.cumsum(starts, dtype=np.int32)
    is_shared = np.zeros(value_ids[-1] + 1, bool)
    is_shared[value_ids[1:][(is_probe[1:] > is_probe[:-1]) & ~starts[1:]]] = True
    indices = np.flatnonzero(is_shared.take(value_ids))
    low = keys[indices] & ~(-1 << low_bits)
    return (
        np.cumsum(starts[indices]),
        order[low >> pos_bits],
        (low & ~(-1 << pos_bits)) >> 1,
    )


def _batch_tiles(tiles: Rows) -> Iterator[list[tuple]]:
    """Batch tiles with similar holder counts, since most seeds have only a few holders."""
    pending, sizes = defaultdict(list), Counter()
    for tile in tiles:
        num_seeds = len(tile[0])
        num_holders = len(tile[-1])
        size_class = ((num_holders - 1) // 64).bit_length()
        pending[size_class].append(tile)
        sizes[size_class] += num_seeds + num_holders
        if sizes[size_class] >= _SEED_BATCH_SIZE:
            del sizes[size_class]
            yield pending.pop(size_class)
    yield from pending.values()
