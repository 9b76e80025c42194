"""Find and remove exact and near-duplicate passages across documents.

Seeds (short word n-grams) are sampled from each document. Each seed is joined only with its first
occurrence in the corpus, so the number of pairs grows linearly, not quadratically, with the number
of documents sharing a passage. The seeds of each document pair are then chained and aligned.

The first document containing a seed may have only part of the passage. So wherever the short seeds
are inconclusive for a passage-length run of words, that whole run is also used as a long seed.

This finds exact copies cheaply, but closely spaced edits can break every sampled seed. The
remaining words are searched with dense seeds, which start at every word and are too short for the
edits to break them all. Dense seeds that yield no passage against their first occurrence are then
checked against all earlier documents that contain them.

The dense seeds and the texts of all pairs are several times the size of the corpus. They are
shuffled in slices, each of which frees its disk space before the next one starts.
"""

import math
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from millrace.functions.names import quoted
from millrace.llm.chaining import (
    Match,
    align,
    flag_unextendable_chains,
    build_chains,
    merge_seeds,
    filter_viable_chains,
)
from millrace.llm.holders import HolderSearch
from millrace.llm.repeats import trace_first_occurrences
from millrace.llm.steps import (
    SliceRunner,
    Materializer,
    collect_lists_after_shuffle,
    stored,
    workspace,
)
from millrace.llm.tasks import Rows, map_rows
from millrace.llm.words import (
    combine_hashes,
    ngram_hashes,
    deduplicate_by_id,
    select_id_and_text,
    word_hashes,
    word_keys,
)
from millrace.operators.combine import aggregate

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_PASSAGE_SCHEMA = """id long, source_doc_id long, start_word long, end_word long,
    source_start_word long, source_end_word long, edits long"""
# Approximate size of a seed in a compressed shuffle, as a packed array element and as a row.
_PACKED_SEED_BYTES = 12
_SEED_ROW_BYTES = 16
_MIN_SLICE_BYTES = 64 * 2**20
# Up to this many chains, aligning them directly is faster than prefiltering them.
_FEW_CHAINS = 4


@dataclass(frozen=True)
class PassageFinder:
    """Finds passages of at least ``min_words`` that also occur in a document with a smaller id.

    A passage has at least ``min_identity`` of its words unchanged, and at most ``max_gap``
    consecutive edits. ``seed_words``, ``window`` and ``min_seed_span`` control the sampled search:
    the seed with the smallest hash in every ``window`` consecutive seeds is selected, and two
    documents are aligned if their shared seeds span ``min_seed_span`` words. Dense seeds are
    derived from ``min_identity`` instead.

    A passage is found even if other documents contain parts of it. It starts and ends with three
    unchanged words.

    ``slice_bytes`` is the approximate volume of seeds or pairs shuffled at a time, and defaults to
    the size of the corpus text. It trades disk space for runtime and does not affect the result.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 10
    seed_words: int = 8
    window: int = 6
    min_seed_span: int = 16
    slice_bytes: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must be above 0 and at most 1")
        if min(self.seed_words, self.window) < 1:
            raise ValueError("seed_words and window must be positive")
        if self.min_words < max(self.seed_words + self.window - 1, self.min_seed_span):
            raise ValueError(
                "min_words must reach seed_words + window - 1 and min_seed_span"
            )
        if self.slice_bytes is not None and self.slice_bytes < 1:
            raise ValueError("slice_bytes must be positive")

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per repeated passage, with its source document as ``source_doc_id``.

        ``start_word`` and ``end_word`` form a zero-based, half-open range, as do
        ``source_start_word`` and ``source_end_word``. ``n_words``, ``edits`` and ``identity``
        describe the match. Passages from different sources may overlap. The first occurrence of a
        passage is not reported, and repeats within one document are ignored.

        Texts are never truncated. Null, empty and short texts and rows without an id have no
        passages. Rows are deduplicated by id, keeping the longest text. Empty input returns no
        rows.
        """
        texts = deduplicate_by_id(select_id_and_text(docs, id_column, text_column))
        with workspace(docs.sparkSession) as materialize:
            sizes = materialize(texts.selectExpr("id", "length(text) AS bytes"))
            corpus_bytes = _total_bytes(sizes)
            slice_bytes = self.slice_bytes or max(corpus_bytes, _MIN_SLICE_BYTES)
            find_passages = partial(self._passages, texts, sizes)
            # Words average about six bytes, and two of every window + 1 words start a sampled seed.
            estimated_words = corpus_bytes // 6
            estimated_seeds = 2 * estimated_words // (self.window + 1)
            with workspace(docs.sparkSession) as materialize_temp:
                short_seeds = trace_first_occurrences(
                    texts, self._short_seeds, estimated_seeds, materialize_temp
                )
                long_seeds = self._repeated_runs(texts, short_seeds, materialize_temp)
                sampled_seeds = _with_seed_length(short_seeds, self.seed_words).union(
                    _with_seed_length(long_seeds, self.min_words)
                )
                passages = materialize(
                    find_passages(
                        sampled_seeds,
                        self.min_seed_span,
                        SliceRunner(materialize_temp, slice_bytes),
                    )
                )

            slice_runner = SliceRunner(materialize, slice_bytes)
            seed_length = self._dense_words
            search = HolderSearch(
                seed_length, self.min_words, self.min_identity, self.max_gap
            )
            with workspace(docs.sparkSession) as materialize_temp:
                temp_runner = SliceRunner(materialize_temp, slice_bytes)
                dense_seeds = self._repeated_dense(
                    texts, passages, estimated_words, temp_runner
                )
                dense_bytes = dense_seeds.count() * _SEED_ROW_BYTES
                unresolved_seeds = dense_seeds.filter("is_open")
                new_passages = find_passages(
                    _with_seed_length(unresolved_seeds, seed_length),
                    self._dense_span,
                    temp_runner,
                )
                passages = materialize(_added(passages, new_passages))
                unresolved_seeds = materialize(
                    search.promising(
                        self._uncovered(unresolved_seeds, passages), passages
                    )
                )
                occurrences = slice_runner(
                    partial(_find_occurrences, dense_seeds, unresolved_seeds),
                    dense_bytes,
                )

            seeds = _with_seed_length(
                search.pairs(texts, occurrences, unresolved_seeds, slice_runner),
                seed_length,
            )
            passages = _added(passages, find_passages(seeds, seed_length, slice_runner))
            max_length_expr = (
                "greatest(end_word - start_word, source_end_word - source_start_word)"
            )
            with_metrics = passages.selectExpr(
                "*",
                "end_word - start_word AS n_words",
                f"1 - edits / {max_length_expr} AS identity",
            )
            return stored(with_metrics.withColumnRenamed("id", id_column))

    def _passages(
        self,
        texts: DataFrame,
        sizes: DataFrame,
        seeds: DataFrame,
        min_span: int,
        slice_runner: SliceRunner,
    ) -> DataFrame:
        """Find passages in document pairs whose shared seeds span at least ``min_span`` words."""

        def align_slice(number: int, slices: int) -> DataFrame:
            slice_pairs = chained_pairs.filter(f"pmod(turn, {slices}) = {number}")
            # Join the source text last: many rows may share it, and this avoids shuffling it again.
            with_texts = slice_pairs.join(texts, "id").join(
                texts.selectExpr("id AS source", "text AS source_text"), "source"
            )
            with_texts = with_texts.select(
                "id", "source", "chains", "text", "source_text"
            )
            return map_rows(with_texts, self._align, _PASSAGE_SCHEMA).distinct()

        schema = "id long, source long, chains array<int>"
        pairs = map_rows(_group_shared_seeds(seeds, min_span), self._chain, schema)
        # Assign each document's pairs to slices round-robin to avoid skew from copies of long texts.
        slice_key_expr = "bigint(hash(id)) + row_number() OVER (PARTITION BY id ORDER BY source) AS turn"
        chained_pairs = slice_runner.store(pairs.selectExpr("*", slice_key_expr))
        return slice_runner(align_slice, _total_bytes(chained_pairs.join(sizes, "id")))

    @property
    def _worst_passages(self) -> list[tuple[int, int]]:
        """Worst-case (unchanged words, edits) per passage length. Longer ones are easier to seed."""
        lengths = range(self.min_words, 2 * self.min_words)
        return [
            (unchanged := math.ceil(self.min_identity * n), n - unchanged)
            for n in lengths
        ]

    @cached_property
    def _dense_words(self) -> int:
        """Dense seed length: the number of consecutive unchanged words guaranteed in any passage."""
        return min(
            math.ceil(unchanged / (edits + 1))
            for unchanged, edits in self._worst_passages
        )

    @property
    def _dense_span(self) -> int:
        """Minimum number of words spanned by the intact dense seeds of any passage."""
        overlap = self._dense_words - 1
        return min(
            unchanged - edits * overlap for unchanged, edits in self._worst_passages
        )

    def _repeated_dense(
        self,
        texts: DataFrame,
        passages: DataFrame,
        estimated_words: int,
        slice_runner: SliceRunner,
    ) -> DataFrame:
        """Find all occurrences of dense seeds that any document repeats outside its passages."""
        with_bounds = slice_runner.store(
            texts.join(_aggregate_passage_bounds(passages), "id", "left")
        )
        slices = slice_runner.count(estimated_words * _PACKED_SEED_BYTES)
        extractors = (
            partial(self._dense_seeds, number, slices) for number in range(slices)
        )
        slice_results = [
            trace_first_occurrences(
                with_bounds, extractor, estimated_words // slices, slice_runner.store
            )
            for extractor in extractors
        ]
        return reduce(DataFrame.union, slice_results)

    def _dense_seeds(
        self, number: int, slices: int, text: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extract one slice of a text's dense seeds, marking those inside a passage as resolved."""
        words = word_keys(text)
        is_too_short = len(words) < self.min_identity * self.min_words
        ngrams = ngram_hashes(words[:0] if is_too_short else words, self._dense_words)
        # Slice on the high bits so that each slice stays distributed across all buckets.
        positions = np.flatnonzero((ngrams >> 32) % slices == number)
        encoded_positions = positions.copy()
        for start, end in bounds.reshape(-1, 2).tolist():
            covered = slice(
                *positions.searchsorted([start, end - self._dense_words + 1])
            )
            encoded_positions[covered] = ~positions[covered]
        return ngrams[positions], encoded_positions

    def _uncovered(self, seeds: DataFrame, passages: DataFrame) -> DataFrame:
        """Return the dense seeds that are not contained in any of the passages."""
        spans = aggregate(
            passages, ["id"], {"spans": "collect_set(struct(start_word, end_word))"}
        )
        is_in_span = (
            f"span.start_word <= here AND here + {self._dense_words} <= span.end_word"
        )
        is_uncovered = f"spans IS NULL OR NOT exists(spans, span -> {is_in_span})"
        return seeds.join(spans, "id", "left").filter(is_uncovered).drop("spans")

    def _short_seeds(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ngrams = ngram_hashes(word_hashes(text), self.seed_words)
        positions = _winnow(ngrams, self.window, self.seed_words)
        return ngrams[positions], positions

    def _repeated_runs(
        self, texts: DataFrame, short_seeds: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Find repeated long seeds in documents that have enough repeated short seeds."""
        min_seeds = len(self._inner_offsets) // (self.seed_words + self.window - 1)
        seeds_by_doc = collect_lists_after_shuffle(
            short_seeds, ["id"], {"seeds": "collect_list(struct(here, source, there))"}
        )
        candidates = texts.join(
            seeds_by_doc.filter(f"size(seeds) >= {min_seeds}"), "id"
        ).selectExpr(
            "id", "text", "seeds.here", "seeds.source", "seeds.there", "id AS doc_id"
        )
        return trace_first_occurrences(
            candidates, self._long_seeds, short_seeds.count() * self.window, materialize
        )

    @property
    def _inner_offsets(self) -> range:
        """Offsets in a run of ``min_words`` where seed selection is independent of its context."""
        return range(
            self.window - 1, self.min_words - self.seed_words - self.window + 2
        )

    def _long_seeds(
        self,
        text: bytes,
        positions: np.ndarray,
        sources: np.ndarray,
        source_positions: np.ndarray,
        doc_id: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extract the runs of ``min_words`` that repeated short seeds neither rule out nor resolve.

        A run is ruled out if it has a unique inner seed, and resolved if it lies within a single
        match with an earlier document. Neither applies to the first occurrence of a repeated run.
        """
        last_offset = self.min_words - self.seed_words
        inner_offsets = self._inner_offsets
        if (
            self._unbroken_span(positions, sources, source_positions)
            <= len(inner_offsets) - 2 * self.window
        ):
            return sources[:0], positions[:0]
        ngrams = ngram_hashes(word_hashes(text), self.seed_words)
        unique_seed_positions = np.setdiff1d(
            _winnow(ngrams, self.window, self.seed_words), positions, True
        )
        starts = np.arange(len(ngrams) - last_offset)
        is_unresolved = np.searchsorted(
            unique_seed_positions, starts + inner_offsets.start
        ) >= np.searchsorted(unique_seed_positions, starts + inner_offsets.stop)
        earlier_sources, counts = np.unique(
            sources[sources < doc_id], return_counts=True
        )
        for source in earlier_sources[counts * self.seed_words >= self.min_words]:
            source_mask = sources == source
            for match in merge_seeds(
                positions[source_mask], source_positions[source_mask], self.seed_words
            ):
                is_unresolved[match.start : max(match.end - self.min_words + 1, 0)] = (
                    False
                )
        # Swap bytes so that the two rounds of hash combining do not give words equal weights.
        run_hashes = combine_hashes(
            ngrams.byteswap(), [*range(0, last_offset, self.seed_words), last_offset]
        )
        return run_hashes[is_unresolved], starts[is_unresolved]

    def _unbroken_span(
        self, positions: np.ndarray, sources: np.ndarray, source_positions: np.ndarray
    ) -> int:
        """Return the longest span between repeated seeds that might contain no unique seed."""
        longest = 0
        span_start = 0
        prev_position = -math.inf
        prev_origin = None
        for position, *origin in sorted(
            zip(positions.tolist(), sources.tolist(), source_positions.tolist())
        ):
            # Consecutive seeds are over a window apart only if they are identical (repetitive text).
            if position - prev_position > self.window and origin != prev_origin:
                span_start = position
            longest = max(longest, position - span_start)
            prev_position = position
            prev_origin = origin
        return longest

    def _chain(self, pairs: Rows) -> Rows:
        """Yield each pair's matches as a flat array, with each match prefixed by its chain id."""
        for doc_id, source, *seeds in pairs:
            chains = build_chains(merge_seeds(*seeds))
            matches = [
                (chain_id, *match)
                for chain_id, chain in enumerate(chains)
                for match in chain
            ]
            yield doc_id, source, np.array(matches, np.int32).ravel()

    def _align(self, pairs: Rows) -> Rows:
        cached_word_keys = lru_cache(maxsize=4)(word_keys)
        for doc_id, source_id, flat_matches, text, source_text in pairs:
            words = cached_word_keys(text)
            source_words = cached_word_keys(source_text)
            chains_by_id: dict[int, list[Match]] = {}
            for chain_id, *match in flat_matches.reshape(-1, 4).tolist():
                chains_by_id.setdefault(chain_id, []).append(Match(*match))
            chains, covered = list(chains_by_id.values()), bytearray(len(words))
            if len(chains) > _FEW_CHAINS:
                thresholds = self.min_words, self.min_identity, self.max_gap
                chains = filter_viable_chains(words, source_words, chains, *thresholds)
            unextendable = [False] * len(chains)
            if len(chains) > _FEW_CHAINS:
                unextendable = flag_unextendable_chains(
                    words, source_words, chains, self.min_words, self.max_gap
                )
            for chain, is_unextendable in zip(chains, unextendable):
                uncovered = [
                    match
                    for match in chain
                    if covered.find(0, match.start, match.end) >= 0
                ]
                if not uncovered or is_unextendable and uncovered == chain:
                    continue
                for passage in align(
                    words, source_words, uncovered, self.min_identity, self.max_gap
                ):
                    if (length := passage.end - passage.start) >= self.min_words:
                        covered[passage.start : passage.end] = b"\1" * length
                        yield doc_id, source_id, *passage


def remove_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the passages from each row with an id, returning ``text`` and ``words_removed``.

    Words are removed with their trailing whitespace; the rest is unchanged. Null becomes empty.
    """

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, text, bounds in rows:
            if not len(bounds):
                yield doc_id, text, 0
                continue
            words = _WORD_AND_SPACE.findall(text)
            for start, end in bounds.reshape(-1, 2).tolist():
                words[start:end] = [b""] * len(words[start:end])
            leading_whitespace = text[: len(text) - len(text.lstrip())]
            yield doc_id, leading_whitespace + b"".join(words), words.count(b"")

    spans = _aggregate_passage_bounds(
        passages.selectExpr(f"{quoted(id_column)} AS id", "start_word", "end_word")
    )
    with_bounds = select_id_and_text(docs, id_column, text_column).join(
        spans, "id", "left"
    )
    return map_rows(
        with_bounds, remove_spans, "id long, text binary, words_removed long"
    ).selectExpr(f"id AS {quoted(id_column)}", "string(text) AS text", "words_removed")


def _aggregate_passage_bounds(passages: DataFrame) -> DataFrame:
    bounds_expr = "flatten(collect_list(array(start_word, end_word)))"
    return aggregate(passages, ["id"], {"bounds": bounds_expr})


def _total_bytes(sizes: DataFrame) -> int:
    return sizes.selectExpr("sum(bytes)").first()[0] or 0


def _filter_to_slice(seeds: DataFrame, number: int, slices: int) -> DataFrame:
    return seeds.filter(f"pmod(xxhash64(hash), {slices}) = {number}")


def _find_occurrences(
    seeds: DataFrame, wanted: DataFrame, number: int, slices: int
) -> DataFrame:
    """Find the occurrences of the hashes in ``wanted`` within one slice of the seeds."""
    slice_seeds = _filter_to_slice(seeds, number, slices).selectExpr(
        "hash", "id", "here AS position"
    )
    return slice_seeds.join(wanted.select("hash").distinct(), "hash", "left_semi").drop(
        "hash"
    )


def _with_seed_length(seeds: DataFrame, seed_length: int) -> DataFrame:
    return seeds.selectExpr("id", "here", "source", "there", f"{seed_length} AS words")


def _group_shared_seeds(seeds: DataFrame, min_span: int) -> DataFrame:
    """Collect seed positions per (document, source) pair spanning at least ``min_span`` words."""
    aggregations = {
        "span": "max(here + words) - min(here)",
        "anchors": "collect_list(struct(here, there, words))",
    }
    pairs = collect_lists_after_shuffle(
        seeds.filter("id > source"), ["id", "source"], aggregations
    )
    return pairs.filter(f"span >= {min_span}").select(
        "id", "source", "anchors.here", "anchors.there", "anchors.words"
    )


def _added(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``existing`` plus the ``candidates`` that cover new words, earliest source first."""

    def select_passages(docs: Rows) -> Rows:
        for doc_id, flat_passages in docs:
            passages = flat_passages.reshape(-1, 7).tolist()
            covered = np.zeros(max(end for _, _, _, end, *_ in passages), bool)
            for is_new, source, start, end, *rest in passages:
                if not (is_new and covered[start:end].all()):
                    covered[start:end] = True
                    yield doc_id, source, start, end, *rest

    combined = existing.selectExpr("*", "0L AS is_new").union(
        candidates.selectExpr("*", "1L AS is_new")
    )
    flatten_expr = f"flatten(sort_array(collect_list(array(is_new, {', '.join(existing.columns[1:])}))))"
    return map_rows(
        aggregate(combined, ["id"], {"flat": flatten_expr}),
        select_passages,
        _PASSAGE_SCHEMA,
    )


def _winnow(ngrams: np.ndarray, window: int, ngram_size: int) -> np.ndarray:
    """Return the positions with the minimum hash in any sliding window of ``window`` n-grams."""
    window = min(window, len(ngrams))
    num_windows = len(ngrams) - window + 1
    min_hashes = ngrams[:num_windows].copy()
    for shift in range(1, window):
        np.minimum(min_hashes, ngrams[shift : shift + num_windows], out=min_hashes)
    is_selected = np.zeros(len(ngrams), bool)
    for shift in range(window):
        is_selected[shift : shift + num_windows] |= (
            ngrams[shift : shift + num_windows] == min_hashes
        )
    positions = np.flatnonzero(is_selected)
    # Repetitive text like "no no no ..." would make every word a seed; keep only enough to cover it.
    hashes = ngrams[positions]
    blocks = positions // ngram_size
    is_repeat = hashes[1:] == hashes[:-1]
    keep_mask = np.ones(len(positions), bool)
    keep_mask[1:-1] = ~(is_repeat[:-1] & is_repeat[1:] & (blocks[1:-1] == blocks[:-2]))
    return positions[keep_mask]
