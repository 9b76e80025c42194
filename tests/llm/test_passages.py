import random
from functools import cache, partial
from itertools import combinations

import numpy as np
import pytest

from millrace import scratch
from millrace.llm import holders, queries
from millrace.llm.chaining import Match, align, build_chains, edit_distance
from millrace.llm.holders import HolderSearch
from millrace.llm.passages import PassageFinder, remove_passages
from millrace.llm.tasks import map_rows
from millrace.llm.words import ngram_hashes, word_hashes
from millrace.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents, apply_random_edits, sample, random_words

SPAN_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start_word",
    "end_word",
    "source_start_word",
    "edits",
)


def reference_edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(second):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (word != other_word)
                )
            )
    return row[-1]


def find_exact_duplicate_positions(
    texts: dict[int, np.ndarray], length: int = 50
) -> set[tuple[int, int]]:
    """Find by brute force each (doc_id, word position) in an n-gram seen in an earlier document."""
    first_doc_by_hash, duplicate_positions = {}, set()
    for doc_id, text in sorted(texts.items()):
        for start in range(len(text) - length + 1):
            ngram_hash = hash(text[start : start + length].tobytes())
            if first_doc_by_hash.setdefault(ngram_hash, doc_id) != doc_id:
                duplicate_positions.update(
                    (doc_id, pos) for pos in range(start, start + length)
                )
    return duplicate_positions


def get_covered_positions(passages) -> set[tuple[int, int]]:
    return {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }


def replace_words(rng: random.Random, original: list[str], positions) -> list[str]:
    return [
        random_words(rng, 1)[0] if n in positions else word
        for n, word in enumerate(original)
    ]


def test_edit_distance_matches_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        first, second = (rng.integers(4, size=rng.integers(9)) for _ in range(2))
        assert edit_distance(first, second) == reference_edit_distance(first, second)


def test_edit_distance_matches_reference_for_long_gaps():
    rng = np.random.default_rng(25)
    for _ in range(30):
        first, second = (rng.integers(6, size=rng.integers(150)) for _ in range(2))
        assert edit_distance(first, second) == reference_edit_distance(
            first.tolist(), second.tolist()
        )


def test_best_chain_matches_brute_force():
    def gap_cost(previous: Match, current: Match) -> float:
        gaps = current.start - previous.end, current.source_start - previous.source_end
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    @cache
    def best_score_ending_at(last: Match, matches: tuple) -> float:
        predecessors = (match for match in matches if match.end <= last.start)
        gains = (
            best_score_ending_at(match, matches) - gap_cost(match, last)
            for match in predecessors
        )
        return last.length + max([0, *gains])

    rng = random.Random(7)
    for _ in range(50):
        spans = (
            (rng.randrange(150), rng.randrange(150), rng.randrange(1, 20))
            for _ in range(40)
        )
        matches = tuple(sorted(Match(*span) for span in spans))
        best_chain, *other_chains = build_chains(matches)
        score = sum(match.length for match in best_chain) - sum(
            map(gap_cost, best_chain, best_chain[1:])
        )
        assert score == max(best_score_ending_at(last, matches) for last in matches)
        assert tuple(sorted(sum(other_chains, best_chain))) == matches


def test_finds_exact_passage_bounds_and_ignores_edge_case_rows(spark, like_a_cluster):
    rng = random.Random(8)
    min_passage = random_words(rng, 50)
    article = random_words(rng, 200)
    long_doc = random_words(rng, 80_000)
    edited_article = article[:70] + ["changed"] + article[71:120]
    edited_article += article[123:160] + ["two", "more"] + article[160:]
    texts = {
        1: min_passage + article,
        2: random_words(rng, 7) + min_passage + random_words(rng, 30) + min_passage,
        3: random_words(rng, 20) + min_passage[1:] + random_words(rng, 20),
        4: edited_article,
        5: article[100:] + random_words(rng, 40) + article[:100],
        6: long_doc,
        7: [word.upper() for word in long_doc[-60:]],
        8: random_words(rng, 60) * 2,
        9: ["no"] * 300,
        10: ["no"] * 70,
    }
    rows = [(n, " ".join(text)) for n, text in texts.items()]
    rows += [rows[3], (11, None), (12, ""), (None, rows[0][1])]
    docs = make_documents(spark, rows)
    passages_df = PassageFinder().find(docs)
    expected = [(2, 1, 7, 57, 0, 0), (2, 1, 87, 137, 0, 0), (4, 1, 0, 199, 50, 6)]
    expected += [(10, 9, 0, 70, 0, 0)]
    expected += [
        (5, 1, 0, 100, 150, 0),
        (5, 1, 140, 240, 50, 0),
        (7, 6, 0, 60, 79_940, 0),
    ]
    assert_rows_equal(passages_df.select(*SPAN_COLUMNS), expected)

    deduplicated = {
        row.doc_id: row[1:] for row in remove_passages(docs, passages_df).collect()
    }
    assert deduplicated[2] == (" ".join([*texts[2][:7], *texts[2][57:87], ""]), 100)
    assert (deduplicated[1], deduplicated[4], deduplicated[11]) == (
        (rows[0][1], 0),
        ("", 199),
        ("", 0),
    )


def test_traces_many_edited_copies_to_earliest_source(spark):
    rng = random.Random(9)
    passage = random_words(rng, 120)
    texts = [passage] + [
        random_words(rng, 30) + apply_random_edits(rng, passage, 5) for _ in range(200)
    ]
    passages = (
        PassageFinder()
        .find(make_documents(spark, enumerate(map(" ".join, texts))))
        .collect()
    )
    assert {row.doc_id for row in passages if row.source_doc_id == 0} == set(
        range(1, 201)
    )
    assert len(passages) < 400
    for row in passages[:40]:
        words = texts[row.doc_id][row.start_word : row.end_word]
        source_words = texts[row.source_doc_id][
            row.source_start_word : row.source_end_word
        ]
        assert (
            row.n_words >= 105
            and reference_edit_distance(words, source_words) <= row.edits <= 12
        )


def test_finds_evenly_edited_copies_down_to_min_identity(spark):
    rng, texts, expected = random.Random(16), [], []
    cases = [(60, range(4, 57, step)) for step in range(5, 13)]
    cases += [(50, [3, 7, 11, 15, 20, 25, 30, 35, 40, 45]), (50, range(10, 47, 4))]
    for length, edit_positions in cases:
        passage = random_words(rng, length)
        texts += [
            passage,
            random_words(rng, 9)
            + replace_words(rng, passage, edit_positions)
            + random_words(rng, 9),
        ]
        expected.append(
            (len(texts) - 1, len(texts) - 2, 9, 9 + length, 0, len(edit_positions))
        )
    texts.append(replace_words(rng, texts[0], range(4, 57, 4)))
    passages_df = PassageFinder().find(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(passages_df.select(*SPAN_COLUMNS), expected)


def test_finds_passage_when_earlier_documents_contain_all_its_fragments(spark):
    passage = random_words(random.Random(12), 70)
    texts = [
        passage[:45],
        passage[25:],
        ["no"] * 30,
        passage,
        passage,
        ["no"] * 55,
        ["no"] * 130,
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    modified_df = remove_passages(docs, PassageFinder().find(docs)).filter(
        "words_removed > 0"
    )
    assert_rows_equal(modified_df, [(4, "", 70), (6, "", 130)])


def test_finds_edited_copy_when_earlier_documents_contain_all_its_fragments(
    spark, like_a_cluster
):
    rng, texts, expected = random.Random(17), [], []
    for edit_positions in ([35], range(4, 66, 8), range(4, 66, 5)):
        passage = random_words(rng, 70)
        texts += [
            passage[:45],
            passage[25:],
            passage,
            replace_words(rng, passage, edit_positions),
        ]
        expected.append((len(texts) - 1, len(texts) - 2, 0, 70, 0, len(edit_positions)))
    passages_df = PassageFinder().find(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(passages_df.select(*SPAN_COLUMNS), expected)


@pytest.mark.parametrize("tile_rows", [16, 1024])
def test_selects_correct_source_among_documents_sharing_a_line(
    spark, monkeypatch, tile_rows
):
    search = partial(HolderSearch, tile_rows=tile_rows)
    monkeypatch.setattr("millrace.llm.passages.HolderSearch", search)
    rng = random.Random(18)
    shared_line = random_words(rng, 10)
    texts = [shared_line + random_words(rng, 40) for _ in range(100)]
    texts.append(replace_words(rng, texts[90], range(10, 47, 4)))
    passages_df = PassageFinder().find(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(passages_df.select(*SPAN_COLUMNS), [(100, 90, 0, 50, 0, 10)])


def test_compares_documents_sharing_a_line_once_and_skips_short_phrases(
    spark, monkeypatch
):
    def map_rows_spy(df, function, schema):
        if "theirs_id" in df.columns:
            comparison_counts.append(
                df.selectExpr("sum(size(own_id) * size(theirs_id))").first()[0]
            )
        return map_rows(df, function, schema)

    monkeypatch.setattr(holders, "map_rows", map_rows_spy)
    rng, comparison_counts = random.Random(19), []
    shared_line = random_words(rng, 14)
    short_phrase = random_words(rng, 9)
    texts = [shared_line + random_words(rng, 36) for _ in range(100)]
    texts += [
        replace_words(rng, shared_line, [n]) + random_words(rng, 36) for n in range(10)
    ]
    texts += [short_phrase + random_words(rng, 50) for _ in range(200)]
    texts.append(replace_words(rng, texts[90], range(14, 47, 4)))
    passages_df = PassageFinder().find(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(passages_df.select(*SPAN_COLUMNS), [(310, 90, 0, 50, 0, 9)])
    assert 0 < sum(comparison_counts) < 1.5 * 111**2


def test_batches_small_tiles_without_mixing_seeds(monkeypatch):
    def holders_spy(targets, sources):
        batch_sizes.append(len(targets))
        return original_cls(targets, sources)

    original_cls, batch_sizes = holders._Holders, []
    monkeypatch.setattr(holders, "_Holders", holders_spy)
    rng = np.random.default_rng(22)
    search = HolderSearch(4, 50, 0.8, 10)
    context, other_context = rng.integers(
        1, 2**16, (2, search._around_bytes // 2), np.uint16
    )
    tiles = []
    for n in range(300):
        targets = (
            np.array([True]),
            *np.array([[1000 + n], [7], [0]]),
            [context.tobytes()],
        )
        sources = np.array([[n, 500 + n, 2000 + n], [8, 9, 10], [0, 0, 0]])
        tiles.append(
            (
                *targets,
                *sources,
                [context.tobytes(), other_context.tobytes(), context.tobytes()],
            )
        )
    assert sorted(search._compare(iter(tiles))) == [
        (1000 + n, 7, n, 8) for n in range(300)
    ]
    assert len(batch_sizes) < 40


def test_tiled_comparison_matches_brute_force():
    def is_similar(words: list[int], source_words: list[int]) -> bool:
        source_trigrams = set(zip(source_words, source_words[1:], source_words[2:]))
        shared_starts = [
            n
            for n, trigram in enumerate(zip(words, words[1:], words[2:]))
            if trigram in source_trigrams and all(trigram)
        ]
        cumulative_hits = np.cumsum(
            [0, *(word != 0 and word in source_words for word in words)]
        ).tolist()
        return len(shared_starts) >= 18 and any(
            5 * (cumulative_hits[last + 3] - cumulative_hits[first])
            >= 4 * (last + 3 - first)
            for first, last in combinations(shared_starts, 2)
            if first <= search._reach <= last and last + 3 - first >= 50
        )

    rng = np.random.default_rng(26)
    search = HolderSearch(4, 50, 0.8, 10)
    tiles = []
    expected = []
    original = rng.integers(1, 2**16, 220)
    seed_slice = slice(search._reach, search._reach + 4)
    for tile_index, size in enumerate([4, 9, 30, 70, 140]):
        is_edited = rng.random((size, 220)) < rng.uniform(0.05, 0.3, (size, 1))
        texts = np.where(is_edited, rng.integers(1, 2**16, (size, 220)), original)
        texts[:, seed_slice], texts[::3, :90], texts[::4, 125:] = (
            original[seed_slice],
            0,
            0,
        )
        ids, contexts = rng.permutation(size), [
            text.astype(np.uint16).tobytes() for text in texts
        ]
        columns = ids, np.full(size, tile_index), np.zeros(size, np.int64), contexts
        tiles.append((np.ones(4, bool), *(column[:4] for column in columns), *columns))
        expected += [
            (ids[row], tile_index, ids[source_row], tile_index)
            for row, source_row in np.argwhere(ids[:4, None] > ids)
            if is_similar(texts[row].tolist(), texts[source_row].tolist())
        ]
    assert len(expected) > 50 and sorted(search._compare(iter(tiles))) == sorted(
        expected
    )


def test_exact_duplicates_do_not_materialize_one_row_per_word(spark, monkeypatch):
    def materialize_spy(df, within=None):
        result_df = materialize(df, within)
        row_counts.append(result_df.count())
        return result_df

    materialize = scratch.materialize
    row_counts = []
    rng = random.Random(27)
    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    texts = [" ".join(random_words(rng, 1000)) for _ in range(5)] * 2
    passages_df = PassageFinder().find(make_documents(spark, enumerate(texts)))
    assert_rows_equal(
        passages_df.select(*SPAN_COLUMNS), [(n + 5, n, 0, 1000, 0, 0) for n in range(5)]
    )
    assert max(row_counts) < 4000


def make_seeded_pair(
    finder: PassageFinder, text: list[str], source: list[str], length: int
) -> tuple:
    """Return a text pair with the chains built from all shared n-grams of ``length`` words."""
    texts = [" ".join(words).encode() for words in (text, source)]
    hashes, source_hashes = (
        ngram_hashes(word_hashes(encoded), length) for encoded in texts
    )
    return (
        *next(
            finder._chain(
                [(1, 0, *np.nonzero(hashes[:, None] == source_hashes), length)]
            )
        ),
        *texts,
    )


def test_skips_alignment_for_chains_that_cannot_reach_min_length(monkeypatch):
    def align_spy(*args):
        aligned_chains.append(args[2])
        return align(*args)

    monkeypatch.setattr("millrace.llm.passages.align", align_spy)
    rng = random.Random(23)
    finder = PassageFinder()
    aligned_chains = []
    passage = random_words(rng, 50)
    text = passage + random_words(rng, 300) + ["no"] * 500
    pair = make_seeded_pair(
        finder, text, ["no"] * 20 + random_words(rng, 40) + passage, 4
    )
    assert list(finder._align([pair])) == [(1, 0, 0, 50, 60, 110, 0)]
    assert aligned_chains == [[Match(0, 60, 50)]]


def test_skips_alignment_for_repeated_word_runs_just_below_min_length(monkeypatch):
    def align_spy(*args):
        aligned_chains.append(args[2])
        return align(*args)

    monkeypatch.setattr("millrace.llm.passages.align", align_spy)
    rng = random.Random(28)
    finder = PassageFinder()
    aligned_chains = []
    passage = random_words(rng, 50)
    text = passage + random_words(rng, 300) + ["no"] * 55
    source = ["no"] * 45 + random_words(rng, 40) + passage
    seeds = np.array([(0, 85, 50), *((350 + n, 0, 4) for n in range(52))])
    indexed_seeds = np.column_stack([range(len(seeds)), seeds]).ravel()
    pair = 1, 0, indexed_seeds, " ".join(text).encode(), " ".join(source).encode()
    assert list(finder._align([pair])) == [(1, 0, 0, 50, 85, 135, 0)]
    assert aligned_chains == [[Match(0, 85, 50)]]


@pytest.mark.parametrize(
    ("length", "identity", "gap"), [(4, 0.8, 10), (3, 0.7, 2), (2, 0.6, 1)]
)
def test_chain_pruning_preserves_all_passages(monkeypatch, length, identity, gap):
    rng = random.Random(24)
    finder = PassageFinder(16, identity, gap)
    pairs = []
    for _ in range(200):
        source = random_words(rng, 40) + ["no"] * rng.randrange(4, 20)
        text = source[:4] + random_words(rng, 12)
        for word in source:
            text += rng.choices(
                [[word], [], random_words(rng, rng.randrange(1, 4))], [8, 1, 1]
            )[0]
        pairs.append(make_seeded_pair(finder, text, source, length))
    monkeypatch.setattr("millrace.llm.passages._FEW_CHAINS", float("inf"))
    expected = list(finder._align(pairs))
    monkeypatch.setattr("millrace.llm.passages._FEW_CHAINS", 0)
    assert len(expected) > 50 and list(finder._align(pairs)) == expected


def test_shuffles_seeds_tiles_and_pairs_in_bounded_slices(
    spark, monkeypatch, like_a_cluster
):
    def map_rows_spy(input_df, function, schema):
        result_df = map_rows(input_df, function, schema)
        for df, column, size_expr in [
            (result_df, "hashes", "length(hashes)"),
            (input_df, "theirs_id", "440 * (size(own_id) + size(theirs_id))"),
            (input_df, "source_text", "length(text)"),
        ]:
            if column in df.columns:
                total_bytes = df.selectExpr(f"sum({size_expr})").first()[0]
                shuffle_bytes.setdefault(column, []).append(total_bytes or 0)
        return result_df

    for module in ("holders", "passages", "repeats"):
        monkeypatch.setattr(f"millrace.llm.{module}.map_rows", map_rows_spy)
    monkeypatch.setattr(
        "millrace.llm.passages.HolderSearch", partial(HolderSearch, tile_rows=16)
    )
    rng = random.Random(21)
    shuffle_bytes = {}
    slice_bytes = 60_000
    shared_line = random_words(rng, 10)
    texts = [shared_line + random_words(rng, 40) for _ in range(45)]
    # The edited copy crosses the end boundary of its document's first excerpt.
    texts.append(
        random_words(rng, 1020) + replace_words(rng, texts[40], range(10, 47, 4))
    )
    quotes = [random_words(rng, 400) for _ in range(8)]
    texts += [
        *quotes,
        [word for quote in quotes for word in quote[:250]],
        random_words(rng, 2000),
    ]
    passages_df = PassageFinder(slice_bytes=slice_bytes).find(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    expected = [(54, 46 + n, 250 * n, 250 * (n + 1), 0, 0) for n in range(8)]
    assert_rows_equal(
        passages_df.select(*SPAN_COLUMNS), [(45, 40, 1020, 1070, 0, 10), *expected]
    )
    assert len(shuffle_bytes) == 3
    for sizes in shuffle_bytes.values():
        assert max(sizes) <= 1.2 * slice_bytes < sum(sizes)


@pytest.mark.parametrize(("seed_words", "percent"), [(4, 80), (8, 90), (3, 70)])
def test_candidate_seeds_match_brute_force(spark, seed_words, percent):
    rng, seeds, expected = random.Random(20), [], []
    for doc_id in range(60):
        positions = rng.sample(range(60, 200), 1 + doc_id // 2)
        is_repeated = np.isin(
            range(260), [*positions, *range((51 - seed_words) * (doc_id % 5 == 0))]
        )
        prefix_sums, candidate_positions = (
            np.append(0, is_repeated.cumsum()).tolist(),
            set(),
        )
        for start, end in combinations(range(260), 2):
            stop, length = end - seed_words + 1, end - start
            unmatched_count = stop - start - (prefix_sums[stop] - prefix_sums[start])
            if (
                length >= 50
                and 100 * unmatched_count <= seed_words * (100 - percent) * length
            ):
                candidate_positions.update(
                    pos for pos in positions if start <= pos < stop
                )
        seeds += [(doc_id, -pos, pos) for pos in positions]
        expected += [(doc_id, -pos, pos) for pos in candidate_positions]
    passages_df = spark.range(0, 60, 5).selectExpr(
        "id", "0L AS start_word", "50L AS end_word"
    )
    search = HolderSearch(seed_words, 50, percent / 100, 10)
    assert 0 < len(expected) < len(seeds)
    seeds = create_literal_df(spark, seeds, "id long, hash long, here int")
    assert_rows_equal(search.promising(seeds, passages_df), expected)


def test_finds_min_length_passage_when_earlier_documents_lack_one_word(spark):
    rng, texts = random.Random(13), []
    for _ in range(40):
        passage = random_words(rng, 50)
        variants = passage[:-1], passage[1:], passage, passage
        texts += [
            random_words(rng, 20) + variant + random_words(rng, 20)
            for variant in variants
        ]
    passages_df = PassageFinder().find(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(
        passages_df.select(*SPAN_COLUMNS),
        [(n, n - 1, 20, 70, 20, 0) for n in range(3, 160, 4)],
    )


@pytest.mark.parametrize(
    "finder", [PassageFinder(), PassageFinder(min_words=16, window=9)]
)
def test_covers_all_exact_duplicates_in_spliced_texts(spark, finder):
    rng = random.Random(14)
    texts = [random_words(rng, 300), ["no"] * 90, ["to", "and", "fro"] * 40]
    for _ in range(300):
        texts.append([])
        for source in rng.choices(texts[:-1], k=3):
            start = rng.randrange(len(source))
            texts[-1] += source[start : start + rng.randrange(30, 90)]
            texts[-1] += random_words(rng, rng.randrange(3))
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    hashes_by_doc = {doc_id: word_hashes(text.encode()) for doc_id, text in rows}
    duplicate_positions = find_exact_duplicate_positions(
        hashes_by_doc, finder.min_words
    )
    assert duplicate_positions and duplicate_positions <= get_covered_positions(
        finder.find(make_documents(spark, rows)).collect()
    )


def test_duplicate_doc_ids_resolve_to_longest_text(spark):
    rng = random.Random(15)
    short_text = " ".join(random_words(rng, 60))
    long_text = " ".join(random_words(rng, 90))
    docs = make_documents(
        spark, [(1, short_text), (1, long_text), (2, short_text), (3, long_text)]
    )
    assert_rows_equal(
        PassageFinder().find(docs).select(*SPAN_COLUMNS), [(3, 1, 0, 90, 0, 0)]
    )


def test_rejects_min_words_too_small_to_guarantee_a_seed():
    with pytest.raises(ValueError, match="min_words"):
        PassageFinder(min_words=12)


def test_empty_input_returns_no_rows(spark):
    assert PassageFinder().find(make_documents(spark, [])).isEmpty()


def test_covers_all_exact_duplicates_in_sample_without_false_positives(
    spark, sample_dir
):
    hashes_by_doc = {
        d["doc_id"]: word_hashes(d["text"].encode())
        for d in sample(sample_dir, "documents")
    }
    duplicate_positions = find_exact_duplicate_positions(hashes_by_doc)
    passages = queries.repeated_passages(spark, sample_dir).collect()
    assert duplicate_positions and duplicate_positions <= get_covered_positions(
        passages
    )
    for row in passages:
        hashes = hashes_by_doc[row.doc_id][row.start_word : row.end_word]
        source_hashes = hashes_by_doc[row.source_doc_id][
            row.source_start_word : row.source_end_word
        ]
        assert (
            edit_distance(hashes, source_hashes)
            <= row.edits
            <= 0.2 * max(len(hashes), len(source_hashes))
        )
