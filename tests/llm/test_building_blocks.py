import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm.components import component_roots
from millrace.llm.links import compare_in_tiles
from millrace.llm.repeats import find_repeated_hashes, trace_first_occurrences
from millrace.llm.steps import stored
from millrace.llm.words import select_id_and_text, word_keys
from millrace.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents


@pytest.mark.parametrize(
    "expected_hashes", [0, 20 * 2**20], ids=["one shuffle", "three shuffles"]
)
def test_finds_exactly_the_repeated_hashes(spark, like_a_cluster, expected_hashes):
    def parse_hashes(text: bytes):
        values = np.array([int(word) for word in text.split()], np.int64)
        return values, np.arange(len(values))

    rng = random.Random(1)
    doc_hashes = [
        [7, *(rng.randrange(-900, 900) for _ in range(rng.randrange(30)))]
        for _ in range(60)
    ]
    hash_counts = Counter(value for values in doc_hashes for value in values)
    rows = [
        (n, " ".join(map(str, values))) for n, values in enumerate([*doc_hashes, []])
    ]
    texts_df = select_id_and_text(make_documents(spark, rows), "doc_id", "text")
    expected = [
        (value, doc_id, position)
        for doc_id, values in enumerate(doc_hashes)
        for position, value in enumerate(values)
        if hash_counts[value] > 1
    ]
    assert_rows_equal(
        find_repeated_hashes(texts_df, parse_hashes, expected_hashes, fan_out=3),
        expected,
    )


@pytest.mark.parametrize(
    "expected_hashes", [0, 20 * 2**20], ids=["one shuffle", "three shuffles"]
)
def test_traces_hashes_with_unresolved_occurrences(
    spark, like_a_cluster, expected_hashes
):
    def parse_hashes(text: bytes):
        return np.array([int(word) for word in text.split()], np.int64).reshape(-1, 2).T

    rng = random.Random(3)
    rows = []
    occurrences = []
    first_occurrences = {}
    for doc_id in range(-40, 160):
        # Three frequent hashes: never resolved, always resolved, and unresolved in one document only.
        seeds = [(7, False), (8, True), (9, doc_id != 50)] * 3 + [
            (1000 + doc_id, False)
        ] * 20
        seeds += [(rng.randrange(-900, 0), rng.random() < 0.7) for _ in range(10)]
        rng.shuffle(seeds)
        encoded_seeds = (
            f"{value} {~n if is_resolved else n}"
            for n, (value, is_resolved) in enumerate(seeds)
        )
        rows.append((doc_id, " ".join(encoded_seeds)))
        for position, (value, is_resolved) in enumerate(seeds):
            source_id, source_position = first_occurrences.setdefault(
                value, (doc_id, position)
            )
            occurrences.append(
                (
                    value,
                    doc_id,
                    position,
                    source_id,
                    source_position,
                    doc_id > source_id and not is_resolved,
                )
            )
    rng.shuffle(rows)
    unresolved_hashes = {row[0] for row in occurrences if row[-1]}
    assert unresolved_hashes & {7, 8, 9} == {7, 9}
    texts_df = select_id_and_text(make_documents(spark, rows), "doc_id", "text")
    traced_df = trace_first_occurrences(
        texts_df, parse_hashes, expected_hashes, stored, fan_out=3
    )
    assert_rows_equal(
        traced_df, [row for row in occurrences if row[0] in unresolved_hashes]
    )


def test_word_keys_match_if_and_only_if_words_match():
    rng = random.Random(4)
    # Synthetic input: control characters, invalid UTF-8 and words with long common prefixes.
    fragments = [
        *(bytes([code]) for code in b"aAb\0\x1c\x85\xff \t\n\v\f\r"),
        b"a" * 7,
        b"a" * 15,
    ]
    texts = [b"", b" ", *(b"".join(rng.choices(fragments, k=n)) for n in range(300))]
    pairs = {
        pair
        for text in texts
        for pair in zip(text.lower().split(), word_keys(text), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({key for _, key in pairs})
        > 1000
    )


def test_finds_connected_components_of_path_and_star_graphs(spark, like_a_cluster):
    path = random.Random(2).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    roots_df = component_roots(
        create_literal_df(spark, edges * 2, "id long, root long"), stored
    )
    assert_rows_equal(
        roots_df,
        [(n, 0) for n in range(1, 200)] + [(n, 500) for n in [*range(501, 600), 999]],
    )


def test_tiles_compare_each_pair_once_and_have_bounded_size(spark):
    def link_all_pairs(group, left, right):
        assert len(left) <= 25 and len(right) <= 25
        return np.ones((len(left), len(right)), bool)

    members_df = spark.range(100).selectExpr(
        "'hot' AS group", "id", "id >= 60 AS visitor", "1 AS cost"
    )
    links_df = compare_in_tiles(
        members_df, members_df.selectExpr("id", "1L AS copies"), link_all_pairs, 10
    )
    assert_rows_equal(
        links_df.groupBy("id").sum("links"),
        [(n, 99 if n < 60 else 60) for n in range(100)],
    )
