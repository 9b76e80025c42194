import random
import re
import string

import duckdb
import pytest

from millrace.llm import queries, statements
from millrace.llm.jaccard import JaccardJoin
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    reference_connected_components,
    random_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_dedup(
    texts: dict[int, str | None], length: int = 5, percent: int = 75
) -> list[tuple]:
    def build_shingles(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER_CASE))
        starts = range(max(len(words) - length + 1, 1)) if words else ()
        return {tuple(words[start : start + length]) for start in starts}

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    neighbors = {
        doc_id: {
            other_id
            for other_id, right in shingle_sets.items()
            if other_id != doc_id
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        }
        for doc_id, left in shingle_sets.items()
    }
    roots = reference_connected_components(neighbors)
    return [
        (n, len(shingle_sets[n]), roots[n], len(neighbors[n]), roots[n] == n)
        for n in texts
    ]


def make_near_duplicate_corpus(rng: random.Random) -> dict[int, str]:
    """Build a dense cluster, a chain of edits, book excerpts and unrelated texts sharing a footer."""
    base, revision, book, footer = (
        random_words(rng, count) for count in (70, 60, 150, 30)
    )
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(60)]
    texts += [
        book[start : start + rng.randrange(25, 70)]
        for start in [*range(80), *range(40)]
    ]
    texts += [random_words(rng, rng.randrange(1, 30)) + footer for _ in range(40)]
    rng.shuffle(texts)
    return {3 * n - 50: " ".join(text) for n, text in enumerate([book, *texts])}


def test_split_and_tiled_regions_count_each_edge_exactly_once(
    spark, like_a_cluster, monkeypatch
):
    split_calls = []
    original_split = JaccardJoin._split
    monkeypatch.setattr(
        JaccardJoin,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    texts = make_near_duplicate_corpus(random.Random(3))
    join = JaccardJoin(region_shingles=9000, pivots_per_split=3, max_depth=2)
    assert_rows_equal(
        join.groups(make_documents(spark, texts.items())),
        brute_force_jaccard_dedup(texts),
    )
    assert len(split_calls) == 2


def test_custom_shingle_size_and_threshold_match_brute_force(spark):
    texts = make_near_duplicate_corpus(random.Random(4))
    result_df = JaccardJoin(shingle_words=2, min_percent=55).groups(
        make_documents(spark, texts.items())
    )
    assert_rows_equal(result_df, brute_force_jaccard_dedup(texts, length=2, percent=55))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(5)
    short_doc = random_words(rng, 11)
    long_doc = random_words(rng, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\n",
        "a b c d",
        "a b c d e",
        "É x",
        "é x",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(short_doc),
        " ".join([*short_doc[1:], "six-of-eight"]),
        " ".join(short_doc[2:]),
        "no " * 99,
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:50_000]),
        " ".join(long_doc[:40_000] + random_words(rng, 20_000)),
    ]
    texts = dict(enumerate(texts))
    rows = [
        *texts.items(),
        (3, "one"),
        (11, "a shorter text under the same id"),
        (None, "one"),
    ]
    assert_rows_equal(
        JaccardJoin().groups(make_documents(spark, rows)),
        brute_force_jaccard_dedup(texts),
    )


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        JaccardJoin(min_percent=0)


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_tables_equal(
        queries.near_duplicates(spark, sample_dir),
        connection.sql(statements.NEAR_DUPLICATES),
    )
