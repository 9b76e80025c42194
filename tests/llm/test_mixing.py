import math
from collections import Counter

import pytest

from millrace.llm.mixing import mix_sources, compute_sampling_rates
from millrace.session import create_literal_df
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents counted as 10 bytes each: 16,000 web, 3,000 books, 1,000 with null source."""
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", source_expr
    )


def test_computes_sampling_rates_from_weights_or_temperature(docs):
    weighted_rates_df = compute_sampling_rates(
        docs, {"web": 1, None: 3, "absent": 9}, epochs=2
    )
    expected = [
        ("web", 160_000, 0.25, 0.625),
        ("books", 30_000, 0.0, 0.0),
        (None, 10_000, 0.75, 30.0),
    ]
    assert_rows_equal(weighted_rates_df, expected)
    temperature_shares = dict(
        compute_sampling_rates(docs, temperature=2)
        .select("source", "target_share")
        .collect()
    )
    assert temperature_shares["web"] == pytest.approx(4 * temperature_shares[None])
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_copy_counts_are_poisson_and_output_is_evenly_shuffled(docs, like_a_cluster):
    rates_df = compute_sampling_rates(docs, {"web": 0.6, "books": 0.3, None: 0.1})
    columns = mix_sources(docs, rates_df).toArrow().to_pydict()
    for sources in (
        columns["source"],
        columns["source"][:3000],
        columns["source"][-3000:],
    ):
        assert sources.count("web") / len(sources) == pytest.approx(0.6, abs=0.03)
        assert sources.count(None) / len(sources) == pytest.approx(0.1, abs=0.02)
    copy_counts = Counter(columns["doc_id"])
    histogram = Counter(copy_counts[doc_id] for doc_id in range(16_000))
    for k in range(5):
        probability = math.exp(-0.75) * 0.75**k / math.factorial(k)
        assert histogram[k] / 16_000 == pytest.approx(probability, abs=0.012)
    assert columns["shuffle_key"] == sorted(columns["shuffle_key"])
    assert sum(a == b for a, b in zip(columns["doc_id"], columns["doc_id"][1:])) < 10


def test_mix_is_deterministic_per_seed_and_uses_no_python_udfs(docs, capsys):
    rates_df = compute_sampling_rates(docs)
    mixed_df = mix_sources(docs, rates_df)
    assert_tables_equal(
        mix_sources(docs.repartition(5), rates_df), mixed_df, ordered=True
    )
    assert mix_sources(docs, rates_df, seed=1).take(5) != mixed_df.take(5)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows_and_poisson_underflow(spark):
    rates_df = create_literal_df(
        spark, [(None, 2000.0), ("twice", 30.0)], "source string, rate double"
    )
    rows = [
        (None, None, None),
        (1, "", "twice"),
        (1, "", "twice"),
        (2, "x" * 10**6, "no rate"),
    ]
    mixed_rows = mix_sources(table(spark, rows, SCHEMA), rates_df).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert copy_counts[None] == pytest.approx(2000, abs=200) and copy_counts[2] == 0
    assert sorted(row.copy for row in mixed_rows if row.doc_id) == sorted(
        [*range(copy_counts[1] // 2)] * 2
    )
    assert {row.document for row in mixed_rows} == {"in the way"}


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()
