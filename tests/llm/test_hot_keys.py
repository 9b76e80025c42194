"""Check that skewed join keys are split across tasks, even when neither side is broadcast."""

import random
import re

import pytest

from millrace import scratch
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.steps import stored
from millrace.llm.url_filter import mine_rules
from millrace.llm.warc import resolve_revisits
from millrace.llm.wrappers import WrapperInduction
from tests.llm.corpora import make_documents, make_pages, table, random_words

_SKEW_JOIN_PATTERN = re.compile(
    r"SortMergeJoin\(skew=true\) \[(\w+)#\w+\], \[[^\]]*\], (\w+)"
)


@pytest.fixture
def split_joins(like_a_cluster, configure, monkeypatch, capsys):
    """Lower the AQE skew threshold and record the key and type of each materialized skew join."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    skew_joins = set()
    materialize = scratch.materialize

    def materialize_spy(df, within=None):
        df.collect()
        df.explain()
        skew_joins.update(_SKEW_JOIN_PATTERN.findall(capsys.readouterr().out))
        return materialize(df, within)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return skew_joins


def test_revisit_join_splits_skewed_payload(spark, split_joins):
    records_df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id AS page_id",
        "string(id) AS record_id",
        "if(id = 0, 'response', 'revisit') AS record_type",
        "if(id = 0, NULL, string(id DIV 1000)) AS refers_to",
        "if(id = 0, 'not found', NULL) AS payload",
    )
    resolved_df = stored(resolve_revisits(records_df))
    assert (
        resolved_df.filter("payload = 'not found' AND original_page_id = 0").count()
        == 999
    )
    assert ("refers_to", "LeftOuter") in split_joins


def test_slot_join_splits_skewed_host(spark, split_joins):
    class InstrumentedWrapperInduction(WrapperInduction):
        def _wrappers(self, slots_df):
            split_joins.clear()
            return super()._wrappers(slots_df)

    rows = [
        (n, f"http://a.test/{n}", f"<div>Hello</div><p>Story {n}</p>")
        for n in range(300)
    ]
    texts_df = (
        InstrumentedWrapperInduction()
        .extract(make_pages(spark, rows))
        .select("page_id", "text")
    )
    assert dict(texts_df.collect()) == {n: f"Story {n}" for n in range(300)}
    assert ("host", "Inner") in split_joins


def test_rule_mining_join_splits_skewed_key(spark, split_joins):
    rows = [(f"http://192.0.2.1/casino/{n}", n % 4 > 0) for n in range(400)]
    rules_df = mine_rules(table(spark, rows, "url string, bad boolean"))
    assert [(rule.tokens, rule.support) for rule in rules_df.collect()] == [
        (["path:casino"], 300)
    ]
    assert ("key", "Inner") in split_joins


def test_jaccard_join_splits_skewed_region(spark, split_joins):
    book = random_words(random.Random(3), 360)
    excerpts = [(n, " ".join(book[n : n + 60])) for n in range(1, 301)]
    docs = make_documents(spark, [(0, " ".join(book)), *excerpts])
    groups_df = (
        JaccardJoin(max_depth=1)
        .groups(docs)
        .select("doc_id", "n_links", "component_id")
    )
    # Each excerpt has 56 shingles, so two are near-duplicates if they start at most 8 words apart.
    expected = [(n, min(n - 1, 8) + min(300 - n, 8), 1) for n in range(1, 301)]
    assert sorted(map(tuple, groups_df.collect())) == [(0, 0, 0), *expected]
    assert ("region", "Inner") in split_joins
