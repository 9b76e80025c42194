import random
from itertools import combinations

import pytest

from millrace.llm import queries
from millrace.llm.url_filter import classify_urls, mine_rules
from tests.compare import assert_rows_equal
from tests.llm.corpora import sample, table

LABELLED_SCHEMA = "url string, bad boolean"


def brute_force_rules(
    examples: list[tuple[str, bool, set[str]]], min_support: int, min_confidence: float
) -> list:
    """Search all frequent itemsets for the minimal rules that meet both thresholds."""
    strong_rules, frequent_itemsets = {}, [()]
    vocabulary = {token for *_, tokens in examples for token in tokens}
    for prefix in frequent_itemsets:
        for rule in [
            (*prefix, token) for token in vocabulary if (token,) > prefix[-1:]
        ]:
            labels = [
                is_bad for _, is_bad, tokens in examples if tokens.issuperset(rule)
            ]
            if sum(labels) < min_support:
                continue
            frequent_itemsets.append(rule)
            is_minimal = not any(set(shorter) < set(rule) for shorter in strong_rules)
            if is_minimal and sum(labels) / len(labels) >= min_confidence:
                strong_rules[rule] = sum(labels), sum(labels) / len(labels)
    return [(list(rule), *metrics) for rule, metrics in strong_rules.items()]


def test_mined_rules_match_brute_force(spark, like_a_cluster, capsys):
    rng = random.Random(10)
    vocabulary = "free pills news casino bonus cheap garden live".split()

    def make_example() -> tuple[str, bool, set[str]]:
        site, *path = rng.sample(vocabulary, 4)
        is_bad = site == "casino" or {"cheap", "pills"} <= set(path)
        url = f"https://{site}.example/{'-'.join(path)}/{rng.randrange(99)}"
        return (
            url,
            is_bad,
            {f"host:{site}", "host:example", *(f"path:{word}" for word in path)},
        )

    ground_truth = [make_example() for _ in range(900)]
    noisy = [
        (url, is_bad != (rng.random() < 0.03), tokens)
        for url, is_bad, tokens in ground_truth
    ]
    labelled_df = table(
        spark,
        [row[:2] for row in noisy] + [("http://casino.example", None)],
        LABELLED_SCHEMA,
    )
    rules = mine_rules(labelled_df, min_support=0.02, min_confidence=0.8)
    assert_rows_equal(rules.drop("key"), brute_force_rules(noisy, 18, 0.8))

    holdout = [make_example() for _ in range(200)]
    pages_df = table(
        spark,
        [(n, row[0]) for n, row in enumerate(holdout)],
        "page_id long, url string",
    )
    verdicts = classify_urls(pages_df, rules).select("page_id", "verdict")
    assert_rows_equal(
        verdicts, [(n, "block" if row[1] else "allow") for n, row in enumerate(holdout)]
    )
    verdicts.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("basket_tokens", [3, 10])
def test_mines_all_rules_when_urls_exceed_basket_size(spark, basket_tokens):
    rng, examples = random.Random(11), []
    for _ in range(300):
        path = rng.sample("abcdefghijklmnopqrstuv", rng.randrange(2, 18))
        is_bad = set("abc") <= set(path) or set("de") <= set(path)
        tokens = {"host:example", *(f"path:{word}" for word in path)}
        examples.append((f"https://example/{'/'.join(path)}", is_bad, tokens))
    labelled_df = table(spark, [row[:2] for row in examples], LABELLED_SCHEMA)
    rules = mine_rules(
        labelled_df, min_examples=20, min_confidence=0.75, basket_tokens=basket_tokens
    )
    expected = brute_force_rules(examples, 20, 0.75)
    assert ["path:a", "path:b", "path:c"] in [rule for rule, *_ in expected]
    assert_rows_equal(rules.drop("key"), expected)


@pytest.mark.parametrize("length", [4, 6])
def test_mines_rule_that_needs_all_tokens_to_reach_min_confidence(spark, length):
    path = "abcdef"[:length]
    paths = [
        (path, True),
        *((segments, False) for segments in combinations(path, length - 1)),
    ]
    rows = [
        (f"https://example/{'/'.join(segments)}", is_bad) for segments, is_bad in paths
    ] * 5
    rules = mine_rules(table(spark, rows, LABELLED_SCHEMA))
    assert_rows_equal(rules.drop("key"), [([f"path:{word}" for word in path], 5, 1.0)])


def test_longest_site_rule_takes_precedence_over_mined_rules(spark):
    long_path = "/".join(f"t{n}" for n in range(60))
    examples = [(f"http://x.org/spam/{long_path}", True)] * 5 + [
        ("http://x.org/", False)
    ] * 9
    rules = mine_rules(table(spark, [*examples, (None, True)], LABELLED_SCHEMA))
    cases = {
        "HTTP://Blog.Example.NET/en/spam?x#y": (
            "blog.example.net",
            "/en/spam",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "x://a.org/de/spam/http://b.net/": (
            "a.org",
            "/de/spam/http://b.net/",
            None,
            "block",
        ),
        "http://a.org/fr/"
        + "a/" * 50_000: ("a.org", "/fr/" + "a/" * 50_000, "org/fr/", "allow"),
        "example.net/spam": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(
        spark, [(None, url) for url in cases] * 2, "page_id long, url string"
    )
    actual = classify_urls(pages_df, rules, queries.SITE_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_rows_equal(actual, list(cases.values()) * 2)


def test_empty_tables(spark):
    rules = mine_rules(table(spark, [], LABELLED_SCHEMA))
    assert (
        rules.isEmpty()
        and classify_urls(table(spark, [], "page_id long, url string"), rules).isEmpty()
    )


def test_classifies_every_sample_page(spark, sample_dir):
    verdicts_by_page = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    for page in sample(sample_dir, "pages"):
        row = verdicts_by_page.pop(page["page_id"])
        assert f"://{row.host}{row.path}" in page["url"]
        is_blocked = (
            row.rule in ("net/", "example.com/de/")
            if row.rule
            else bool(row.mined_rule)
        )
        assert row.verdict == ("block" if is_blocked else "allow")
    assert not verdicts_by_page
