"""Filter URLs using site rules and association rules mined from labelled URLs.

Uses only SQL expressions and MLlib's FP-growth; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm import urls
from millrace.llm.steps import stored, workspace
from millrace.operators.combine import aggregate
from millrace.session import create_literal_df

_RULE_SCHEMA = "tokens array<string>, support long, confidence double, key string"

# The basket item for the label. It cannot collide with a token, since all tokens contain a colon.
_BAD_LABEL = "bad"


class SiteRule(NamedTuple):
    """Allows or blocks paths starting with ``path`` on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed with their component, such as ``path:casino``.

    Tokens are lowercased, and purely numeric tokens are dropped.
    """

    def tokenize(part: str, text: Column) -> Column:
        tokens = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
        with_letters = F.filter(tokens, lambda token: token.rlike(r"\p{L}"))
        return F.transform(
            with_letters, lambda token: F.concat(F.lit(f"{part}:"), token)
        )

    parts = {"host": urls.host(url), "path": urls.path(url), "query": urls.query(url)}
    return F.array_distinct(F.concat(*(tokenize(*part) for part in parts.items())))


def mine_rules(
    labelled: DataFrame,
    url_column: str = "url",
    bad_column: str = "bad",
    min_support: float = 0.001,
    min_examples: int = 5,
    min_confidence: float = 0.6,
    growth_tokens: int = 3,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict a bad URL.

    ``support`` counts the bad examples containing all the tokens. It must reach both
    ``min_examples`` and the fraction ``min_support`` of all examples. ``confidence`` is the fraction
    of matching examples that are bad. ``key`` is the rarest token, used to index the rule.

    FP-growth enumerates every subset of a frequent itemset, so baskets are capped at
    ``basket_tokens`` and candidates at ``growth_tokens``. These limits affect cost, not results:
    FP-growth can only overestimate a rule, its candidates are recounted on all tokens of all
    examples, and frequent itemsets containing no rule are extended one token at a time until none
    remain. Unlabelled rows are ignored and duplicate rows are counted separately. With too few bad
    examples, no rules are returned.
    """
    if not 1 <= growth_tokens <= basket_tokens:
        raise ValueError("growth_tokens must be from 1 to basket_tokens")
    spark = labelled.sparkSession
    examples = labelled.select(
        url_tokens(F.col(quoted(url_column))).alias("found"),
        F.col(quoted(bad_column)).cast("boolean").alias("bad"),
    ).filter("bad IS NOT NULL")
    with workspace(spark) as materialize:
        examples = materialize(examples)
        total_count, bad_count = examples.selectExpr(
            "count(*)", "count_if(bad)"
        ).first()
        min_count = max(min_examples, min_support * total_count, 1)
        if bad_count < min_count:
            return create_literal_df(spark, [], _RULE_SCHEMA)
        metrics = {"support": "count_if(bad)", "confidence": "avg(int(bad))"}
        metrics["good"] = "count_if(NOT bad)"
        is_strong = f"support >= {min_count} AND confidence >= {min_confidence}D"

        postings = examples.selectExpr("explode(found) AS token", "bad")
        token_stats = aggregate(postings, ["token"], {**metrics, "seen": "count(*)"})
        frequent_tokens = materialize(token_stats.filter(f"support >= {min_count}"))
        # A single-token rule makes every longer rule containing that token redundant.
        pruned_examples = materialize(
            _filter_known_tokens(examples, frequent_tokens.filter(f"NOT ({is_strong})"))
        )
        baskets = materialize(
            _build_baskets(pruned_examples, basket_tokens, growth_tokens)
        )
        model = FPGrowth(
            itemsCol="items", minSupport=(min_count - 0.5) / baskets.count()
        ).fit(baskets)
        itemsets = model.freqItemsets.selectExpr(
            f"array_sort(array_remove(items, '{_BAD_LABEL}')) AS tokens",
            f"if(array_contains(items, '{_BAD_LABEL}'), freq, 0) AS bad",
            "freq",
        ).filter(f"size(tokens) BETWEEN 1 AND {growth_tokens}")
        estimated_metrics = {
            "support": "max(bad)",
            "confidence": "max(bad) / max(freq)",
        }
        single_token_rules = frequent_tokens.filter(is_strong).selectExpr(
            "array(token) AS tokens"
        )
        is_extendable = f"support >= {min_count} AND size(tokens) = {growth_tokens}"
        mined_candidates = aggregate(itemsets, ["tokens"], estimated_metrics).filter(
            f"{is_strong} OR {is_extendable}"
        )

        def compute_exact_metrics(candidates: DataFrame) -> DataFrame:
            exploded = candidates.selectExpr("tokens", "explode(tokens) AS token")
            rarest_token = {"key": "min_by(token, struct(seen, token))"}
            index = materialize(
                aggregate(
                    exploded.join(frequent_tokens, "token"), ["tokens"], rarest_token
                )
            )
            return materialize(
                aggregate(_match_rules(examples, index), ["tokens", "key"], metrics)
            )

        scored_itemsets = compute_exact_metrics(
            single_token_rules.union(mined_candidates.select("tokens"))
        )
        rules, scored_itemsets = scored_itemsets.filter(
            is_strong
        ), scored_itemsets.filter(is_extendable)
        while not (
            prefixes := materialize(_exclude_rule_supersets(scored_itemsets, rules))
        ).isEmpty():
            extensions = _match_rules(
                pruned_examples.selectExpr("tokens AS found", "bad"), prefixes
            ).selectExpr(
                "tokens",
                "good AS good_before",
                "bad",
                "explode(filter(found, token -> token > element_at(tokens, -1))) AS token",
            )
            extension_stats = aggregate(
                extensions, ["tokens", "good_before", "token"], metrics
            )
            # A token that excludes no good examples is also redundant in every superset.
            useful_extensions = extension_stats.filter(
                f"support >= {min_count} AND good < good_before"
            )
            scored_itemsets = compute_exact_metrics(
                useful_extensions.selectExpr("array_append(tokens, token) AS tokens")
            )
            rules = materialize(rules.union(scored_itemsets.filter(is_strong)))
        rules = rules.select("tokens", "support", "confidence", "key")
        redundant_rules = _match_rules(
            rules.selectExpr("tokens AS found"), rules
        ).filter("tokens != found")
        return stored(
            rules.join(
                redundant_rules.selectExpr("found AS tokens"), "tokens", "left_anti"
            )
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    Columns: id, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The longest matching site rule takes precedence and is reported in ``rule``; ties go to the
    longer host, then to block. If none matches, a URL is blocked if it contains all tokens of a
    mined rule. The highest-confidence mined match is reported either way. A URL that is null or has
    no ``://`` has an empty host and path and is allowed. Ids pass through unchanged, including
    nulls and duplicates, and empty input returns no rows.
    """
    page_urls = pages.selectExpr(
        f"{quoted(id_column)} AS id", f"coalesce({quoted(url_column)}, '') AS url"
    )
    url = F.col("url")
    distinct_urls = (
        page_urls.select("url").distinct().withColumn("found", url_tokens(url))
    )
    best_rule = {"mined": "max(struct(confidence, support, tokens))"}
    matched_urls = stored(
        aggregate(_match_rules(distinct_urls, mined_rules), ["url"], best_rule)
    )
    parsed = page_urls.join(matched_urls, "url", "left").select(
        "id", "mined", urls.host(url).alias("host"), urls.path(url).alias("path")
    )
    return parsed.withColumn("site", _match_site_rule(site_rules)).selectExpr(
        f"id AS {quoted(id_column)}",
        "host",
        "path",
        "site.rule",
        "coalesce(site.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict",
        "array_join(mined.tokens, ' ') AS mined_rule",
        "mined.confidence",
    )


def _filter_known_tokens(examples: DataFrame, known_tokens: DataFrame) -> DataFrame:
    """Return each example's ``bad`` label and known ``tokens``, highest confidence first."""
    # File name and row index give each example an id that is stable across task retries.
    postings = examples.selectExpr(
        "struct(_metadata.file_name, _metadata.row_index) AS example",
        "bad",
        "explode_outer(found) AS token",
    ).join(known_tokens, "token", "left")
    ranked_tokens = "sort_array(collect_list(struct(-confidence, token)) FILTER (WHERE seen > 0)).token"
    return aggregate(postings, ["example", "bad"], {"tokens": ranked_tokens}).drop(
        "example"
    )


def _build_baskets(
    examples: DataFrame, basket_tokens: int, rule_tokens: int
) -> DataFrame:
    """Build bounded baskets of ``items`` that never undercount bad examples or overcount good ones.

    Long good examples are truncated. Long bad examples are split into blocks, with one basket per
    combination of ``rule_tokens`` blocks, so every set of that many tokens appears in some basket.
    """
    needs_split = f"bad AND size(tokens) > {basket_tokens}"
    single_baskets = examples.filter(f"NOT ({needs_split})").selectExpr(
        f"concat(slice(tokens, 1, {basket_tokens}), if(bad, array('{_BAD_LABEL}'), array())) AS items"
    )
    block_size = basket_tokens // rule_tokens
    split_baskets = examples.filter(needs_split).selectExpr(
        "tokens", f"array('{_BAD_LABEL}') AS items"
    )
    for remaining_blocks in reversed(range(rule_tokens)):
        starts = f"explode(sequence(1, size(tokens) - {remaining_blocks * block_size}, {block_size})) AS start"
        split_baskets = split_baskets.selectExpr("*", starts).selectExpr(
            f"concat(items, slice(tokens, start, {block_size})) AS items",
            f"slice(tokens, start + {block_size}, size(tokens)) AS tokens",
        )
    return single_baskets.union(split_baskets.select("items"))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules contained in ``found``, using each rule's rarest token as the join key."""
    exploded = df.selectExpr("*", "explode(found) AS key")
    return exploded.join(rules, "key").filter("size(array_except(tokens, found)) = 0")


def _exclude_rule_supersets(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop itemsets whose ``tokens`` equal or contain an existing rule."""
    supersets = _match_rules(itemsets.selectExpr("tokens AS found"), rules)
    return itemsets.join(supersets.selectExpr("found AS tokens"), "tokens", "left_anti")


def _match_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    def precedence(rule: SiteRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict

    def build_rule_expr(rule: SiteRule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {rule.verdict!r}")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_name = F.lit(rule.host + rule.path).alias("rule")
        is_match = host_matches & F.col("path").startswith(rule.path)
        return F.when(
            is_match, F.struct(rule_name, F.lit(rule.verdict).alias("verdict"))
        )

    rule_exprs = map(build_rule_expr, sorted(site_rules, key=precedence, reverse=True))
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )
