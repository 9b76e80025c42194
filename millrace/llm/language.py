"""Identify languages by combining signals from the text, markup, country suffix and host.

    posterior = host prior x P(text | language) x P(declared | language) x P(suffix | language)

The host prior is learnt from the corpus without labels: each text contributes its normalized
likelihoods as a soft vote. A host's votes are smoothed towards the rest of its domain, the domain's
towards the rest of its top-level domain, and those towards the rest of the corpus. The prior is
leave-one-out, so no text contributes to its own.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import literal, quoted
from millrace.llm.language_model import UNDETERMINED, TrigramModel
from millrace.llm.steps import stored
from millrace.llm.tasks import Rows, map_rows
from millrace.operators.combine import aggregate

# Country-code top-level domains with one dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_META_LANG = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)"""
)


def declared_language(html: Column) -> Column:
    """Extract the language code, without region, from a page's ``html`` or ``meta`` element."""
    matches = (
        F.regexp_extract(html, pattern, 1) for pattern in (_HTML_LANG, _META_LANG)
    )
    return F.lower(F.coalesce(*(F.nullif(code, F.lit("")) for code in matches)))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier that combines a text model with weighted metadata signals.

    The reliabilities are the probabilities that a declared language or country suffix is correct,
    given that it names one of the model's languages. Each level of the host hierarchy is smoothed
    towards its parent with a pseudocount of ``smoothing`` texts. ``accepted`` defaults to all
    trained languages.
    """

    model: TrigramModel
    markup_reliability: float = 0.85
    suffix_reliability: float = 0.7
    smoothing: float = 5.0
    min_confidence: float = 0.5
    accepted: Collection[str] | None = None

    def identify(
        self,
        docs: DataFrame,
        id_columns: Sequence[str] = ("doc_id",),
        text_column: str = "text",
        host_column: str | None = None,
        declared_column: str | None = None,
    ) -> DataFrame:
        """Return each row's ids, ``language``, ``confidence``, ``text_language`` and ``kept``.

        ``text_language`` is predicted from the text alone. A row is ``kept`` if its language is
        accepted and has a posterior of at least ``min_confidence``. A null or empty text, or one
        without letters, is ``und`` with confidence 0. Texts are never truncated.

        Rows without a host are grouped as one host, and a null declared language is ignored. Ids
        pass through unchanged, including nulls and duplicates. Ties go to the language that sorts
        first. Empty input returns no rows.
        """

        def normalize_optional(column: str | None) -> str:
            return f"lower(coalesce({quoted(column)}, ''))" if column else "''"

        scored = self._scored(
            docs.selectExpr(
                f"struct({', '.join(map(quoted, id_columns))}) AS ids",
                f"{normalize_optional(host_column)} AS host",
                f"{normalize_optional(declared_column)} AS declared",
                f"CAST(coalesce({quoted(text_column)}, '') AS BINARY) AS text",
            )
        )
        languages = f"array({', '.join(map(literal, self.model.languages))})"
        suffix_entries = ", ".join(
            f"'{suffix}', '{language}'"
            for language, suffixes in COUNTRY_SUFFIXES.items()
            for suffix in suffixes.split()
        )
        signals = scored.join(stored(self._hosts(scored)), "host").selectExpr(
            "*",
            f"{self._smoothed('host_votes', 'vote', 'host_base')} AS prior",
            f"try_element_at(map({suffix_entries}), substring_index(host, '.', -1)) AS suggested",
        )
        log_posterior = f"""transform({languages}, (name, n) -> likelihood[n] + ln(prior[n])
            + if(name = declared, {self._log_odds(self.markup_reliability)}, 0)
            + if(name = suggested, {self._log_odds(self.suffix_reliability)}, 0))"""
        combined = signals.selectExpr(
            "ids", "likelihood", f"{log_posterior} AS score"
        ).selectExpr("*", "array_max(score) AS best")

        def argmax_language(scores: str) -> str:
            position = f"int(array_position({scores}, array_max({scores})))"
            return f"coalesce(element_at({languages}, {position}), '{UNDETERMINED}')"

        predictions = combined.selectExpr(
            "ids",
            f"{argmax_language('score')} AS language",
            "coalesce(1 / aggregate(score, 0D, (sum, s) -> sum + exp(s - best)), 0) AS confidence",
            f"{argmax_language('likelihood')} AS text_language",
        )
        accepted = self.model.languages[:-1] if self.accepted is None else self.accepted
        is_accepted = F.col("language").isin(list(accepted)) & (
            F.col("confidence") >= self.min_confidence
        )
        return predictions.select(
            "ids.*", *predictions.columns[1:], is_accepted.alias("kept")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        """Replace each text with its log-``likelihood`` and a ``vote`` that sums to 1 or 0."""
        model = docs.sparkSession.sparkContext.broadcast(self.model)

        def score_rows(rows: Rows) -> Rows:
            zero_vote = np.zeros(len(model.value.languages))
            for *metadata, text in rows:
                log_likelihoods = model.value.log_likelihoods(text)
                if log_likelihoods is None:
                    yield *metadata, None, zero_vote
                else:
                    odds = np.exp(log_likelihoods - log_likelihoods.max())
                    yield *metadata, log_likelihoods, odds / odds.sum()

        meta_ddl = docs.drop("text").schema.toNullable().toDDL()
        return stored(
            map_rows(
                docs,
                score_rows,
                f"{meta_ddl}, likelihood array<double>, vote array<double>",
            )
        )

    def _hosts(self, scored: DataFrame) -> DataFrame:
        """Return each host's vote totals and its base prior, estimated from all other hosts."""

        def sum_votes(column: str) -> str:
            sums = (f"sum({column}[{n}])" for n in range(len(self.model.languages)))
            return f"array({', '.join(sums)})"

        hosts = stored(
            aggregate(scored, ["host"], {"host_votes": sum_votes("vote")})
        ).selectExpr(
            "*",
            "substring_index(host, '.', -2) AS domain",
            "substring_index(host, '.', -1) AS top",
        )
        domains = aggregate(
            hosts, ["top", "domain"], {"domain_votes": sum_votes("host_votes")}
        )
        tlds = aggregate(hosts, ["top"], {"top_votes": sum_votes("host_votes")})
        corpus_votes = [
            v or 0.0 for v in hosts.selectExpr(sum_votes("host_votes")).first()[0]
        ]

        uniform = f"array_repeat({1 / len(corpus_votes)}D, {len(corpus_votes)})"
        tlds = tlds.withColumn("all_votes", F.lit(corpus_votes)).selectExpr(
            "top",
            "top_votes",
            f"{self._smoothed('all_votes', 'top_votes', uniform)} AS top_base",
        )
        domains = domains.join(tlds, "top").selectExpr(
            "domain",
            "domain_votes",
            f"{self._smoothed('top_votes', 'domain_votes', 'top_base')} AS domain_base",
        )
        return hosts.join(domains, "domain").selectExpr(
            "host",
            "host_votes",
            f"{self._smoothed('domain_votes', 'host_votes', 'domain_base')} AS host_base",
        )

    def _smoothed(self, total: str, excluded: str, prior: str) -> str:
        """Build SQL for the Dirichlet mean of ``total`` minus ``excluded``, given ``prior``."""
        rest = (
            f"zip_with({total}, {excluded}, (total, own) -> greatest(total - own, 0))"
        )
        weight = (
            f"aggregate({rest}, {float(self.smoothing)}D, (sum, votes) -> sum + votes"
        )
        mean = f"zip_with({rest}, {prior}, (votes, p) -> (votes + {self.smoothing} * p) / weight)"
        return f"{weight}, weight -> {mean})"

    def _log_odds(self, reliability: float) -> str:
        """Return a SQL literal for the log odds of a signal's language against any one other."""
        num_other_languages = max(len(self.model.languages) - 1, 1)
        return f"{math.log(reliability * num_other_languages / (1 - reliability))}D"
