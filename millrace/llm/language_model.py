"""Naive Bayes language model over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm.tasks import Rows, map_rows
from millrace.operators.combine import aggregate

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_FEATURE_BITS = 16
_FEATURES = 2**_FEATURE_BITS
_FIBONACCI_HASH = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 2**16
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    n if n >= 128 or chr(n).isalpha() else _SPACE for n in range(256)
)
# Probability that a trigram is not from the text's language, as in names and quotations.
_NOISE = 0.01


@dataclass(frozen=True)
class TrigramModel:
    """Log-probabilities by trigram and language.

    The last language is always ``und``. Its trigram distribution is uniform, so it scores higher
    than any trained language on gibberish and unknown languages.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        examples_per_language: int = 5000,
    ) -> "TrigramModel":
        """Fit on about ``examples_per_language`` full texts per language, sampled by hash.

        Rows labelled null or ``und`` are ignored. If no rows remain, all text is undetermined.
        """
        examples = labelled.selectExpr(
            f"{quoted(language_column)} AS language",
            f"CAST(coalesce({quoted(text_column)}, '') AS BINARY) AS text",
        ).filter(F.col("language") != UNDETERMINED)
        class_sizes = dict(
            examples.groupBy("language").count().take(_MAX_LANGUAGES + 1)
        )
        if len(class_sizes) > _MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} holds more than {_MAX_LANGUAGES} languages"
            )
        languages = sorted(class_sizes)
        counts = np.zeros((_FEATURES, len(languages) + 1))
        if languages:
            label = (
                F.array_position(F.lit(languages), F.col("language")).cast("int") - 1
            )
            class_size = F.lit([class_sizes[language] for language in languages])[label]
            sampled = examples.filter(
                F.pmod(F.xxhash64("text"), class_size) < examples_per_language
            )
            partial_counts = map_rows(
                sampled.select(label, "text"),
                _count_features,
                "feature int, label int, n long",
            )
            totals = aggregate(
                partial_counts, ["feature", "label"], {"n": "sum(n)"}
            ).toArrow()
            counts[totals["feature"].to_numpy(), totals["label"].to_numpy()] = totals[
                "n"
            ]
        counts[:, ~counts.any(axis=0)] = 1
        probabilities = (1 - _NOISE) * counts / counts.sum(axis=0) + _NOISE / _FEATURES
        return cls((*languages, UNDETERMINED), np.log(probabilities).astype(np.float32))

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return the full text's log-likelihood per language, or None if it has no letters.

        Each byte appears in three trigrams, so the sum is divided by three to count it once.
        """
        total = np.zeros(len(self.languages))
        num_trigrams = 0
        for features in _hash_trigrams(text):
            total += np.ones(len(features), np.float32) @ self.weights.take(
                features, axis=0
            )
            num_trigrams += len(features)
        return total / 3 if num_trigrams else None


def _hash_trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashed trigrams centred on each lower-cased letter byte, in bounded chunks."""
    letters = f" {text.decode(errors='replace').lower()} ".encode().translate(
        _LETTERS_ONLY_TABLE
    )
    byte_values = np.frombuffer(letters, np.uint8)
    for start in range(0, len(letters) - 2, _CHUNK_BYTES):
        chunk = byte_values[start : start + _CHUNK_BYTES + 2].astype(np.uint32)
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[
            chunk[1:-1] != _SPACE
        ]
        yield trigrams * _FIBONACCI_HASH >> (32 - _FEATURE_BITS)


def _count_features(examples: Rows) -> Rows:
    counts: dict[int, np.ndarray] = {}
    for label, text in examples:
        if label not in counts:
            counts[label] = np.zeros(_FEATURES, np.int64)
        for features in _hash_trigrams(text):
            np.add.at(counts[label], features, 1)
    for label, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield from zip(
            feature_ids.tolist(), repeat(label), feature_counts[feature_ids].tolist()
        )
