"""Hash words and word n-grams to 64-bit integers.

Text is tokenized on ASCII whitespace and only A-Z is lowercased. This matches ``bytes.split`` and
``bytes.lower``, so the text never needs to be decoded.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from millrace.functions.names import quoted
from millrace.operators.versions import get_latest_records

_ODD_MULTIPLIER = 0x2545F4914F6CDD1D
_WORD_BYTE_TABLE = bytes(not bytes([code]).isspace() for code in range(256))
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``id`` and UTF-8 encoded ``text``, dropping null ids. Null text becomes empty."""
    return docs.selectExpr(
        f"CAST({quoted(id_column)} AS BIGINT) AS id",
        f"CAST(coalesce({quoted(text_column)}, '') AS BINARY) AS text",
    ).filter("id IS NOT NULL")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the longest text for each id.

    Ids are usually unique, so checking for duplicates first normally avoids shuffling the text.
    """
    if df.groupBy("id").count().filter("count > 1").isEmpty():
        return df
    with_length_df = df.selectExpr("*", "length(text) AS bytes")
    return get_latest_records(with_length_df, ["id"], "bytes").drop("bytes")


def word_hashes(text: bytes) -> np.ndarray:
    """Return the hash of each word, in order."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def word_keys(text: bytes) -> np.ndarray:
    """Return a 64-bit key for each word, for use in equality comparisons only.

    Faster than ``word_hashes``, but produces different values.
    """
    padded = b"".join([b" ", text.lower(), b" " * 16])
    in_word = np.frombuffer(padded.translate(_WORD_BYTE_TABLE), bool)
    boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0] + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    head = uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    tail = uint64_windows[starts + 8] & _PREFIX_BYTE_MASKS.take(
        lengths - 8, mode="clip"
    )
    if len(long_word_indices := (lengths > 16).nonzero()[0]):
        spans = boundaries.reshape(-1, 2)[long_word_indices].tolist()
        tail[long_word_indices] = [
            xxh3_64_intdigest(padded[start:end]) for start, end in spans
        ]
    keys = mix_hash_bits(lengths.astype(np.uint64))
    for part in (tail, 0, head, 0):
        keys ^= part
        keys *= _ODD_MULTIPLIER
        keys ^= keys >> 32
    return keys.view(np.int64)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``ngram_size`` consecutive words, in order."""
    return combine_hashes(hashes, range(ngram_size))


def combine_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, combine the hashes at the given relative offsets into one hash.

    ``offsets`` must be ascending and start at 0.
    """
    count = max(len(hashes) - offsets[-1], 0)
    result = hashes[:count].copy("K")
    for offset in offsets[1:]:
        result *= _ODD_MULTIPLIER
        result += hashes[offset : offset + count]
    return result


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of the text.

    Text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    return drop_consecutive_duplicates(
        np.sort(ngram_hashes(hashes, min(shingle_size, len(hashes))))
    )


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply a multiplicative hash so that each value's high bits depend on all of its input bits."""
    return values * _ODD_MULTIPLIER


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    """Drop every value that equals the one before it."""
    return values[run_starts(values)]
