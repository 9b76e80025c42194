"""Encode text as little-endian unsigned 32-bit token ids using a tokenizer file."""

import json
import struct
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# The pattern byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
)
_LONG_RUN_LENGTH = 1024


def serialize_token_ids(*ids: int) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes text as token ids. Adds no special tokens and treats any in the input as plain text.

    Standard byte-level vocabularies use tiktoken, which produces the same ids several times faster.
    It is slow or fails on very long whitespace or non-whitespace runs, so those texts fall back to
    the Hugging Face tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranked = _to_tiktoken_encoding(json.loads(self._tokenizer.to_str()))

    def encode(self, text: str) -> bytes:
        """Return the serialized token ids for the full text."""
        if self._ranked is None or _has_long_run(text):
            return serialize_token_ids(
                *self._tokenizer.encode(text, add_special_tokens=False).ids
            )
        return (
            self._ranked.encode_to_numpy(text, disallowed_special=())
            .astype("<u4")
            .tobytes()
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder cached per process, since building one takes longer than a small task."""
    return Encoder(definition)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE tokenizer with ids in merge order to tiktoken, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_compatible = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_compatible:
        return None
    char_to_byte = _byte_alphabet()
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or merged_tokens != sorted(
        merged_tokens, key=vocab.get
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to byte values.

    Printable, non-space bytes represent themselves; the others use code points from 256 upward.
    """
    printable = {chr(n): n for n in range(ord("!"), 256) if chr(n).isprintable()}
    non_printable = (n for n in range(256) if chr(n) not in printable)
    return printable | {chr(256 + offset): n for offset, n in enumerate(non_printable)}


def _has_long_run(text: str) -> bool:
    starts = range(0, len(text) - _LONG_RUN_LENGTH, _LONG_RUN_LENGTH)
    return any(
        len(text[start : start + _LONG_RUN_LENGTH].split(None, 1)) < 2
        for start in starts
    )
