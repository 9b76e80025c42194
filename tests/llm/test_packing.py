import os
import random
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.packing import pack, assemble_sequences
from millrace.llm.tokens import Encoder, serialize_token_ids
from tests.llm.corpora import make_documents, sample


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(11)
    fragments = [
        *"    \n\n\t\r\x1c\x85\xa0\u2003\u3000\u180e",
        *"aé漢7.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += ["a" + " " * 100_000 + "b", "ab" * 50_000]
    encoder = Encoder(read_tokenizer_definition(name))
    assert list(map(encoder.encode, texts)) == [
        serialize_token_ids(*ids) for ids in reference_token_ids(texts, name)
    ]


def test_packed_sample_covers_each_token_once_without_gaps(spark, sample_dir):
    docs = sample(sample_dir, "documents")
    encoded = reference_token_ids([doc["text"] for doc in docs])
    tokens_by_doc = {
        doc["doc_id"]: [*token_ids, 1] for doc, token_ids in zip(docs, encoded)
    }
    consumed_tokens = dict.fromkeys(tokens_by_doc, 0)
    position = 0
    pieces_df = queries.packed_pieces(spark, sample_dir)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            consumed_tokens[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            serialize_token_ids(*token_ids[piece.start : piece.start + piece.length])
        )
        assert 0 < piece.length <= 2048 - piece.offset
        consumed_tokens[piece.doc_id] += piece.length
        position += piece.length
    assert consumed_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_sequences_preserve_document_order_across_partitions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long text " * 9000),
    ]
    tokens = [
        token
        for ids in reference_token_ids([text for _, text in rows])
        for token in (*ids, 1)
    ]
    pieces_df = pack(make_documents(spark, rows), sequence_length=100)
    sequences = sorted(
        assemble_sequences(pieces_df, sequence_length=100, padding_id=7).collect()
    )
    assert b"".join(row.ids for row in sequences) == serialize_token_ids(
        *tokens, *[7] * (-len(tokens) % 100)
    )
    assert sequences[0].boundaries == [0, 1, 2, 5, 8, 11] and sequences[
        1
    ].boundaries == [0]
    assert sequences[-1].n_tokens == len(tokens) % 100


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(spark):
    assert assemble_sequences(
        pack(make_documents(spark, [(1, "")] * 4))
    ).first().ids == serialize_token_ids(1, 1, 1, 1)
    assert pack(make_documents(spark, [])).isEmpty()
