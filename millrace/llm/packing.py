"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

The first pass tokenizes each partition and computes partition-local token offsets. Prefix sums over
the partition totals convert these to offsets in a global stream, which the second pass splits into
sequences. No text or tokens are shuffled, and only the last sequence can have padding.
"""

import os
from itertools import accumulate
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm.steps import stored
from millrace.llm.tasks import Rows, map_rows
from millrace.llm.tokens import ID_BYTES, serialize_token_ids, shared_encoder
from millrace.operators.combine import aggregate
from millrace.session import create_literal_df


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    separator_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one boundary record per document piece in a sequence, with its token ``ids``.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. Documents are packed in input order without
    truncation and end with ``separator_id``, so a null or empty text yields only that token. Rows
    with null or duplicate ids are packed too, and can be distinguished by ``doc_offset``, their
    start offset in the global token stream. Empty input returns no rows.

    ``tokenizer_file`` only needs to exist on the driver. It defaults to ``byte_bpe_50k.json`` in
    the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(rows: Rows) -> Rows:
        encoder = shared_encoder(tokenizer_broadcast.value)
        separator = serialize_token_ids(separator_id)
        partition_id = TaskContext.get().partitionId()
        local_offset = 0
        for doc_id, text in rows:
            ids = encoder.encode(text.decode(errors="replace")) + separator
            yield doc_id, partition_id, local_offset, len(ids) // ID_BYTES, ids
            local_offset += len(ids) // ID_BYTES

    texts = docs.selectExpr(
        f"{quoted(id_column)} AS id",
        f"CAST(coalesce({quoted(text_column)}, '') AS BINARY) AS text",
    )
    id_type = texts.schema["id"].dataType.simpleString()
    # Materialize so that both passes see the same partitions even if a task is retried.
    tokens = stored(
        map_rows(
            texts,
            tokenize,
            f"id {id_type}, part int, before long, tokens long, ids binary",
        )
    )
    # Safe to collect: one row per partition is far less than Spark already tracks on the driver.
    partition_totals = sorted(
        aggregate(tokens, ["part"], {"total": "sum(tokens)"}).collect()
    )
    base_offsets = zip(
        [part for part, _ in partition_totals],
        accumulate((n for _, n in partition_totals), initial=0),
    )
    with_offsets = tokens.join(
        F.broadcast(create_literal_df(spark, base_offsets, "part int, base long")),
        "part",
    )

    size = f"{sequence_length}L"
    doc_sequences = with_offsets.selectExpr(
        "id", "tokens", "ids", "base + before AS at"
    ).selectExpr(
        "*",
        f"explode(sequence(at DIV {size}, (at + tokens - 1) DIV {size})) AS sequence_id",
    )
    pieces = doc_sequences.selectExpr(
        "*",
        f"greatest(sequence_id * {size} - at, 0) AS start",
        f"least((sequence_id + 1) * {size} - at, tokens) AS stop",
    )
    return pieces.selectExpr(
        f"id AS {quoted(id_column)}",
        "start",
        "stop - start AS length",
        "tokens AS doc_tokens",
        "sequence_id",
        f"(at + start) % {size} AS offset",
        "at AS doc_offset",
        f"substring(ids, start * {ID_BYTES} + 1, (stop - start) * {ID_BYTES}) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    Boundaries are the start offsets of the pieces, used to mask attention between documents. A
    short sequence is padded to the full length, unless its own length is a power of two.
    """
    grouped_pieces = aggregate(
        pieces,
        ["sequence_id"],
        {
            "n_tokens": "sum(length)",
            "pieces": "sort_array(collect_list(struct(offset, ids)))",
        },
    )
    concatenated_ids = "aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece))"
    padded_length = (
        f"if(bit_count(n_tokens) = 1, n_tokens, greatest(n_tokens, {sequence_length}))"
    )
    return grouped_pieces.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS boundaries",
        f"rpad({concatenated_ids}, {padded_length} * {ID_BYTES}, X'{serialize_token_ids(padding_id).hex()}') AS ids",
    )
