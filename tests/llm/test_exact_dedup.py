import hashlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.llm import queries, statements
from millrace.llm.exact_dedup import ExactDedup
from tests.compare import assert_rows_equal, assert_tables_equal

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "digest": pa.string()})


def write_inbox_batch(inbox: Path, *rows: tuple) -> str:
    inbox.mkdir(exist_ok=True)
    records = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    pq.write_table(records, inbox / f"{len(list(inbox.iterdir()))}.parquet")
    return str(inbox)


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(statements.EXACT_DUPLICATES)
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)


def test_deduplicates_edge_case_rows(spark, tmp_path, like_a_cluster):
    long_text = "word " * 200_000
    rows = [
        (1, "a b"),
        (2, "a\x0b\x0c\r\n\tb"),
        (None, "ab      "),
        (3, "a\xa0b"),
        (4, "A b"),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, "é"),
        (7, "é"),
        (8, long_text + "x"),
        (9, long_text + "y"),
        (None, "é"),
    ]
    result_df = ExactDedup(
        spark, write_inbox_batch(tmp_path / "in box[1]", *rows), str(tmp_path / "work")
    ).run()
    expected = [
        (1, None, 3, False),
        (2, None, 3, False),
        (None, None, 3, True),
        (3, 3, 1, True),
    ]
    expected += [(4, 4, 1, True), (5, 5, 2, True), (6, 5, 2, False), (7, 7, 3, True)]
    expected += [
        (7, 7, 3, False),
        (None, 7, 3, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert (
        result_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_recovers_state_after_failure_and_restart(spark, tmp_path, like_a_cluster):
    class FailsAfterLogging(ExactDedup):
        def _log_arrivals(self, updates_df, batch_id):
            super()._log_arrivals(updates_df, batch_id)
            raise RuntimeError("made-up failure")

    inbox = tmp_path / "inbox"
    work_dir = str(tmp_path / "work")
    assert ExactDedup(spark, write_inbox_batch(inbox), work_dir).run().isEmpty()
    with pytest.raises(StreamingQueryException, match="made-up"):
        FailsAfterLogging(
            spark, write_inbox_batch(inbox, (5, "a b"), (6, "other")), work_dir
        ).run()
    result_df = ExactDedup(
        spark, write_inbox_batch(inbox, (1, "ab"), (9, "a   b")), work_dir
    ).run()
    expected = [(5, 9, 3, 5), (1, 9, 3, 5), (9, 9, 3, 5), (6, 6, 1, 6)]
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size", "first_id"), expected
    )
    assert list(Path(work_dir, "state").rglob("*.changelog"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, like_a_cluster):
    for batch in range(2):
        inbox = write_inbox_batch(
            tmp_path / "inbox", *((1000 * batch + n, f"text {n}") for n in range(600))
        )
    dedup = ExactDedup(
        spark, inbox, str(tmp_path / "work"), files_per_batch=1, digest_bytes=1
    )
    expected = [(1000 * batch + n, n, 2) for batch in range(2) for n in range(600)]
    assert_rows_equal(dedup.run().select("doc_id", "keep_id", "group_size"), expected)
