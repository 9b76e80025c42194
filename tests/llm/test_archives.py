import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from millrace.llm import queries, warc
from millrace.llm.capture_index import CaptureIndex, url_key
from millrace.llm.members import write_members
from millrace.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_pages
from tests.made_up import utc

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né\x00"
EDGE_CASE_PAGES = [
    (4, "http://a.example/x", "<p>same</p>"),
    (2, "https://www.A.example/x/#top", "<p>same</p>"),
    (None, "http://b.example/", "<p>same</p>"),
    (5, None, None),
    (6, "no address at all", ""),
    (7, "http://c.example/é\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (8, "http://c.example/long", "long " * 500_000),
    (9, "http://c.example/twice", "twice"),
    (9, "http://c.example/twice", "twice"),
]


def test_all_pages_round_trip_through_index(spark, tmp_path):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = {4: 2, None: 2, 6: 5}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    make_pages(spark, EDGE_CASE_PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archive_round_trip(spark, str(tmp_path)).drop("url")
    assert_rows_equal(
        result_df,
        [build_expected_row(page_id, html) for page_id, _, html in EDGE_CASE_PAGES],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).isEmpty()


def test_archives_are_valid_warc_and_revisits_resolve_to_payloads(spark, tmp_path):
    archive_dir = str(tmp_path)
    captures_df = warc.write_archives(
        make_pages(spark, EDGE_CASE_PAGES),
        archive_dir,
        utc(2025, 1, 2),
        min_revisit_bytes=1,
        archive_bytes=900,
    )
    record_types, files = [], list(tmp_path.iterdir())
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2025-01-02T00:00:00Z" in header
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    assert (
        len(files) > 1 and sorted(record_types) == [b"response"] * 7 + [b"revisit"] * 2
    )

    resolved_df = warc.resolve_revisits(warc.read_records(captures_df, archive_dir))
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert_rows_equal(resolved_df.select("page_id", "payload"), expected)

    # Deliberately corrupt one archive.
    files[0].write_bytes(
        files[0].read_bytes()[:40] + b"????" + files[0].read_bytes()[44:]
    )
    with pytest.raises(PySparkException):
        warc.read_records(captures_df, archive_dir).collect()


def test_hot_key_and_prefix_lookups_read_only_matching_blocks(
    spark, tmp_path, like_a_cluster
):
    def make_url(n: int) -> str:
        return (
            "http://hot.example/" if n % 3 == 0 else f"http://site{n % 7}.example/{n}"
        )

    def look_up_page_ids(*urls: str | None, prefix: bool = False) -> list[int]:
        matches_df = index.look_up(
            create_literal_df(spark, zip(urls), "url string"), prefix=prefix
        )
        return sorted(row.page_id for row in matches_df.collect())

    pages_df = make_pages(spark, [(n, make_url(n), str(n)) for n in range(300)])
    captures_df = warc.write_archives(pages_df, f"{tmp_path}/archives", utc(2025, 1, 2))
    index = CaptureIndex(spark, f"{tmp_path}/index").build(
        captures_df, lines_per_block=8
    )
    last_shard = max(Path(index.folder, "blocks").glob("*.cdxj.gz"))
    lines = gzip.decompress(last_shard.read_bytes()).splitlines()
    assert lines == sorted(lines) and lines[-1].startswith(b"example,site6)/")

    # Deliberately corrupt a block that none of these lookups should read.
    last_shard.write_bytes(last_shard.read_bytes()[:-30])
    assert look_up_page_ids("https://www.hot.example", "http://hot.example/#x") == list(
        range(0, 300, 3)
    )
    assert look_up_page_ids(
        make_url(1), make_url(299), "http://site1.example/", "http://zz.zz/", None
    ) == [1, 299]
    assert look_up_page_ids("site5.example/", prefix=True) == [
        n for n in range(5, 300, 7) if n % 3
    ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://User@WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://example.com/a b", "com,example)/a%20b"),
        (None, ")/"),
    ],
)
def test_url_key_reverses_host(url, key):
    assert url_key(url) == key


def test_write_members_is_idempotent_on_retry(tmp_path):
    for _ in range(2):
        list(
            write_members([(1, b"one"), (2, b"two")], str(tmp_path), "{}.gz", 10**6, 1)
        )
    assert [gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()] == [
        b"onetwo"
    ]
