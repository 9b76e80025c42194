"""Write pages as WARC 1.1 archives and read records back by byte range.

Each record is a separate gzip member, as is standard for ``.warc.gz``, which allows random access.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm.members import opened, read_member, write_members
from millrace.llm.steps import stored, aggregate_for_skew_join, workspace
from millrace.llm.tasks import Rows, map_rows
from millrace.operators.combine import aggregate

# The WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 10**9,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return a capture index with each record's location.

    The index columns are ``page_id``, ``url``, ``timestamp``, ``record_type``, ``digest``,
    ``filename``, ``offset`` and ``length``. The payload is the UTF-8 encoded HTML. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the smallest id (nulls last) is written as a
    response, and the others as revisits that reference it and have no payload.

    Null HTML and null URLs are treated as empty. Spaces and control characters in URLs are
    percent-encoded. Duplicate rows each produce a record, with the same record id. Empty input
    writes no files.
    """
    hashed_pages = pages.selectExpr(
        f"CAST({quoted(id_column)} AS BIGINT) AS id",
        f"coalesce({quoted(url_column)}, '') AS url",
        f"CAST(coalesce({quoted(html_column)}, '') AS BINARY) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    captured_utc = captured_at.astimezone(timezone.utc)
    date = f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_utc:%Y%m%d%H%M%S}"

    def write_partition(rows: Rows) -> Rows:
        name_template = (
            f"{timestamp}-{TaskContext.get().partitionId():05d}-{{}}.warc.gz"
        )
        records = (_build_record(date, *row) for row in rows)
        for filename, locations in write_members(
            records, folder, name_template, archive_bytes, compression_level
        ):
            for (page_id, url, record_type, digest), offset, length in locations:
                yield page_id, url, timestamp, record_type, digest, filename, offset, length

    with workspace(pages.sparkSession) as materialize:
        # Deduplicate on SHA-256, because the SHA-1 used in the headers has known collisions.
        originals = materialize(
            aggregate(
                hashed_pages, ["content"], {"first": "min(struct(id IS NULL, id, url))"}
            )
        )
        flagged_pages = hashed_pages.join(originals, "content").selectExpr(
            "id",
            "url",
            "payload",
            f"""length(payload) >= {min_revisit_bytes}
                AND NOT (id <=> first.id AND url = first.url) AS is_revisit""",
            "first.id AS first_id",
            "first.url AS first_url",
        )
        capture_schema = """page_id long, url string, timestamp string, record_type string,
                      digest string, filename string, offset long, length long"""
        return stored(
            map_rows(
                flagged_pages.sortWithinPartitions("id", "url"),
                write_partition,
                capture_schema,
            )
        )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read and parse the record at each capture's ``filename``, ``offset`` and ``length``.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, ``refers_to``
    (a record id) and ``payload``, which is null for a revisit. A corrupt record raises an error.
    """
    # Send nearby records to the same task for sequential reads. The partition count is explicit,
    # since Spark would otherwise coalesce by the size of the captures rather than their records.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = F.expr(f"offset DIV {2**18}")
    ranges = captures.select("filename", "offset", "length").repartition(
        num_partitions, "filename", offset_bucket
    )
    return map_rows(
        ranges.sortWithinPartitions("filename", "offset"),
        partial(_read_ranges, folder),
        """record_id string, record_type string, page_id long, url string, payload_digest string,
           refers_to string, payload binary""",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` and ``original_page_id`` from the response it references.

    These are null if the response is not in ``records``.
    """
    responses = records.filter("record_type = 'response'")
    # Responses with the same id are identical, so it is safe to pick any of them.
    source_columns = {"original_page_id": "page_id", **{name: name for name in columns}}
    aggregations = {
        name: f"first({quoted(column)})" for name, column in source_columns.items()
    }
    originals = aggregate_for_skew_join(responses, ["record_id"], aggregations).toDF(
        "refers_to", *source_columns
    )
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    resolved = revisits.join(originals, "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC. Ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_group: Column) -> Column:
        return F.lpad(F.conv(hex_group, 16, 32), 8, "0")

    groups = F.transform(
        F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0), hex_to_base32
    )
    return F.translate(
        F.array_join(groups, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    is_revisit: bool,
    first_id: int | None,
    first_url: str,
) -> tuple[tuple, bytes]:
    digest = _payload_digest(payload)
    record_type = "revisit" if is_revisit else "response"
    target_uri = escape_uri(url)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": "" if page_id is None else page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(date, first_id, first_url, digest)
        fields["WARC-Refers-To-Target-URI"] = escape_uri(first_url)
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return (page_id, target_uri, record_type, digest), _format_headers(
        "WARC/1.1", fields
    ) + block + _BLANK_LINE


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters, which could end a header line or index key."""
    return _UNSAFE_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _read_ranges(folder: str, ranges: Rows) -> Rows:
    for filename, file_ranges in groupby(ranges, itemgetter(0)):
        with opened(folder, filename) as file:
            yield from (
                _parse_record(read_member(file, offset, length))
                for _, offset, length in file_ranges
            )


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"Not a WARC record: {version[:40]!r}")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    record_id = fields["warc-record-id"]
    record_type = fields["warc-type"]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    payload = None
    if record_type == "response":
        payload = body[: int(fields["content-length"])].partition(_BLANK_LINE)[2]
        if digest and digest != _payload_digest(payload):
            raise ValueError(f"The payload of {record_id} does not match its digest")
    page_id = int(fields["page-id"]) if fields.get("page-id") else None
    url = fields.get("warc-target-uri")
    refers_to = fields.get("warc-refers-to")
    return record_id, record_type, page_id, url, digest, refers_to, payload


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"
