"""A two-level index from URLs to the archive records that captured them.

The lower level is CDXJ lines, sorted by reversed-host key and compressed in blocks. The upper level
is a sparse directory with the first and last key of each block. A lookup searches the directory
and reads only the byte ranges of the matching blocks.

The index is range-partitioned by key into shards, each with its own directory. A task therefore
loads only the directories covering its keys, and only one row per shard is sent to all tasks.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.names import quoted
from millrace.llm.members import opened, read_member, write_members
from millrace.llm.steps import stored, workspace
from millrace.llm.tasks import Rows, map_rows
from millrace.llm.warc import escape_uri

_URL_PATTERN = re.compile(
    r"(?:[^:/?#]*://)?(?:[^/?#]*@)?([^:/?#]*)([^/?#]*)([^?#]*)\??([^#]*)"
)
_FIELDS = ("page_id", "url", "record_type", "digest", "filename", "offset", "length")
_LOOKUP_RESULT_SCHEMA = """key string, timestamp string, page_id long, url string, record_type string,
            digest string, filename string, offset long, length long"""
_SHARD_SCHEMA = "first string, last string, blocks string, directory string"
_SHARD_BYTES = 2**30
_COMPRESSION_LEVEL = 6


def url_key(url: str | None) -> str:
    """Return a URL's SURT key: ``http://www.Example.com/a?y&x`` becomes ``com,example)/a?x&y``.

    Ignores case, scheme, user info, ``www``, ports 80 and 443, the fragment, trailing slashes and
    query parameter order. A site's keys sort together, followed by those of its subdomains.
    """
    host, port, path, query = _URL_PATTERN.match(escape_uri(url or "").lower()).groups()
    labels = host.strip(".").removeprefix("www.").split(".")
    host_key = ",".join(reversed(labels)) + ("" if port in (":80", ":443") else port)
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{host_key}){path.rstrip('/') or '/'}{sorted_query}"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``, which must be accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def build(self, captures: DataFrame, lines_per_block: int = 3000) -> "CaptureIndex":
        """Index the captures returned by the archive writer. The index must not already exist.

        A key may span any number of blocks and shards. Empty input produces an empty index.
        """
        with workspace(self.spark) as materialize:
            lines = materialize(
                map_rows(
                    captures.select("timestamp", *_FIELDS),
                    _format_cdxj_lines,
                    "line string",
                )
            )
            write = partial(_write_shards, f"{self.folder}/blocks", lines_per_block)
            map_rows(lines.orderBy("line"), write, _SHARD_SCHEMA).write.parquet(
                f"{self.folder}/shards"
            )
        return self

    def look_up(
        self, urls: DataFrame, url_column: str = "url", prefix: bool = False
    ) -> DataFrame:
        """Return the captures matching each URL's key, exactly or by prefix if ``prefix`` is set.

        Keys are deduplicated before the lookup. A null URL matches captures without a URL, and an
        unknown URL returns no rows.
        """

        def to_key_prefixes(rows: Rows) -> Rows:
            return ((url_key(url) + ("" if prefix else " "),) for (url,) in rows)

        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/shards"
        )
        shards = sorted(map(tuple, shards_df.collect()))
        keys = map_rows(
            urls.select(quoted(url_column)), to_key_prefixes, "opening string"
        ).distinct()
        folder = f"{self.folder}/blocks"
        ranges = map_rows(
            stored(keys).orderBy("opening"),
            partial(_search_directories, folder, shards),
            "blocks string, offset long, length long, opening string",
        )
        # Repartition by block to spread the reads for a hot key across many tasks.
        by_block = ranges.repartition("blocks", "offset").sortWithinPartitions(
            "blocks", "offset"
        )
        return map_rows(
            by_block, partial(_search_blocks, folder), _LOOKUP_RESULT_SCHEMA
        )


def _format_cdxj_lines(captures: Rows) -> Rows:
    for timestamp, *values in captures:
        fields = dict(zip(_FIELDS, values))
        yield (f"{url_key(fields['url'])} {timestamp} {json.dumps(fields)}",)


def _write_shards(folder: str, lines_per_block: int, rows: Rows) -> Rows:
    def get_key_prefix(line: str) -> str:
        return line[: line.index(" ") + 1]

    def iter_blocks() -> Iterator[tuple[tuple, bytes]]:
        while lines := [line for (line,) in islice(rows, lines_per_block)]:
            yield (get_key_prefix(lines[0]), get_key_prefix(lines[-1])), "\n".join(
                [*lines, ""]
            ).encode()

    stem = f"{TaskContext.get().partitionId():05d}-{{}}"
    write = partial(
        write_members, folder=folder, max_bytes=_SHARD_BYTES, level=_COMPRESSION_LEVEL
    )
    for blocks_file, blocks in write(iter_blocks(), name=f"{stem}.cdxj.gz"):
        entries = [(*block.about, block.offset, block.length) for block in blocks]
        ((directory_file, _),) = write(
            [(None, json.dumps(entries).encode())], name=f"{stem}.json.gz"
        )
        yield entries[0][0], entries[-1][1], blocks_file, directory_file


def _search_directories(folder: str, shards: Sequence[tuple], keys: Rows) -> Rows:
    @lru_cache(maxsize=4)
    def load_directory(filename: str) -> list[list]:
        with opened(folder, filename) as file:
            return json.loads(read_member(file, 0, file.size()))

    for (key_prefix,) in keys:
        for _, _, blocks_file, directory_file in _find_covering_ranges(
            shards, key_prefix
        ):
            for _, _, offset, length in _find_covering_ranges(
                load_directory(directory_file), key_prefix
            ):
                yield blocks_file, offset, length, key_prefix


def _search_blocks(folder: str, ranges: Rows) -> Rows:
    for (blocks_file, offset, length), lookups in groupby(ranges, itemgetter(0, 1, 2)):
        with opened(folder, blocks_file) as file:
            lines = read_member(file, offset, length).decode().split("\n")[:-1]
        for *_, key_prefix in lookups:
            for line in _find_covering_ranges(lines, key_prefix, first=str, last=str):
                key, timestamp, fields = line.split(" ", 2)
                yield key, timestamp, *itemgetter(*_FIELDS)(json.loads(fields))


def _find_covering_ranges(
    entries: Sequence,
    key_prefix: str,
    first: Callable = itemgetter(0),
    last: Callable = itemgetter(1),
) -> Iterator:
    """Binary search sorted key ranges for those that may contain lines with ``key_prefix``."""
    for position in range(bisect_left(entries, key_prefix, key=last), len(entries)):
        if first(entries[position])[: len(key_prefix)] > key_prefix:
            return
        yield entries[position]
