"""Find n-grams that occur more than once in a corpus.

A corpus has about as many n-grams as words, and most are unique. One row per n-gram would be
several times the size of the text, so they are bucketed by hash and shuffled as packed arrays.
Only repeated n-grams are expanded into rows.

Frequent hashes do not skew their buckets. Occurrences that share a hash within one task are known
repeats and are spread evenly over salted buckets; the hash bucket gets a single marker instead.

Each bucket also identifies the first occurrence of its hashes, so tracing n-grams to their source
document requires a join only for the salted occurrences.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.steps import Materializer
from millrace.llm.tasks import Rows, map_rows, to_batches
from millrace.llm.words import run_starts, drop_consecutive_duplicates

# Maps a text, and any columns after it, to its hashes and their positions.
Extractor = Callable[..., tuple[np.ndarray, np.ndarray]]

_PACK_SCHEMA = "bucket long, hashes binary, ids binary, positions binary"
_TRACE_SCHEMA = "hash long, id long, here int, source long, there int, is_open boolean"
_MARKER_POSITION = -(2**31)
_ENTRIES_PER_BUCKET = 2**20
_ENTRY_BATCH_SIZE = 2**19
_KNOWN_REPEATS_PER_PACK = 1024
# A hash with at most this many entries in a batch is traced in its own bucket, without salting.
_FREQUENT_HASH_THRESHOLD = 16


class _Entries(NamedTuple):
    hashes: np.ndarray
    ids: np.ndarray
    positions: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Entries":
        return _Entries(*(column[selection] for column in self))

    def pack(self, bucket: int) -> tuple:
        return bucket, *(column.tobytes() for column in self)


# Splits entries into those spread over salted buckets and those sent to their hash buckets.
_Combiner = Callable[[_Entries], tuple[_Entries, _Entries]]


def find_repeated_hashes(
    texts: DataFrame, extract: Extractor, expected_hashes: int, fan_out: int = 256
) -> DataFrame:
    """Return ``hash``, ``id`` and ``position`` for every occurrence of a repeated hash.

    ``expected_hashes`` sets the number of buckets, so that a bucket fits in one task at any scale.
    A task fills at most ``fan_out`` packs at a time, which keeps packs large; higher bucket counts
    take multiple shuffles, as in a radix sort. Neither parameter affects the result.
    """
    packs = _bucket_hashes(texts, extract, _combine_repeats, expected_hashes, fan_out)
    return packs.groupBy("bucket").applyInArrow(
        _find_bucket_repeats, "hash long, id long, position int"
    )


def trace_first_occurrences(
    texts: DataFrame,
    extract: Extractor,
    expected_hashes: int,
    materialize: Materializer,
    fan_out: int = 256,
) -> DataFrame:
    """Pair each ``hash`` occurrence (``id``, ``here``) with the first one (``source``, ``there``).

    ``is_open`` is true if an earlier document contains the hash, unless ``extract`` flagged the
    occurrence as resolved by returning ``~position``. Only hashes with an open occurrence are
    returned, each with all its occurrences. See ``find_repeated_hashes`` for the other arguments.
    """
    packs = _bucket_hashes(
        texts, extract, _combine_frequent_hashes, expected_hashes, fan_out
    )
    traced = materialize(
        packs.groupBy("bucket").applyInArrow(_trace_bucket, _TRACE_SCHEMA)
    )
    first_occurrences = traced.filter("here IS NULL").select("hash", "source", "there")
    salted = (
        traced.filter("source IS NULL")
        .drop("source", "there")
        .join(first_occurrences, "hash")
    )
    joined = salted.selectExpr(
        *traced.columns[:-1], "is_open AND id > source AS is_open"
    )
    return traced.filter("here IS NOT NULL AND source IS NOT NULL").union(
        materialize(joined)
    )


def _bucket_hashes(
    texts: DataFrame,
    extract: Extractor,
    thin: _Combiner,
    expected_hashes: int,
    fan_out: int,
) -> DataFrame:
    buckets = max(fan_out, expected_hashes // _ENTRIES_PER_BUCKET)
    span = 1
    while span * fan_out < buckets:
        span *= fan_out
    # Bucket assignment depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("id", "text")
    packs = map_rows(
        sorted_texts, partial(_scan_texts, extract, thin, buckets, span), _PACK_SCHEMA
    )
    while span > 1:
        span //= fan_out
        packs = _refine_buckets(packs, thin, buckets, span)
    return packs


def _scan_texts(
    extract: Extractor, thin: _Combiner, buckets: int, span: int, texts: Rows
) -> Rows:
    pending, count = [], 0
    for doc_id, *content in texts:
        hashes, positions = extract(*content)
        if len(hashes):
            ids = np.full(len(hashes), doc_id, np.int64)
            pending.append(_Entries(hashes, ids, positions.astype(np.int32)))
            count += len(hashes)
        if count >= _ENTRY_BATCH_SIZE:
            yield from _partition_entries(_concat_entries(pending), thin, buckets, span)
            pending, count = [], 0
    if pending:
        yield from _partition_entries(_concat_entries(pending), thin, buckets, span)


def _refine_buckets(
    packs: DataFrame, thin: _Combiner, buckets: int, span: int
) -> DataFrame:
    def repartition_bucket(group: pa.Table) -> pa.Table:
        if _is_known_repeat_bucket(group):
            return group
        sorted_group = group.sort_by([(name, "ascending") for name in _Entries._fields])
        partitioned = _partition_entries(
            _unpack_entries(sorted_group), thin, buckets, span
        )
        return pa.Table.from_batches(
            to_batches(partitioned, group.schema), group.schema
        )

    return packs.groupBy("bucket").applyInArrow(repartition_bucket, _PACK_SCHEMA)


def _partition_entries(
    entries: _Entries, thin: _Combiner, buckets: int, span: int
) -> Rows:
    """Assign each entry to a bucket in the ``span``-wide range that contains its final bucket."""
    salt = int((entries.hashes ^ entries.ids).sum())
    repeats, entries = thin(entries)
    for pack_index, start in enumerate(
        range(0, len(repeats.hashes), _KNOWN_REPEATS_PER_PACK)
    ):
        yield repeats.take(slice(start, start + _KNOWN_REPEATS_PER_PACK)).pack(
            ~((salt + pack_index) % buckets)
        )

    range_ids = entries.hashes % buckets // span
    # The range ids are few and consecutive, so 16 bits distinguish them and sort in linear time.
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1):
        yield entries.take(indices).pack(
            int(range_ids[indices[0]]) * span + salt % span
        )


def _combine_repeats(entries: _Entries) -> tuple[_Entries, _Entries]:
    is_repeated = _is_repeated(entries.hashes)
    repeats = entries.take(is_repeated & (entries.positions != _MARKER_POSITION))
    return repeats, _concat_entries(
        [
            entries.take(~is_repeated),
            _build_markers(np.sort(entries.hashes[is_repeated])),
        ]
    )


def _combine_frequent_hashes(entries: _Entries) -> tuple[_Entries, _Entries]:
    """Send a frequent hash's bucket only its first entry, last unresolved entry and a marker."""
    is_frequent = _is_frequent(entries.hashes, _FREQUENT_HASH_THRESHOLD)
    frequent = _sort_occurrences(entries.take(is_frequent))
    keep_mask = run_starts(frequent.hashes)
    unresolved = np.flatnonzero(frequent.positions >= 0)[::-1]
    keep_mask[unresolved[run_starts(frequent.hashes[unresolved])]] = True
    markers = _build_markers(np.sort(entries.hashes[is_frequent]))
    return frequent.take(~keep_mask), _concat_entries(
        [entries.take(~is_frequent), frequent.take(keep_mask), markers]
    )


def _build_markers(sorted_hashes: np.ndarray) -> _Entries:
    unique_hashes = drop_consecutive_duplicates(sorted_hashes)
    return _Entries(
        unique_hashes,
        np.zeros_like(unique_hashes),
        np.full(len(unique_hashes), _MARKER_POSITION, np.int32),
    )


def _trace_bucket(group: pa.Table) -> pa.Table:
    """Trace a bucket's entries to their first occurrences.

    Salted occurrences have a null ``source``; lookup rows with a null ``here`` supply it later.
    """
    entries, names = _unpack_entries(group), [
        "hash",
        "id",
        "here",
        "source",
        "there",
        "is_open",
    ]
    if _is_known_repeat_bucket(group):
        null_columns = (
            pa.nulls(len(entries.ids), dtype) for dtype in (pa.int64(), pa.int32())
        )
        return pa.table(
            [
                *entries[:2],
                _decode_positions(entries),
                *null_columns,
                entries.positions >= 0,
            ],
            names,
        )

    marker_hashes = entries.hashes[entries.positions == _MARKER_POSITION]
    entries = _sort_occurrences(entries.take(_is_frequent(entries.hashes, 1)))
    is_first = run_starts(entries.hashes)
    positions = _decode_positions(entries)
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_open = (entries.positions >= 0) & (entries.ids > entries.ids[first_indices])
    has_open = np.zeros(len(positions), bool)
    has_open[first_indices[is_open]] = True
    traced = pa.table(
        [
            *entries[:2],
            positions,
            entries.ids[first_indices],
            positions[first_indices],
            is_open,
        ],
        names,
    )
    source_indices = np.flatnonzero(has_open)
    lookup_rows = traced.take(
        source_indices[np.isin(entries.hashes[source_indices], marker_hashes)]
    )
    lookup_rows = lookup_rows.set_column(
        2, "here", pa.nulls(len(lookup_rows), pa.int32())
    )
    return pa.concat_tables([traced.filter(has_open[first_indices]), lookup_rows])


def _decode_positions(entries: _Entries) -> np.ndarray:
    """Return the positions, undoing the ``~position`` encoding of resolved occurrences."""
    return np.maximum(entries.positions, ~entries.positions)


def _sort_occurrences(entries: _Entries) -> _Entries:
    """Drop markers and sort the remaining entries by hash, document id and position."""
    entries = entries.take(entries.positions != _MARKER_POSITION)
    return entries.take(
        np.lexsort((_decode_positions(entries), entries.ids, entries.hashes))
    )


def _is_frequent(hashes: np.ndarray, threshold: int) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    frequent = drop_consecutive_duplicates(
        sorted_hashes[threshold:][
            sorted_hashes[threshold:] == sorted_hashes[:-threshold]
        ]
    )
    return pc.is_in(hashes, pa.array(frequent)).to_numpy(zero_copy_only=False)


def _find_bucket_repeats(group: pa.Table) -> pa.Table:
    entries = _unpack_entries(group)
    if not _is_known_repeat_bucket(group):
        entries = entries.take(
            _is_repeated(entries.hashes) & (entries.positions != _MARKER_POSITION)
        )
    return pa.table(list(entries), names=["hash", "id", "position"])


def _is_known_repeat_bucket(group: pa.Table) -> bool:
    return group["bucket"][0].as_py() < 0


def _is_repeated(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    return is_repeated


def _concat_entries(parts: Iterable[_Entries]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _unpack_entries(group: pa.Table) -> _Entries:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(group[name].to_pylist()), dtype)

    return _Entries(
        unpack_column("hashes", np.int64),
        unpack_column("ids", np.int64),
        unpack_column("positions", np.int32),
    )
