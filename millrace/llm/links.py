"""Pairwise comparison within groups of any size, and aggregation of the resulting links.

Members flagged as ``visitor`` are compared only with non-visitors. Non-visitors are also compared
with each other. Large groups are split into chunks, and each pair of chunks (a tile) is processed
independently. A tile returns one row per linked member rather than per pair, so a thousand near
duplicates produce thousands of rows, not half a million.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.components import component_roots, local_roots
from millrace.llm.steps import Materializer, aggregate_for_skew_join
from millrace.llm.tasks import Rows, map_rows
from millrace.operators.combine import aggregate

# Takes a group key and the contents of two member lists, and returns a Boolean adjacency matrix.
# When comparing within a single chunk, both lists are the same object.
ComparisonFn = Callable[[Any, Sequence[tuple], Sequence[tuple]], np.ndarray]

_TILE_KEYS = ("group", "low_chunk", "high_chunk")


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Add ``original``, the smallest ``id`` with the same ``digest``, and the number of ``copies``.

    Only originals need to be compared. Items with a null digest are treated as unique.
    """
    with_digest = items.filter("digest IS NOT NULL")
    digest_groups = aggregate_for_skew_join(
        with_digest, ["digest"], {"original": "min(id)", "copies": "count(*)"}
    )
    without_digest = items.filter("digest IS NULL").selectExpr(
        "*", "id AS original", "1L AS copies"
    )
    return with_digest.join(digest_groups, "digest").unionByName(without_digest)


def compare_in_tiles(
    members: DataFrame, contents: DataFrame, compare: ComparisonFn, chunk_cost: int
) -> DataFrame:
    """Return the ``id``, link count and smallest reachable id of each linked member in each tile.

    ``members`` has ``group``, ``id``, ``visitor`` and a positive ``cost``, which sums to about
    ``chunk_cost`` per chunk. ``contents`` has ``id``, ``copies`` and the columns ``compare`` needs.
    """
    content_columns = [
        name for name in contents.columns if name not in ("id", "copies")
    ]
    tiles = _tiles(members, chunk_cost).join(contents, "id")
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "id"
    )
    return map_rows(
        sorted_tiles.select(*_TILE_KEYS, "chunk", "id", "copies", *content_columns),
        partial(_link_tiles, compare),
        "id long, links long, root long",
    )


def with_components(
    duplicate_groups: DataFrame, links: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to exact-duplicate groups from their originals' links."""
    link_counts = aggregate(links, ["id"], {"links": "sum(links)"})
    roots = component_roots(links.filter("root < id").select("id", "root"), materialize)
    linked = materialize(
        link_counts.join(roots, "id", "left").withColumnRenamed("id", "original")
    )
    return duplicate_groups.join(linked, "original", "left").selectExpr(
        *duplicate_groups.columns,
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, original) AS component_id",
    )


def _tiles(members: DataFrame, chunk_cost: int) -> DataFrame:
    group_sizes = aggregate_for_skew_join(
        members,
        ["group"],
        {
            "members": "count(*)",
            "resident_chunks": f"ceil(sum(if(visitor, 0, cost)) / {chunk_cost})",
            "visitor_chunks": f"ceil(sum(if(visitor, cost, 0)) / {chunk_cost})",
        },
    ).filter("resident_chunks > 0 AND members > 1")
    chunk_assignments = members.join(group_sizes, "group").selectExpr(
        "group",
        "id",
        """if(visitor, resident_chunks + pmod(xxhash64(id), visitor_chunks),
              pmod(xxhash64(id), resident_chunks)) AS chunk""",
        "explode(sequence(0, resident_chunks + if(visitor, 0, visitor_chunks) - 1)) AS other",
    )
    return chunk_assignments.selectExpr(
        "group",
        "id",
        "chunk",
        "least(chunk, other) AS low_chunk",
        "greatest(chunk, other) AS high_chunk",
    )


def _link_tiles(compare: ComparisonFn, rows: Rows) -> Rows:
    for (group, low_chunk, high_chunk), tile in groupby(rows, itemgetter(0, 1, 2)):
        members = list(tile)
        chunks, ids, copies = np.array([member[3:6] for member in members]).T
        low, high = np.flatnonzero(chunks == low_chunk), np.flatnonzero(
            chunks == high_chunk
        )
        if len(members) < 2 or not len(low) or not len(high):
            continue
        left = [members[index][6:] for index in low]
        if low_chunk == high_chunk:
            adjacency = np.triu(compare(group, left, left), 1)
        else:
            adjacency = compare(group, left, [members[index][6:] for index in high])
        if not adjacency.any():
            continue
        link_counts = np.zeros(len(members), np.int64)
        link_counts[low] += adjacency @ copies[high]
        link_counts[high] += copies[low] @ adjacency
        left_indices, right_indices = np.nonzero(adjacency)
        roots = ids[local_roots(low[left_indices], high[right_indices], len(members))]
        yield from map(
            tuple, np.column_stack([ids, link_counts, roots])[link_counts > 0].tolist()
        )
