"""An exact Jaccard self-join on word shingles, in the metric space of Jaccard distance.

Pivot documents partition the corpus into Voronoi regions. A document is a primary member of its
nearest pivot's region, and is replicated (as a ``visitor``) to another region if the triangle
inequality allows a match there. Oversized regions are split again with their own pivots, and each
region is then joined exactly. Every pair that can match is compared exactly once.

Unrelated texts are all at distance 1, so a pivot cannot prune documents that it does not overlap,
and a fixed sample of pivots would replicate every document to every region. Instead, there is one
pivot per neighbourhood, and each document finds candidate pivots through its rarest shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from millrace.functions.names import quoted
from millrace.llm.links import compare_in_tiles, group_exact_duplicates, with_components
from millrace.llm.repeats import find_repeated_hashes
from millrace.llm.steps import Materializer, stored, aggregate_for_skew_join, workspace
from millrace.llm.tasks import Rows, map_rows
from millrace.llm.words import deduplicate_by_id, shingle_set, select_id_and_text
from millrace.operators.combine import aggregate, union_by_name

# Fixed cost added to each document's shingle count, which also caps the documents per chunk.
_COST_PER_DOCUMENT = 1000
_SHINGLE_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    The partitioning settings affect performance only. A region whose primary members exceed
    ``region_shingles`` is split among ``pivots_per_split`` pivots, up to ``max_depth`` times.
    Regions that are still too large, or too compact for pivots to separate, are joined in tiles.
    """

    shingle_words: int = 5
    min_percent: int = 75
    region_shingles: int = 300_000
    pivots_per_split: int = 8
    max_depth: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and shingle_words positive"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked documents."""
        return 1 - self.min_percent / 100 + _ROUNDING_TOLERANCE

    def groups(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per id with ``n_shingles``, ``component_id``, ``n_links`` and ``kept``.

        ``n_links`` counts the other documents linked directly. ``component_id`` is the smallest id
        in the connected component, and only that document is marked ``kept``. Shingles are compared
        by 64-bit hash, and texts are never truncated.

        A text shorter than a shingle counts as one shingle. A null, empty or blank text has no
        shingles and no links. Rows with a null id are dropped. Rows are deduplicated by id, keeping
        the longest text. Empty input returns no rows.
        """
        texts = deduplicate_by_id(select_id_and_text(docs, id_column, text_column))
        with workspace(docs.sparkSession) as materialize:
            exact_groups = materialize(
                group_exact_duplicates(materialize(self._profiles(texts)))
            )
            sets = materialize(
                self._shared_sets(texts, exact_groups.filter("id = original"))
            )
            members = materialize(self._first_regions(sets, materialize))
            members = self._divided(members, sets, materialize).withColumnRenamed(
                "region", "group"
            )
            links = materialize(
                compare_in_tiles(members, sets, self._linked, self.region_shingles)
            )
            return stored(
                with_components(exact_groups, links, materialize).selectExpr(
                    f"id AS {quoted(id_column)}",
                    "size AS n_shingles",
                    "component_id",
                    "n_links",
                    "id = component_id AS kept",
                )
            )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute the ``size`` and ``digest`` of each document's shingle set."""

        def compute_profiles(rows: Rows) -> Rows:
            for doc_id, text in rows:
                shingles = shingle_set(text, self.shingle_words)
                yield doc_id, len(shingles), (
                    xxh3_128_digest(shingles) if len(shingles) else None
                )

        return map_rows(texts, compute_profiles, "id long, size long, digest binary")

    def _shared_sets(self, texts: DataFrame, originals: DataFrame) -> DataFrame:
        """Return the originals with enough corpus overlap to link, and their shared shingles.

        A shingle unique to one document is in no intersection, so it only contributes to ``size``.
        """

        def extract_shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            shingles = shingle_set(text, self.shingle_words)
            return shingles, np.zeros(len(shingles), np.int32)

        total_shingles = originals.selectExpr(
            "coalesce(sum(size * copies), 0)"
        ).first()[0]
        repeats = find_repeated_hashes(texts, extract_shingles, total_shingles)
        shared_shingles = aggregate(repeats, ["id"], {"shingles": "collect_list(hash)"})
        return (
            originals.join(shared_shingles, "id")
            .filter(f"100L * size(shingles) >= {self.min_percent} * size")
            .select("id", "copies", "size", "shingles")
        )

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Pair each ``id`` with a ``hub`` per rare shingle: the smallest id that contains it.

        This is prefix filtering. In a global shingle ordering, at least ``min_percent`` of each of
        two linked documents falls at or after their rarest common shingle, so they share a hub.
        """
        postings = sets.selectExpr("id", "size", "explode(shingles) AS shingle")
        doc_freqs = aggregate_for_skew_join(
            postings, ["shingle"], {"holders": "count(*)", "hub": "min(id)"}
        )
        shared = postings.join(doc_freqs.filter("holders > 1"), "shingle")
        counts = aggregate(
            shared, ["id", "size", "holders", "hub"], {"shingles": "count(*)"}
        )
        suffix_size = (
            "sum(shingles) OVER (PARTITION BY id ORDER BY holders DESC, hub DESC)"
        )
        flagged = counts.selectExpr(
            "id", "hub", f"100 * {suffix_size} >= {self.min_percent}L * size AS rare"
        )
        return flagged.filter("rare").select("id", "hub").distinct()

    def _first_regions(self, sets: DataFrame, materialize: Materializer) -> DataFrame:
        """Use each document's largest hub as a pivot, and assign documents to the nearest pivot."""
        doc_hubs = materialize(self._neighbourhoods(sets))
        hub_sizes = aggregate_for_skew_join(
            doc_hubs, ["hub"], {"crowd": "count(*)"}
        ).filter("crowd > 1")
        doc_hubs = materialize(doc_hubs.join(hub_sizes, "hub"))
        top_hubs = aggregate(
            doc_hubs, ["id"], {"hub": "max_by(hub, struct(crowd, hub))"}
        )
        doc_pivots = doc_hubs.join(
            aggregate_for_skew_join(top_hubs, ["hub"], {"votes": "count(*)"}), "hub"
        )
        distances = _add_pivot_distances(
            doc_pivots.selectExpr("id", "hub AS pivot"), sets
        )
        nearest = aggregate(
            distances, ["id", "cost"], {"nearest": "min(struct(distance, pivot))"}
        )
        primaries = materialize(nearest.select("id", "cost", "nearest.*"))

        assigned = doc_hubs.join(primaries, "id").selectExpr(
            "id", "hub", "pivot AS home"
        )
        adjacent = assigned.selectExpr("hub", "home AS pivot").distinct()
        # Replicate in one direction only, so that each cross-region pair is compared once.
        candidates = (
            assigned.join(adjacent, "hub")
            .filter("pivot < home")
            .select("id", "pivot")
            .distinct()
        )
        members = self._with_visitors(
            primaries, _add_pivot_distances(candidates, sets), ["pivot"]
        )
        return members.selectExpr(
            "string(pivot) AS region", "id", "visitor", "cost", "distance"
        )

    def _divided(
        self, members: DataFrame, sets: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Split oversized regions, unless they fit entirely within every replication window."""
        finalized = []
        for _ in range(self.max_depth):
            primaries = members.filter("NOT visitor")
            region_aggs = {"cost": "sum(cost)", "reach": "max(distance)"}
            oversized = aggregate(primaries, ["region"], region_aggs).filter(
                f"cost > {self.region_shingles} AND reach > {2 * self.radius}"
            )
            if oversized.isEmpty():
                break
            pivots = materialize(
                self._pivots(primaries).join(oversized.select("region"), "region")
            )
            finalized.append(members.join(pivots, "region", "left_anti"))
            members = materialize(self._split(members, pivots, sets, materialize))
        return union_by_name([*finalized, members])

    def _pivots(self, primaries: DataFrame) -> DataFrame:
        """Sample pivots for each region. Spark also applies the limit before the shuffle."""
        rank = "row_number() OVER (PARTITION BY region ORDER BY xxhash64(region, id), id) AS draw"
        ranked = primaries.selectExpr("region", "id AS pivot", rank)
        return ranked.filter(f"draw <= {self.pivots_per_split}").drop("draw")

    def _split(
        self,
        members: DataFrame,
        pivots: DataFrame,
        sets: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        pairs = members.select("region", "id", "visitor").join(pivots, "region")
        distances = materialize(_add_pivot_distances(pairs, sets))
        aggs = {"nearest": "min(struct(distance, xxhash64(id, pivot), pivot))"}
        assigned = distances.join(
            aggregate(distances, ["region", "id"], aggs), ["region", "id"]
        )
        primaries = assigned.filter("NOT visitor AND pivot = nearest.pivot")
        # A document with a match across the bisector of two pivots is within one radius of it.
        in_window = f"distance - nearest.distance <= {2 * self.radius}"
        candidates = assigned.filter(
            f"(visitor OR pivot < nearest.pivot) AND {in_window}"
        )
        return self._with_visitors(
            primaries, candidates, ["region", "pivot"]
        ).selectExpr(
            "concat(region, '/', pivot) AS region", "id", "visitor", "cost", "distance"
        )

    def _with_visitors(
        self, primaries: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add candidates whose pivot distance is within a radius of the primary members' range."""
        bounds = aggregate_for_skew_join(
            primaries, keys, {"low": "min(distance)", "high": "max(distance)"}
        )
        replicas = candidates.join(bounds, list(keys)).filter(
            f"distance BETWEEN low - {self.radius} AND high + {self.radius}"
        )
        columns = [*keys, "id", "cost", "distance"]
        return primaries.selectExpr(*columns, "false AS visitor").union(
            replicas.selectExpr(*columns, "true AS visitor")
        )

    def _linked(
        self, _region: str, left: Sequence[tuple], right: Sequence[tuple]
    ) -> np.ndarray:
        (row_sizes, rows), (column_sizes, columns) = zip(*left), zip(*right)
        overlap = _intersection_sizes(rows, rows if right is left else columns)
        union = np.add.outer(row_sizes, column_sizes) - overlap
        return 100 * overlap >= self.min_percent * union


def _add_pivot_distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` from document ``id`` to ``pivot``, and the document ``cost``."""

    def compute_distances(rows: Rows) -> Rows:
        for *pair, is_pivot, size, doc_set, pivot_size, pivot_set in rows:
            overlap = (
                size
                if is_pivot
                else len(np.intersect1d(doc_set, pivot_set, assume_unique=True))
            )
            yield *pair, 1 - overlap / (
                size + pivot_size - overlap
            ), size + _COST_PER_DOCUMENT

    pivots = sets.selectExpr("id AS pivot", "size AS pivot_size", "shingles AS other")
    joined = pairs.join(sets, "id").join(pivots, "pivot")
    return map_rows(
        joined.selectExpr(
            *pairs.columns, "id = pivot", "size", "shingles", "pivot_size", "other"
        ),
        compute_distances,
        f"{pairs.schema.toNullable().toDDL()}, distance double, cost long",
    )


def _intersection_sizes(
    rows: Sequence[np.ndarray], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets by multiplying incidence matrices."""
    sets = rows if columns is rows else [*rows, *columns]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(~is_repeat[is_shared]) - 1

    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for offset in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(
            shingle_ids, [offset, offset + _SHINGLE_BATCH_SIZE]
        )
        incidence = np.zeros((len(sets), shingle_ids[end - 1] - offset + 1), np.float32)
        incidence[set_ids[start:end], shingle_ids[start:end] - offset] = 1
        overlap += (incidence[: len(rows)] @ incidence[-len(columns) :].T).astype(
            np.int64
        )
    return overlap
