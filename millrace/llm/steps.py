"""Materialize intermediate tables between operator steps.

Tables are written to the shared scratch folder, so losing an executor only affects the current step.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import scratch
from millrace.operators.combine import aggregate
from millrace.session import configured

Materializer = Callable[[DataFrame], DataFrame]

WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Small row groups keep the writers' buffers small and let readers split the files.
    "parquet.block.size": str(16 * 2**20),
    # Batches of long texts are held in memory by both the JVM and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    # Shuffle files are unused once a step is written, so remove them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Otherwise a hot key stays in one task if an aggregate could reuse its join's partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize ``rows``, clean up the shuffle files, and return the result read from disk."""
    with configured(rows.sparkSession, WRITE_SETTINGS):
        return scratch.materialize(rows, within)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    with scratch.temporary_folder(spark) as folder:
        yield partial(stored, within=folder)


@dataclass(frozen=True)
class SliceRunner:
    """Runs a large step in sequential slices, limiting shuffle data to about ``room`` bytes."""

    store: Materializer
    room: int

    def __call__(self, step: Callable[[int, int], DataFrame], size: int) -> DataFrame:
        """Materialize and union all ``step(i, num_slices)``, shuffling ``size`` bytes in total."""
        num_slices = self.count(size)
        return reduce(
            DataFrame.union,
            [self.store(step(i, num_slices)) for i in range(num_slices)],
        )

    def count(self, size: int) -> int:
        """Return the number of slices for a step that shuffles ``size`` bytes."""
        return max(math.ceil(size / self.room), 1)


def collect_lists_after_shuffle(
    rows: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate into lists after the shuffle, since map-side aggregation would only add work."""
    return aggregate(rows.repartition(*keys), keys, aggregations)


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to rows with skewed keys.

    Spark splits a hot key only if the join reads a shuffle on both sides. Adding a hash to the
    grouping keys stops the join from reusing the aggregate's partitioning.
    """
    return aggregate(
        rows, [F.xxhash64(*keys).alias("_spread"), *keys], aggregations
    ).drop("_spread")
