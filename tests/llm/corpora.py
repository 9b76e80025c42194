"""Small test corpora. All texts and URLs are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id key size digest kept group hash host path tokens copy copies document length start
offset rule language confidence component_id n_links payload locator row""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that operators should ignore."""
    extra_columns = {name: F.lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    return create_literal_df(spark, rows, schema).coalesce(3).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def make_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def sample(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[position : position + num_removed] = random_words(rng, num_added)
    return edited


def reference_connected_components(neighbours: dict[int, set[int]]) -> dict[int, int]:
    roots: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
