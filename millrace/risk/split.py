"""Deterministic train/test split, stratified to preserve the proportion of late shipments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.operators.combine import aggregate

TEST_FRACTION = 0.2
SEED = 42

_NUM_BUCKETS = 8_192


@dataclass(frozen=True)
class Split:
    """The SQL predicate that selects test rows, and the row counts for the split."""

    is_test: str
    total_rows: int
    positive_rows: int
    train_rows: int


def plan_stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Plan a split holding out ``test_fraction`` of each 0/1 class by hashing a unique key.

    Ranking the rows of a class would sort them in a single task. Instead, keys are hashed into
    buckets, and each class's lowest buckets go to the test set until it is as close as possible to
    the target fraction. Bucketing depends only on the key, so row order and retries do not affect
    the result.
    """
    bucket_expr = f"pmod(xxhash64({seed}, {key}), {_NUM_BUCKETS})"
    is_positive = f"({label} <=> 1)"
    bucket_counts = aggregate(
        df.selectExpr(f"{is_positive} AS positive", f"{bucket_expr} AS bucket"),
        ["positive", "bucket"],
        {"size": "count(1)"},
    )
    # Each window partition has one row per bucket, and only one row per class is collected.
    bucket_midpoint = (
        "sum(size) OVER (PARTITION BY positive ORDER BY bucket) - size / 2"
    )
    target_test_rows = (
        f"{float(test_fraction)}D * sum(size) OVER (PARTITION BY positive)"
    )
    class_stats = aggregate(
        bucket_counts.selectExpr(
            "*", f"{bucket_midpoint} <= {target_test_rows} AS taken"
        ),
        ["positive"],
        {
            "last_taken": "max(if(taken, bucket, -1))",
            "members": "sum(size)",
            "left_over": "sum(if(taken, 0, size))",
        },
    ).collect()
    cutoffs = {row.positive: row.last_taken for row in class_stats}
    return Split(
        is_test=f"({bucket_expr} <= if({is_positive}, {cutoffs.get(True, -1)}, {cutoffs.get(False, -1)}))",
        total_rows=sum(row.members for row in class_stats),
        positive_rows=sum(row.members for row in class_stats if row.positive),
        train_rows=sum(row.left_over for row in class_stats),
    )
