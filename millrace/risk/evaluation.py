"""Evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.names import quoted
from millrace.operators.combine import aggregate
from millrace.operators.ranking import running_total
from millrace.risk.predictions import HIGH_RISK_THRESHOLD


def evaluate_scores(
    predictions: DataFrame,
    label: str = "late",
    score: str = "probability",
    threshold: float = HIGH_RISK_THRESHOLD,
    count: str | None = None,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute total_rows, late_rows, accuracy and exact ROC AUC for any 0/1 label.

    AUC is the fraction of positive-negative pairs in which the positive (late) row scores higher,
    with ties counting as half. It is null if either class is missing. A running total of negatives
    below each score avoids generating the pairs. Null scores rank lowest and are predicted
    negative.

    For pre-aggregated input, ``count`` names the column holding the row counts. The result is a
    single row, or one row per group if ``group_keys`` is given. Those columns must be non-null and
    low-cardinality.
    """
    labeled_scores = predictions.selectExpr(
        *group_keys,
        f"{quoted(score)} AS score",
        f"int({quoted(label)}) <=> 1 AS is_late",
        f"{quoted(count) if count else 1} AS size",
    )
    counts_by_score = aggregate(
        labeled_scores,
        [*group_keys, "score"],
        {"late": "sum(if(is_late, size, 0))", "other": "sum(if(is_late, 0, size))"},
    )
    # Count pairs as decimals: with a few billion rows, the count overflows a 64-bit integer.
    late_count = "CAST(late AS DECIMAL(18, 0))"
    twice_u_statistic = (
        f"sum({late_count} * CAST(2 * weight_before + other AS DECIMAL(19, 0)))"
    )
    return aggregate(
        running_total(counts_by_score, "score", "other", group_keys),
        group_keys,
        {
            "total_rows": "coalesce(sum(late + other), 0)",
            "late_rows": "coalesce(sum(late), 0)",
            "accuracy": f"sum(if(score >= {float(threshold)}D, late, other)) / sum(late + other)",
            "roc_auc": f"try_divide(double({twice_u_statistic}), 2D * sum(late) * sum(other))",
        },
    )
