"""Label encoding for plant, customer and carrier IDs.

The mapping is a table rather than an in-memory list because its cardinality is unbounded: the feeds
can contain any number of IDs missing from the master data, and those are encoded too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import positions

ENCODED_COLUMNS = {
    "plant_id": "plant_enc",
    "customer_id": "customer_enc",
    "carrier_id": "carrier_enc",
}

# Null IDs form their own category, which sorts as this string.
_NULL_CATEGORY = "None"
UNSEEN_CODE = -1


def fit_label_encoding(shipments: DataFrame) -> DataFrame:
    """Index each column's distinct IDs from 0 in code point order, as (column_name, id, code)."""
    stack_args = ", ".join(
        f"'{column}', {_category_expr(column)}" for column in ENCODED_COLUMNS
    )
    ids = shipments.selectExpr(
        f"stack({len(ENCODED_COLUMNS)}, {stack_args}) AS (column_name, id)"
    )
    return positions(ids.distinct(), "id", ["column_name"]).withColumnRenamed(
        "position", "code"
    )


def apply_label_encoding(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add an encoded column for each ID column in ``df``. Unseen IDs get ``UNSEEN_CODE``.

    Pass materialized codes so that Spark knows whether they are small enough to broadcast.
    """
    for column, encoded_column in ENCODED_COLUMNS.items():
        if column in df.columns and encoded_column not in df.columns:
            column_codes = codes.filter(f"column_name = '{column}'")
            lookup = column_codes.selectExpr(
                "id AS _coded_id", f"code AS {encoded_column}"
            )
            joined = df.join(
                lookup, F.expr(f"{_category_expr(column)} = _coded_id"), "left"
            )
            df = joined.drop("_coded_id").fillna({encoded_column: UNSEEN_CODE})
    return df


def _category_expr(column: str) -> str:
    return f"coalesce({column}, '{_NULL_CATEGORY}')"
