"""Unpivot columns from multiple tables into long format so one aggregation covers them all."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
)

from millrace.functions.names import quoted
from millrace.operators.combine import union_by_name
from millrace.session import create_literal_df

LABEL_COLUMNS = ("table_name", "column_name")


def is_number(kind: DataType) -> bool:
    return isinstance(kind, NumericType)


def is_text(kind: DataType) -> bool:
    return isinstance(kind, StringType)


def is_discrete(kind: DataType) -> bool:
    """Return whether values can be compared exactly. Fractional types have rounding error."""
    return not isinstance(kind, FractionalType)


class ColumnSet:
    """The columns across a set of tables whose data type matches a filter.

    Each column gets an integer id, ``slot``, which is much cheaper to hash and shuffle than its
    table and column names.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], type_filter: Callable[[DataType], bool]
    ) -> None:
        self._spark = next(iter(tables.values())).sparkSession
        self._columns = [
            (table, field)
            for table, df in tables.items()
            for field in df.schema
            if type_filter(field.dataType)
        ]

    def cells(self, tables: Mapping[str, DataFrame], kind: str) -> DataFrame:
        """Unpivot the columns into (``slot``, ``value``) rows, casting values to ``kind``."""
        return self._exploded(
            tables, kind, lambda field: f"CAST({quoted(field.name)} AS {kind})"
        )

    def mixed_cells(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Unpivot into ``slot``, ``text`` (discrete columns) and ``number`` (numeric columns)."""

        def build_value_struct(field: StructField) -> str:
            text = quoted(field.name) if is_discrete(field.dataType) else "NULL"
            number = quoted(field.name) if is_number(field.dataType) else "NULL"
            return f"struct(string({text}) AS text, double({number}) AS number)"

        long_df = self._exploded(
            tables, "struct<text string, number double>", build_value_struct
        )
        return long_df.select("slot", "value.*")

    def labels(self) -> DataFrame:
        """Return a lookup from ``slot`` to table name, column name and ``is_discrete``."""
        return create_literal_df(
            self._spark,
            [
                (slot, table, field.name, is_discrete(field.dataType))
                for slot, (table, field) in enumerate(self._columns)
            ],
            "slot int, table_name string, column_name string, is_discrete boolean",
        )

    def labelled(self, stats_df: DataFrame) -> DataFrame:
        """Replace ``slot`` with the table and column name. Columns without statistics get nulls."""
        return self.labels().join(stats_df, "slot", "left").drop("slot", "is_discrete")

    def _exploded(
        self,
        tables: Mapping[str, DataFrame],
        kind: str,
        build_expr: Callable[[StructField], str],
    ) -> DataFrame:
        dfs = [create_literal_df(self._spark, [], f"slot int, value {kind}")]
        for table, df in tables.items():
            fields_by_slot = {
                slot: f for slot, (t, f) in enumerate(self._columns) if t == table
            }
            if fields_by_slot:
                values_sql = ", ".join(map(build_expr, fields_by_slot.values()))
                exploded_df = df.selectExpr(
                    f"posexplode(array({values_sql})) AS (index, value)"
                )
                dfs.append(
                    exploded_df.selectExpr(
                        f"index + {min(fields_by_slot)} AS slot", "value"
                    )
                )
        return union_by_name(dfs)
