"""Numeric type coercion for extracts in which every column is a string."""

from pyspark.sql import DataFrame

from millrace.functions.names import alias_expressions, quoted
from millrace.functions.numbers import parse_number
from millrace.operators.combine import aggregate
from millrace.session import create_literal_df

_REPORT_SCHEMA = (
    "column_name string, result_type string, filled_before bigint, filled_after bigint,"
    " value_sum double"
)


def coerce_numerics(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast each string column that contains at least one numeric value to double.

    The conversion is lossy: unparseable values in those columns become null. Returns the converted
    DataFrame and a data loss report with one row per string column. Type inference requires one
    full scan, because a single numeric value is enough to convert a column.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    parse_exprs = {name: parse_number(quoted(name)) for name in string_cols}
    aggs = {
        name: f"struct(count({quoted(name)}), count({expr}), sum({expr}))"
        for name, expr in parse_exprs.items()
    }
    stats = aggregate(df, [], aggs).first() if string_cols else ()

    select_exprs = {name: quoted(name) for name in df.columns}
    report_rows = []
    for name, (non_null_count, parsed_count, value_sum) in zip(
        string_cols, stats, strict=True
    ):
        if parsed_count:
            select_exprs[name] = parse_exprs[name]
            report_rows.append(
                (name, "double", non_null_count, parsed_count, value_sum)
            )
        else:
            report_rows.append((name, "string", non_null_count, non_null_count, None))
    converted_df = df.selectExpr(*alias_expressions(select_exprs))
    return converted_df, create_literal_df(df.sparkSession, report_rows, _REPORT_SCHEMA)
