"""Calendar date coverage for each feed."""

from pyspark.sql import DataFrame

from millrace.functions.dates import utc_day
from millrace.operators.combine import aggregate, union_by_name
from millrace.sources.calendar import CALENDAR_TABLE, with_calendar_attributes
from millrace.sources.schemas import FEEDS, INGESTED_AT, Tables


def coverage_report(tables: Tables) -> DataFrame:
    """Count each feed's silver records and ingested rows per date in the calendar or any feed.

    Trend charts do not fill gaps and calendar reports drop unknown dates, so neither reveals a
    missing batch or a mistyped year. Here a missing batch shows as 0 in ``loaded_*`` (raw rows by
    UTC ingestion date), and a mistyped year as a date where ``in_calendar`` is false.
    """
    date_exprs = {CALENDAR_TABLE: "date"}
    date_exprs |= {feed.silver: "date" for feed in FEEDS}
    date_exprs |= {feed.bronze: utc_day(INGESTED_AT) for feed in FEEDS}
    dates_df = union_by_name(
        tables[name].selectExpr(f"{date_expr} AS date", f"'{name}' AS source")
        for name, date_expr in date_exprs.items()
    )
    agg_exprs = {"in_calendar": f"any(source = '{CALENDAR_TABLE}')"}
    agg_exprs |= {feed.name: f"count_if(source = '{feed.silver}')" for feed in FEEDS}
    agg_exprs |= {
        f"loaded_{feed.name}": f"count_if(source = '{feed.bronze}')" for feed in FEEDS
    }
    return with_calendar_attributes(aggregate(dates_df, ["date"], agg_exprs))
