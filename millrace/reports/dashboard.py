"""Datasets for the operations dashboard and the job that writes them."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import last_days_filter
from millrace.functions.numbers import round_for_comparison
from millrace.metrics.measure import measure
from millrace.metrics.views import (
    DELIVERY_RISK,
    MARGIN,
    OEE,
    ON_TIME,
    PUBLISHED_VIEWS,
    MetricView,
)
from millrace.operators.combine import merge_on_keys, union_by_name
from millrace.operators.ranking import positions
from millrace.session import map_concurrently
from millrace.sources.schemas import Tables
from millrace.sources.warehouse import Warehouse

WINDOW_DAYS = 90
PLANTS_PER_CHART = 15

DATASETS = (
    "kpi_snapshot",
    "oee_by_plant",
    "on_time_by_plant",
    "margin_by_plant",
    "plant_list",
    "product_family_list",
    "oee_trend",
    "on_time_trend",
    "filtered_oee",
    "filtered_on_time",
    "filtered_margin",
)

_OEE = {"oee_pct": "OEE %"}
_ON_TIME = {"on_time_pct": "On-time %"}
_MARGIN = {"margin_pct": "Margin %"}


def kpi_snapshot(tables: Tables, as_of: date) -> DataFrame:
    """Return one row with the four headline KPIs: OEE, on-time rate, margin and delivery risk."""
    measures_by_view = {
        OEE: _OEE,
        ON_TIME: _ON_TIME,
        MARGIN: _MARGIN,
        DELIVERY_RISK: {"late_prob": "Avg late probability"},
    }
    return merge_on_keys(
        _query_recent_measures(tables, as_of, *spec)
        for spec in measures_by_view.items()
    )


def filtered_oee(tables: Tables, as_of: date, plant: str | None = None) -> DataFrame:
    """Return OEE and downtime per plant, optionally for one plant."""
    measures = {**_OEE, "downtime_min": "Downtime min"}
    return _query_recent_measures(tables, as_of, OEE, measures, ["plant_id"], plant)


def filtered_on_time(
    tables: Tables, as_of: date, plant: str | None = None
) -> DataFrame:
    """Return the on-time rate per plant, customer and product family, optionally for one plant."""
    grain = ["plant_id", "customer_id", "product_family"]
    return _query_recent_measures(tables, as_of, ON_TIME, _ON_TIME, grain, plant)


def filtered_margin(tables: Tables, as_of: date, plant: str | None = None) -> DataFrame:
    """Return margin and revenue per plant, optionally for one plant."""
    return _query_recent_measures(
        tables, as_of, MARGIN, {**_MARGIN, "revenue": "Revenue"}, ["plant_id"], plant
    )


def oee_by_plant(tables: Tables, as_of: date) -> DataFrame:
    """Return the plants with the lowest OEE, along with their downtime."""
    return _select_bottom_plants(filtered_oee(tables, as_of), "oee_pct")


def on_time_by_plant(tables: Tables, as_of: date) -> DataFrame:
    """Return the plants with the lowest on-time rate."""
    return _select_bottom_plants(
        _query_recent_measures(tables, as_of, ON_TIME, _ON_TIME, ["plant_id"]),
        "on_time_pct",
    )


def margin_by_plant(tables: Tables, as_of: date) -> DataFrame:
    """Return the plants with the lowest margin, along with their revenue."""
    return _select_bottom_plants(filtered_margin(tables, as_of), "margin_pct")


def oee_trend(tables: Tables, as_of: date) -> DataFrame:
    """Return daily OEE per plant. Days without events are not filled in."""
    return _query_recent_measures(
        tables, as_of, OEE, _OEE, ["date", "plant_id"]
    ).orderBy("date", "plant_id")


def on_time_trend(tables: Tables, as_of: date) -> DataFrame:
    """Return the daily on-time rate per plant. Days without shipments are not filled in."""
    daily_df = _query_recent_measures(
        tables, as_of, ON_TIME, _ON_TIME, ["date", "plant_id"]
    )
    return daily_df.orderBy("date", "plant_id")


def plant_list(tables: Tables) -> DataFrame:
    """Return all plants with machine events, including those missing from the master table."""
    return tables[OEE.source].select("plant_id").distinct().orderBy("plant_id")


def product_family_list(tables: Tables) -> DataFrame:
    """Return every product family that was ever shipped."""
    return (
        tables[ON_TIME.source]
        .select("product_family")
        .distinct()
        .orderBy("product_family")
    )


def filter_lists(tables: Tables) -> DataFrame:
    """Return the options for both dashboard filters in one table, each list numbered from 1."""
    filter_sources = {
        "plant_list": (OEE.source, "plant_id"),
        "product_family_list": (ON_TIME.source, "product_family"),
    }
    options_df = union_by_name(
        tables[source].selectExpr(f"'{name}' AS list_name", f"{column} AS choice")
        for name, (source, column) in filter_sources.items()
    ).distinct()
    numbered_df = positions(options_df, "choice", groups=["list_name"], first=1)
    return numbered_df.select("list_name", "position", "choice")


def dataset_table_name(dataset: str) -> str:
    """Return the warehouse table name for a dataset."""
    return f"dashboard_{dataset}"


def write_datasets(tables: Tables, warehouse: Warehouse, as_of: date) -> None:
    """Overwrite all datasets from a single snapshot of the KPI and prediction tables.

    Each source is opened once, which pins its file listing. A concurrent refresh that overwrites
    a source leaves those files in place, so all datasets read the same version.
    """
    snapshot = {view.source: tables[view.source] for view in PUBLISHED_VIEWS}

    def write_concurrently(datasets: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            warehouse.spark,
            lambda name: warehouse.replace(dataset_table_name(name), datasets[name]),
            datasets,
        )

    write_concurrently(
        {
            "kpi_snapshot": kpi_snapshot(snapshot, as_of),
            "on_time_by_plant": on_time_by_plant(snapshot, as_of),
            "plant_list": plant_list(snapshot),
            "product_family_list": product_family_list(snapshot),
            "oee_trend": oee_trend(snapshot, as_of),
            "on_time_trend": on_time_trend(snapshot, as_of),
            "filtered_oee": filtered_oee(snapshot, as_of),
            "filtered_on_time": filtered_on_time(snapshot, as_of),
            "filtered_margin": filtered_margin(snapshot, as_of),
        }
    )
    # Derive these from the stored per-plant metrics so each chart matches its table exactly.
    write_concurrently(
        {
            "oee_by_plant": _select_bottom_plants(
                warehouse[dataset_table_name("filtered_oee")], "oee_pct"
            ),
            "margin_by_plant": _select_bottom_plants(
                warehouse[dataset_table_name("filtered_margin")], "margin_pct"
            ),
        }
    )


def dataset_summary(tables: Tables) -> DataFrame:
    """Return the row count and, where applicable, distinct plant count of each stored dataset."""

    def summarize_dataset(dataset: str) -> DataFrame:
        df = tables[dataset_table_name(dataset)]
        plant_count_expr = (
            "count(DISTINCT plant_id)" if "plant_id" in df.columns else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{dataset}' AS dataset",
            "count(1) AS row_count",
            f"{plant_count_expr} AS plant_count",
        )

    return union_by_name(map(summarize_dataset, DATASETS))


def _query_recent_measures(
    tables: Tables,
    as_of: date,
    view: MetricView,
    measures: Mapping[str, str],
    group_by: Sequence[str] = (),
    plant: str | None = None,
) -> DataFrame:
    condition = F.expr(last_days_filter(as_of, WINDOW_DAYS))
    if plant is not None:
        condition &= F.col("plant_id") == plant
    return measure(tables, view, measures, group_by, condition)


def _select_bottom_plants(plants_df: DataFrame, metric_column: str) -> DataFrame:
    return plants_df.orderBy(
        F.expr(round_for_comparison(metric_column)), "plant_id"
    ).limit(PLANTS_PER_CHART)
