"""Reports on suppliers and material receipts. Availability is a fraction from 0 to 1."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import date_range_filter, last_days_filter, period_column
from millrace.functions.numbers import round_for_comparison
from millrace.metrics.measure import measure
from millrace.metrics.views import SUPPLY
from millrace.operators.combine import aggregate
from millrace.plans.gold import INVENTORY_LEAD_TIME
from millrace.sources.schemas import MATERIAL_AVAILABILITY, PLANT, SUPPLIER, Tables


def inventory_detail(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily inventory metrics per plant and supplier for a date range."""
    daily_inventory = tables[INVENTORY_LEAD_TIME.name].filter(
        date_range_filter(start, end)
    )
    return daily_inventory.selectExpr(*INVENTORY_LEAD_TIME.columns)


def lead_time_alert(
    tables: Tables,
    as_of: date,
    max_lead_days: float = 14,
    min_availability: float = 0.9,
    limit: int = 10,
) -> DataFrame:
    """Return plant-supplier pairs that breach the lead time or availability limit.

    Covers the last 30 days and keeps the pairs with the longest average lead times.
    """
    pairs = measure(
        tables,
        SUPPLY,
        {"avg_lead_days": "Lead time days", "avail_pct": "Availability"},
        by=["plant_id", "supplier_id"],
        where=last_days_filter(as_of, 30),
    )
    lead_days = F.expr(round_for_comparison("avg_lead_days"))
    availability = F.expr(round_for_comparison("avail_pct"))
    return (
        pairs.filter((lead_days > max_lead_days) | (availability < min_availability))
        .orderBy(lead_days.desc(), "plant_id", "supplier_id")
        .limit(limit)
    )


def receipts_by_plant(tables: Tables, as_of: date) -> DataFrame:
    """Rank plants by received quantity over the last 90 days, with their average lead time."""
    plants = measure(
        tables,
        SUPPLY,
        {"received_qty": "Received qty", "avg_lead_time_days": "Lead time days"},
        by=["plant_id", "plant_name"],
        where=last_days_filter(as_of, 90),
        masters=[PLANT],
    )
    return plants.orderBy(F.desc("received_qty"), "plant_id")


def worst_suppliers(tables: Tables, as_of: date, limit: int = 10) -> DataFrame:
    """Return suppliers with the lowest 90-day availability, breaking ties by longest lead time."""
    suppliers = measure(
        tables,
        SUPPLY,
        {"avg_lead_days": "Lead time days", "availability_pct": "Availability"},
        by=["supplier_id", "supplier_name"],
        where=last_days_filter(as_of, 90),
        masters=[SUPPLIER],
    )
    return suppliers.orderBy(
        F.expr(round_for_comparison("availability_pct")),
        F.expr(round_for_comparison("avg_lead_days")).desc(),
        "supplier_id",
    ).limit(limit)


def supplier_fill_rate(tables: Tables) -> DataFrame:
    """Return fill rate and lead time variability per supplier and month.

    Each receipt is capped at its advance shipping notice (ASN) quantity, so an over-delivery cannot
    offset a shortfall in another receipt. Receipts missing either quantity are excluded from the
    fill rate but still count towards lead time.
    """
    valid_qty_filter = "FILTER (WHERE asn_qty > 0 AND received_qty >= 0)"
    filled_qty_expr = f"sum(least(received_qty, asn_qty)) {valid_qty_filter}"
    agg_exprs = {
        "receipts": "count(1)",
        "short_receipts": f"count_if(received_qty < asn_qty) {valid_qty_filter}",
        "fill_rate_pct": f"100D * {filled_qty_expr} / sum(asn_qty) {valid_qty_filter}",
        "avg_lead_days": "avg(lead_time_days)",
        "lead_days_stddev": "stddev_samp(lead_time_days)",
    }
    receipts = tables[MATERIAL_AVAILABILITY.silver]
    return (
        aggregate(receipts, ["supplier_id", F.expr(period_column("month"))], agg_exprs)
        .join(tables[SUPPLIER.table], "supplier_id", "left")
        .selectExpr("supplier_id", "month", "supplier_name", *agg_exprs)
    )
