"""Table and column descriptions, published as catalog comments for analysts."""

TABLE_COMMENTS = {
    "bronze_machine_events": "Machine state reports as loaded, with repeats and corrections",
    "bronze_production_orders": "Production orders as loaded, with repeats and corrections",
    "bronze_shipments": "Shipment reports as loaded, with repeats and corrections",
    "bronze_material_availability": "Material receipts as loaded, with repeats and corrections",
    "bronze_planner_forecasts": "Plan lines as loaded, with repeats and corrections",
    "bronze_plant_pnl": "Ledger postings as loaded, with repeats and corrections",
    "silver_dim_plant": "One row per factory",
    "silver_dim_product": "One row per component that is made",
    "silver_dim_customer": "One row per vehicle program of a buyer",
    "silver_dim_supplier": "One row per source of material",
    "silver_dim_work_center": "One row per production line",
    "silver_dim_carrier": "One row per haulier",
    "silver_dim_date": "One row per calendar day",
    "silver_machine_events": "Current version of each stretch of time a line spent in one state",
    "silver_production_orders": "Current version of each production order",
    "silver_shipments": "Current version of each shipment to a customer",
    "silver_material_availability": "Current version of each announced delivery of material",
    "silver_planner_forecasts": "Current version of each line of the demand and capacity plan",
    "silver_plant_pnl": "Current version of each profit and loss posting",
    "gold_plant_oee": "Each day's equipment effectiveness, downtime and output of a line",
    "gold_on_time_delivery": "Each day's share of shipments that reached a customer on time",
    "gold_plant_margin": "Each day's revenue, cost and margin on a product sold to a customer",
    "gold_inventory_lead_time": "Each day's receipts, lead time and reliability of a supplier",
    "gold_capacity_utilization": "Each day's demand and planned hours against a plant's capacity",
    "gold_hourly_downtime": "Each hour's downtime and output of a plant, by the machines' clocks",
    "ml_delivery_risk_predictions": "The model's chance of late delivery for every shipment",
    "ml_model_runs": "Settings, held-out scores and saved model of every training run",
    "alerts_kpi_breaches": "KPIs that are below their threshold somewhere, and where to follow up",
    "quality_rule_counts": "Rows that passed and failed each rule when its table was last built",
    "monitor_profiles": "Statistics of every monitored column, one set per snapshot",
    "monitor_profile_changes": "How every monitored column changed since the snapshot before",
    "ml_prediction_snapshots": "The predictions of earlier model runs, one set per snapshot",
    "monitor_prediction_drift": "How the predictions shifted between two of their snapshots",
}

# Fallback comments, keyed by table name prefix.
_TABLE_PREFIX_COMMENTS = {
    "alerts_open_": "The groups that are below the KPI's threshold right now",
    "baseline_": "A table as it stood before the later loads were merged into it",
    "dashboard_": "A dataset of the operations dashboard",
    "history_": "Every state that a record went through, and between which loads it held",
    "loads_": "Which loads of the feed have been merged, and in which step",
    "quarantine_": "Records that a quality rule keeps out of the clean table",
}

# An empty comment marks a technical column that is intentionally undocumented.
COLUMN_COMMENTS = {
    "_ingested_at": "",
    "_source_batch_id": "",
    "action_link": "Where to look into the breach",
    "asn_qty": "Units announced in the advance shipping notice",
    "asset_type": "Kind of equipment on the line",
    "availability_pct": "Share of reported minutes that were not downtime, from 0 to 100",
    "available": "1 if the material was there when needed, else 0",
    "avg_lead_time_days": "Mean days from ordering to receipt",
    "breach_count": "Number of groups below the threshold",
    "capacity_hrs": "Hours that can be worked",
    "carrier_id": "Haulier's id",
    "carrier_name": "Haulier's name",
    "cost": "Cost booked against the revenue",
    "country": "Country of the plant",
    "customer_id": "Id of the buyer's vehicle program",
    "customer_name": "Buyer's name, shared by all of its programs",
    "date": "Business day",
    "day_of_week": "1 on Monday to 7 on Sunday",
    "delivered_date": "Day of arrival, null while under way",
    "demand_qty": "Units that customers are expected to want",
    "downtime_events": "Number of events in the state 'down'",
    "downtime_min": "Minutes spent in the state 'down'",
    "duration_min": "Length of the stretch in minutes",
    "event_count": "Number of machine events",
    "event_id": "Machine event's id",
    "event_ts": "Start of the stretch by the machine's clock",
    "forecast_id": "Plan line's id",
    "hour_start": "Start of the UTC hour",
    "is_weekend": "1 on Saturday and Sunday, else 0",
    "kpi": "Name of the KPI",
    "lead_time_days": "Days from ordering to receipt",
    "line_name": "Line's name",
    "margin_pct": "Operating margin in percent, as the ledger reports it",
    "model_version": "Version of the delivery risk model",
    "month": "Month of the year, from 1 to 12",
    "oee_pct": "Overall equipment effectiveness from 0 to 100, measured as availability",
    "on_time": "The logistics system's flag: 1 on time, 0 late, null while under way",
    "on_time_count": "Number of shipments flagged on time",
    "on_time_pct": "Shipments flagged on time, in percent of all shipments",
    "order_id": "Production order's id",
    "order_qty": "Units ordered",
    "planned_hrs": "Hours of work planned",
    "planned_qty": "Units planned to be made",
    "plant_id": "Plant's id",
    "plant_name": "Plant's name, which need not be unique",
    "prediction": "1 if the shipment is expected to be late, else 0",
    "probability": "Chance of late delivery, from 0 to 1",
    "product_family": "Family that the component belongs to",
    "product_id": "Component's id",
    "product_name": "Component's name",
    "program_name": "Name of the buyer's vehicle program",
    "program_type": "EV (electric vehicle), ADAS (driver assistance) or Other",
    "promised_date": "Day of arrival promised to the customer",
    "qty": "Units shipped",
    "quarter": "Quarter of the year, from 1 to 4",
    "received_qty": "Units that arrived",
    "record_id": "Record's id in the source system",
    "region": "Sales region",
    "revenue": "Revenue, negative for credit notes",
    "scored_at": "When the scoring run took place",
    "shipment_id": "Shipment's id",
    "state": "What the line was doing; only exactly 'down' counts as downtime",
    "status": "Stage of the order, usually open, released or closed",
    "supplier_id": "Supplier's id",
    "supplier_name": "Supplier's name",
    "threshold": "Lowest acceptable value of the KPI",
    "throughput_qty": "Units made",
    "total_min": "Minutes reported in any state",
    "total_shipments": "Number of shipments, including those under way",
    "transit_days": "Days from leaving to arrival",
    "utilization_pct": "Planned hours in percent of capacity; can exceed 100, 0 without capacity",
    "week": "ISO week number",
    "work_center_id": "Line's id",
    "year": "Calendar year",
}

# Overrides for columns that have a table-specific meaning.
_COLUMN_COMMENT_OVERRIDES = {
    (
        "gold_inventory_lead_time",
        "availability_pct",
    ): "Share of receipts in time, from 0 to 1",
    (
        "gold_plant_margin",
        "margin_pct",
    ): "Unweighted mean of the postings' margins, in percent",
}


def table_comment(table: str) -> str:
    """Return the comment for a table, or an empty string if none is defined."""
    prefix_matches = (
        text
        for prefix, text in _TABLE_PREFIX_COMMENTS.items()
        if table.startswith(prefix)
    )
    return TABLE_COMMENTS.get(table) or next(prefix_matches, "")


def column_comment(table: str, column: str) -> str:
    """Return the comment for a table's column, or an empty string if none is defined."""
    return _COLUMN_COMMENT_OVERRIDES.get(
        (table, column), COLUMN_COMMENTS.get(column, "")
    )
