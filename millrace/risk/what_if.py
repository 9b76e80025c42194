"""What-if scoring for hypothetical shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.risk.codes import ENCODED_COLUMNS, apply_label_encoding
from millrace.risk.model import RiskModel
from millrace.risk.predictions import HIGH_RISK_PREDICATE

# Defaults for unspecified features: a mid-sized shipment on a Wednesday in June.
SCENARIO_DEFAULTS = {
    "plant_enc": 0,
    "customer_enc": 0,
    "carrier_enc": 0,
    "day_of_week": 2,
    "month": 6,
    "qty": 500,
    "order_backlog": 50,
    "avg_lead_time": 7.0,
    "avail_pct": 0.95,
    "utilization_pct": 85.0,
}
UNITS_PER_ORDER = 10


def score_scenarios(model: RiskModel, scenarios: DataFrame) -> DataFrame:
    """Add ``probability`` and ``risk_label`` to a DataFrame of scenarios, keeping its columns.

    Plant, customer and carrier can be given as IDs or encoded values, and IDs take precedence.
    Missing or null features use the defaults, and ``order_qty_sum`` is always derived from the
    backlog. This allows a previous result to be edited and rescored.
    """
    stale_columns = [
        encoded_column
        for column, encoded_column in ENCODED_COLUMNS.items()
        if column in scenarios.columns
    ]
    encoded = apply_label_encoding(scenarios.drop(*stale_columns), model.codes)
    feature_exprs = {
        name: (
            F.expr(f"coalesce({name}, {default})")
            if name in encoded.columns
            else F.lit(default)
        )
        for name, default in SCENARIO_DEFAULTS.items()
    }
    ordered_units = F.expr(f"bigint(order_backlog) * {UNITS_PER_ORDER}")
    scored = model.score(
        encoded.withColumns(feature_exprs).withColumn("order_qty_sum", ordered_units)
    )
    return scored.withColumn(
        "risk_label", F.expr(f"if({HIGH_RISK_PREDICATE}, 'High risk', 'Lower risk')")
    )
