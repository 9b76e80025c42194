"""Definitions of the model's label, risk threshold and the predictions table used by reports."""

PREDICTIONS_TABLE = "ml_delivery_risk_predictions"
SCORE_COLUMNS = (
    "shipment_id",
    "plant_id",
    "customer_id",
    "date",
    "prediction",
    "probability",
    "model_version",
)
PREDICTION_COLUMNS = (*SCORE_COLUMNS, "scored_at")

# The label uses the logistics on_time flag, not the dates. In-transit shipments are not late.
LATE_LABEL_EXPR = "if(on_time = 0, 1, 0)"

HIGH_RISK_THRESHOLD = 0.5
HIGH_RISK_PREDICATE = f"probability >= {HIGH_RISK_THRESHOLD}"
