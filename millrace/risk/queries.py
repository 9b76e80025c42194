"""Entry points that run each delivery risk model step against a directory of raw feeds."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.live import LiveTables
from millrace.presets import BACKTEST_MONTHS, SCORED_AT
from millrace.risk import jobs
from millrace.risk.codes import (
    ENCODED_COLUMNS,
    apply_label_encoding,
    fit_label_encoding,
)
from millrace.risk.features import (
    build_plant_day_features,
    build_shipment_features,
    join_plant_day_features,
)
from millrace.risk.predictions import (
    LATE_LABEL_EXPR,
    PREDICTION_COLUMNS,
    PREDICTIONS_TABLE,
)
from millrace.risk.split import SEED, plan_stratified_split
from millrace.scratch import materialize
from millrace.sources.schemas import SHIPMENTS
from millrace.sources.warehouse import Warehouse


def delivery_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the label and features for each cleaned shipment, before IDs are encoded."""
    tables = LiveTables(spark, feed_dir)
    plant_day_features = materialize(build_plant_day_features(tables))
    return join_plant_day_features(
        build_shipment_features(tables[SHIPMENTS.silver]), plant_day_features
    )


def plant_day_strain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the model's order, material and utilization features per plant and day."""
    return build_plant_day_features(LiveTables(spark, feed_dir))


def encode_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Label-encode each shipment's plant, customer and carrier IDs."""
    shipments = LiveTables(spark, feed_dir, ids_only=True)[SHIPMENTS.silver]
    ids = materialize(shipments.select(SHIPMENTS.key, *ENCODED_COLUMNS))
    return apply_label_encoding(ids, materialize(fit_label_encoding(ids)))


def stratified_split(spark: SparkSession, feed_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each shipment to 'train' or 'test', holding out 20% of each class for testing."""
    shipments = LiveTables(spark, feed_dir)[SHIPMENTS.silver]
    labels = materialize(
        shipments.selectExpr(SHIPMENTS.key, f"{LATE_LABEL_EXPR} AS late")
    )
    split = plan_stratified_split(labels, SHIPMENTS.key, "late", seed=seed)
    return labels.selectExpr("*", f"if({split.is_test}, 'test', 'train') AS split")


def train_delivery_risk(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SCORED_AT,
) -> DataFrame:
    """Train and save the model, and return the recorded run with its test metrics."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return jobs.record_run(
        jobs.train(LiveTables(spark, feed_dir), warehouse), warehouse, run_at
    )


def score_delivery_risk(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SCORED_AT,
) -> DataFrame:
    """Train, save and reload the model, and write a prediction for every shipment."""
    warehouse = warehouse or Warehouse.temporary(spark)
    jobs.train_and_score(LiveTables(spark, feed_dir), warehouse, run_at)
    return warehouse[PREDICTIONS_TABLE].selectExpr(*PREDICTION_COLUMNS)


def scored_tables(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    loaded_before: datetime | None = None,
) -> LiveTables:
    """Return the live tables with the warehouse's predictions, training a model if none exist."""
    tables = LiveTables(spark, feed_dir, loaded_before)
    warehouse = warehouse or Warehouse.temporary(spark)
    if PREDICTIONS_TABLE not in warehouse:
        training = jobs.train(tables, warehouse)
        jobs.write_predictions(training.model, training.features, warehouse, SCORED_AT)
    tables[PREDICTIONS_TABLE] = warehouse[PREDICTIONS_TABLE]
    return tables
