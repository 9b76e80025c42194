"""Jobs that train the delivery risk model, record the run and write its predictions."""

import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.risk.codes import apply_label_encoding, fit_label_encoding
from millrace.risk.evaluation import evaluate_scores
from millrace.risk.features import (
    FEATURES,
    build_plant_day_features,
    build_shipment_features,
    join_plant_day_features,
)
from millrace.risk.model import ForestSettings, RiskModel, fit_and_save, save_codes
from millrace.risk.predictions import PREDICTIONS_TABLE, SCORE_COLUMNS
from millrace.risk.split import Split, plan_stratified_split
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sources.schemas import SHIPMENTS, Tables
from millrace.sources.warehouse import Warehouse

RUNS_TABLE = "ml_model_runs"
RUN_COLUMNS = (
    "model_version",
    "n_trees",
    "max_depth",
    "seed",
    "feature_list",
    "total_rows",
    "late_rows",
    "train_rows",
    "test_rows",
    "accuracy",
    "roc_auc",
)


@dataclass(frozen=True)
class TrainingResult:
    """A model reloaded from ``folder``, with its settings, features and train/test split."""

    model: RiskModel
    folder: str
    settings: ForestSettings
    features: DataFrame
    split: Split


def train(
    tables: Tables,
    warehouse: Warehouse,
    version: str = "1",
    settings: ForestSettings = ForestSettings(),
) -> TrainingResult:
    """Fit a model on the training set, save it to a unique directory and reload it."""
    spark = warehouse.spark
    model_dir = warehouse.folder(f"_models/delivery_risk/{uuid.uuid4().hex}")

    def prepare_shipments() -> tuple[DataFrame, DataFrame, Split]:
        shipment_features = materialize(
            build_shipment_features(tables[SHIPMENTS.silver])
        )
        codes, split = run_concurrently(
            spark,
            lambda: save_codes(fit_label_encoding(shipment_features), model_dir),
            lambda: plan_stratified_split(
                shipment_features, SHIPMENTS.key, "late", seed=settings.seed
            ),
        )
        return shipment_features, codes, split

    (shipment_features, codes, split), plant_day_features = run_concurrently(
        spark, prepare_shipments, lambda: materialize(build_plant_day_features(tables))
    )
    features = join_plant_day_features(shipment_features, plant_day_features)
    training_set = apply_label_encoding(features.filter(f"NOT {split.is_test}"), codes)
    fit_and_save(training_set, split.train_rows, settings, model_dir)
    return TrainingResult(
        RiskModel.load(spark, model_dir, version), model_dir, settings, features, split
    )


def record_run(
    training: TrainingResult, warehouse: Warehouse, trained_at: datetime
) -> DataFrame:
    """Evaluate the model on the test set, write the run to the runs table and return its row.

    The write is idempotent: runs are keyed by timestamp and version, so a retry adds no duplicate.
    """
    model, split = training.model, training.split
    run_id = f"run_{trained_at.astimezone(timezone.utc):%Y%m%d_%H%M%S}_v{model.version}"
    run_metadata = {
        "run_id": run_id,
        "trained_at": trained_at,
        "model_folder": training.folder,
        "model_version": model.version,
        "feature_list": ",".join(FEATURES),
        **asdict(training.settings),
    }
    test_metrics = evaluate_scores(model.score(training.features.filter(split.is_test)))
    run = test_metrics.selectExpr(
        f"{split.total_rows}L AS total_rows",
        f"{split.positive_rows}L AS late_rows",
        f"{split.train_rows}L AS train_rows",
        "total_rows AS test_rows",
        "accuracy",
        "roc_auc",
    ).withColumns({name: F.lit(value) for name, value in run_metadata.items()})
    warehouse.replace_partitions(RUNS_TABLE, run, "run_id")
    return (
        warehouse[RUNS_TABLE].filter(F.col("run_id") == run_id).selectExpr(*RUN_COLUMNS)
    )


def write_predictions(
    model: RiskModel, features: DataFrame, warehouse: Warehouse, scored_at: datetime
) -> None:
    """Score every row of ``features`` and overwrite the predictions table."""
    scores = model.score(features).selectExpr(*SCORE_COLUMNS)
    warehouse.replace_dated(
        PREDICTIONS_TABLE, scores.withColumn("scored_at", F.lit(scored_at))
    )


def train_and_score(
    tables: Tables, warehouse: Warehouse, run_at: datetime, version: str = "1"
) -> None:
    """Train a model, record the run and score all shipments, including the training set."""
    training = train(tables, warehouse, version)
    run_concurrently(
        warehouse.spark,
        lambda: record_run(training, warehouse, run_at),
        lambda: write_predictions(training.model, training.features, warehouse, run_at),
    )


def load_latest_model(warehouse: Warehouse) -> RiskModel:
    """Load the model from the most recent recorded run."""
    latest_run = (
        warehouse[RUNS_TABLE].orderBy(F.desc("trained_at"), F.desc("run_id")).first()
    )
    return RiskModel.load(
        warehouse.spark, latest_run.model_folder, latest_run.model_version
    )
