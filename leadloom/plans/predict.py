"""Train, save and apply the models that score leads from CRM fields alone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from leadloom.operators import predictors
from leadloom.operators.predictors import NUMERIC_FEATURE_CAPS
from leadloom.session import materialize
from leadloom.sources.warehouse import Warehouse


def predict_wins(
    warehouse: Warehouse,
    raw_leads: DataFrame,
    test_start_date: date,
    feature_caps: Mapping[str, int] = NUMERIC_FEATURE_CAPS,
) -> DataFrame:
    """Train the win model and return every lead with its `win_probability`. Reports the model path and test metrics."""
    dataset = materialize(
        predictors.build_win_dataset(raw_leads, test_start_date, feature_caps),
        "examples",
    )
    model = predictors.fit_win_model(dataset)
    predictions = predictors.with_win_probability(dataset, model)
    warehouse.report(
        "predict_wins",
        _save(warehouse, "win", model)
        | predictors.evaluate_win_predictions(predictions),
    )
    return predictions


def predict_scores(
    warehouse: Warehouse,
    raw_leads: DataFrame,
    scores: DataFrame,
    test_start_date: date,
    feature_caps: Mapping[str, int] = NUMERIC_FEATURE_CAPS,
) -> DataFrame:
    """Train the score model and return every lead with its `predicted_score`. Reports the model path and test error."""
    dataset = materialize(
        predictors.build_score_dataset(
            raw_leads, scores, test_start_date, feature_caps
        ),
        "examples",
    )
    model = predictors.fit_score_model(dataset)
    predictions = predictors.with_predicted_score(dataset, model)
    warehouse.report(
        "predict_scores",
        _save(warehouse, "score", model)
        | predictors.evaluate_score_predictions(predictions),
    )
    return predictions


def _save(warehouse: Warehouse, name: str, model: MLWritable | None) -> dict:
    if model is None:
        return {"model_path": None}
    path = warehouse.new_model_path(name)
    model.save(path)
    return {"model_path": path}
