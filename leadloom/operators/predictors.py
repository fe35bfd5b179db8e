"""Models trained on CRM fields alone, for ranking leads without calling an LLM.

Both models are linear, so they train in a few distributed passes and have interpretable coefficients.
Leads created on or after a cut-off date form the test set, since the newest leads are the ones to be scored.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.numbers import clamp
from leadloom.functions.scales import ERROR_TIER, MAX_SCORE, MIN_SCORE
from leadloom.functions.text import lower_trim, fill_null
from leadloom.operators.leads import current_leads, is_won

TRAIN, TEST = "train", "test"

# Numeric features are log-transformed, by default after capping at these values so outliers cannot dominate.
NUMERIC_FEATURE_CAPS = {
    "last_activity_days": 365,
    "num_website_visits": 50,
    "num_emails_opened": 30,
    "num_demo_requests": 10,
    "employee_count": 100_000,
    "annual_revenue": 10_000_000_000,
}
BOOLEAN_FEATURES = ("has_budget", "in_buying_stage")
TRUTHY_VALUES = ("true", "yes", "1")
CATEGORICAL_FEATURES = ("industry", "job_title", "lead_source", "country")
NUM_HASH_BUCKETS = 256

# L2 regularisation strengths for the two models, to avoid overfitting rare categories.
WIN_PENALTY, SCORE_PENALTY = 0.01, 0.1


def build_win_dataset(
    raw_leads: DataFrame,
    test_from: date,
    caps: Mapping[str, int] = NUMERIC_FEATURE_CAPS,
) -> DataFrame:
    """Return each lead's model inputs, `won` label and `split`: 'train', 'test', or 'open' if unlabelled.

    Numeric features are clipped to their entry in `caps`. Features without an entry are not capped.
    """
    leads = _prepare_model_inputs(raw_leads, caps, is_won().alias("won"))
    return leads.withColumn("split", _split("won", "open", test_from))


def build_score_dataset(
    raw_leads: DataFrame,
    scores: DataFrame,
    test_from: date,
    caps: Mapping[str, int] = NUMERIC_FEATURE_CAPS,
) -> DataFrame:
    """Return each lead's model inputs clipped to `caps`, `llm_score` label and `split`: 'train', 'test' or 'unscored'."""
    leads = _prepare_model_inputs(raw_leads, caps, "deal_stage")
    labels = scores.filter(~F.col("tier").eqNullSafe(ERROR_TIER)).select(
        "lead_id", "llm_score"
    )
    return leads.join(labels, "lead_id", "left").withColumn(
        "split", _split("llm_score", "unscored", test_from)
    )


def fit_win_model(dataset: DataFrame) -> LogisticRegressionModel | None:
    """Fit a win probability model on the training split. Return None unless both classes are present."""
    train_df = dataset.filter(F.col("split") == TRAIN)
    if train_df.select("won").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        regParam=WIN_PENALTY, standardization=False, maxIter=40, tol=1e-4
    )
    return estimator.fit(
        _with_features(train_df).withColumn("label", F.col("won").cast("double"))
    )


def fit_score_model(dataset: DataFrame) -> LinearRegressionModel | None:
    """Fit a regression model for `llm_score` on the training split. Return None if the split is empty."""
    train_df = dataset.filter(F.col("split") == TRAIN)
    if train_df.isEmpty():
        return None
    estimator = LinearRegression(
        labelCol="llm_score",
        regParam=SCORE_PENALTY,
        standardization=False,
        solver="normal",
    )
    return estimator.fit(_with_features(train_df))


def with_win_probability(
    dataset: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add each lead's `win_probability`, defaulting to 0.5 if `model` is None."""
    if model is None:
        return dataset.withColumn("win_probability", F.lit(0.5))
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(_with_features(dataset)).select(
        *dataset.columns, probability.alias("win_probability")
    )


def with_predicted_score(
    dataset: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add each lead's `predicted_score`, defaulting to the midpoint of the score range if `model` is None."""
    if model is None:
        return dataset.withColumn("predicted_score", F.lit((MIN_SCORE + MAX_SCORE) / 2))
    score = F.round(clamp(F.col("prediction"), MIN_SCORE, MAX_SCORE), 4)
    return model.transform(_with_features(dataset)).select(
        *dataset.columns, score.alias("predicted_score")
    )


def evaluate_win_predictions(predictions: DataFrame) -> dict:
    """Return the test set size and ROC AUC. The AUC is None unless both classes are present."""
    test_df = predictions.filter(F.col("split") == TEST).withColumn(
        "label", F.col("won").cast("double")
    )
    lead_count, won_count = test_df.agg(F.count("*"), F.count_if("won")).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(
            test_df
        )
        if 0 < won_count < lead_count
        else None
    )
    return {"test_leads": lead_count, "area_under_roc": auc}


def evaluate_score_predictions(predictions: DataFrame) -> dict:
    """Return the size, RMSE and `llm_score` standard deviation of the test set."""
    error = F.col("predicted_score") - F.col("llm_score")
    metrics = predictions.filter(F.col("split") == TEST).agg(
        F.count("*").alias("test_leads"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.stddev_pop("llm_score").alias("score_stddev"),
    )
    return metrics.first().asDict()


def _prepare_model_inputs(
    raw_leads: DataFrame, caps: Mapping[str, int], stage_col: Column | str
) -> DataFrame:
    leads = current_leads(
        raw_leads,
        *NUMERIC_FEATURE_CAPS,
        *BOOLEAN_FEATURES,
        *CATEGORICAL_FEATURES,
        "created_date",
        stage_col,
    )
    return leads.withColumns(
        {name: clamp(F.col(name), 0, cap) for name, cap in caps.items()}
    )


def _split(label_col: str, unlabelled_split: str, test_from: date) -> Column:
    return (
        F.when(F.col(label_col).isNull(), unlabelled_split)
        .when(F.col("created_date") >= test_from, TEST)
        .otherwise(TRAIN)
    )


def _with_features(dataset: DataFrame) -> DataFrame:
    """Add the `features` vector. The transformation is stateless, so only the model needs to be saved."""
    numeric_cols = {
        f"_is_{name}": fill_null(lower_trim(name).isin(*TRUTHY_VALUES), False)
        for name in BOOLEAN_FEATURES
    }
    for name in NUMERIC_FEATURE_CAPS:
        numeric_cols[f"_log_{name}"] = F.log1p(F.greatest(name, F.lit(0)))
        numeric_cols[f"_no_{name}"] = F.col(name).isNull()
    categorical_cols = {
        f"_of_{name}": lower_trim(name)
        for name in (*CATEGORICAL_FEATURES, "deal_stage")
        if name in dataset.columns
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_categories",
        numFeatures=NUM_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(dataset.withColumns(numeric_cols | categorical_cols))
    )
