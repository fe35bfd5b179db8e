"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are lexicon densities, the proximity of offensive words to a second-person pronoun, and
capitalization, punctuation and obfuscation rates. Most of the lexicon is learned from the labeled data,
so it covers that data's languages. Training features use out-of-fold lexicons to prevent target leakage,
which would make the trees overfit to memorized terms. Scores are calibrated on held-out rows.

Null, empty and blank texts are scored as having no words, and long texts are not truncated. A score
depends only on the text, so duplicate rows get the same score. Training skips unlabeled rows and
deduplicates the rest. If there is only one class, or the features cannot separate the classes, every
text is scored at the base rate of toxic labels (0 for an empty table) and none is dropped. Other
columns pass through unchanged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.parameters import read_parameters, write_parameters
from leadloom.llm.toxicity_features import (
    INSULTS,
    Lexicon,
    dense_features,
    term_frequencies,
)
from leadloom.llm.words import map_texts, text_or_empty, text_slices
from leadloom.operators.relational import broadcast_if_small, with_column_computed_once
from leadloom.session import materialize

log = logging.getLogger("leadloom")

NUM_FOLDS = 5

# Hold out every Nth row for calibration. The first row of each class is used for both training and calibration.
CALIBRATION_STEP = 4

# Minimum weight for a term to be included in the lexicon.
MIN_WEIGHT = 0.25

# Minimum fraction of clean training examples that a model keeps, regardless of the threshold.
CLEAN_SHARE = 0.95

_CONFIDENCE_Z = 2.0
_SHINGLE_WORDS = 5
_TRAINING_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer.

    `clean_score` is the `CLEAN_SHARE` quantile of the clean examples' scores. Without `trees`, every text gets it.
    """

    clean_score: float
    insults: Sequence[str] = ()
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that `text` is toxic."""
        scored = self._scored(docs)
        return scored.select(
            F.col("row").withField(output_col, F.col("score")).alias("row")
        ).select("row.*")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows that score below `threshold`, or no higher than `clean_score`.

        The second condition only matters if the model is too weak for the threshold, which logs a warning.
        """
        if self.clean_score >= threshold:
            log.warning(
                "clean texts score %.2f for toxicity; only texts that score more are dropped",
                self.clean_score,
            )
            threshold = math.nextafter(self.clean_score, math.inf)
        return self._scored(docs).filter(F.col("score") < threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Parameters are written last so that a partial save cannot be loaded."""
        parameters = {
            "clean_score": pa.array([self.clean_score]),
            "insults": pa.array(self.insults, pa.string()),
        }
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
            parameters |= {
                "terms": self.lexicon.terms,
                "weights": pa.array(self.lexicon.weights),
            }
        write_parameters(spark, f"{path}/parameters", **parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model."""
        params = read_parameters(spark, f"{path}/parameters")
        clean_score = params["clean_score"][0].as_py()
        insults = params["insults"].to_pylist()
        if "terms" not in params:
            return cls(clean_score, insults)
        lexicon = Lexicon(params["terms"], params["weights"].to_numpy())
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            clean_score,
            insults,
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        """Return each input `row` and its `score`. Rows are structs to avoid name collisions with model columns."""
        rows = docs.select(F.struct("*").alias("row"))
        lexicon = self.lexicon
        insults = self.insults
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.clean_score))
        features = map_texts(
            "row.text",
            "ARRAY<DOUBLE>",
            lambda: lambda texts: dense_features(texts, lexicon, insults),
        )
        margins = _with_margin(
            with_column_computed_once(rows, "values", features), self.trees
        )
        return self.calibration.transform(margins).select("row", "score")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    insults: Sequence[str] = INSULTS,
    trees: int = 20,
) -> ToxicityModel:
    """Fit a model on documents whose `doc_id` has a `toxic` value in `labels`, using the maximum if it has several.

    The model is fitted on a sample of at most `sample_size` labeled documents. Its lexicon contains
    every term in the sample with a weight of at least `MIN_WEIGHT`.
    """
    examples = _sample_training_examples(docs, labels, sample_size)
    class_stats = examples.groupBy("label").agg(F.count("*"), F.min("family")).collect()
    class_counts = {label: count for label, count, _ in class_stats}
    base_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    if len(class_counts) < 2:
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _learn_lexicons(examples, base_rate)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, _, rows in _slice_by_fold_and_label(batches):
            features = dense_features(rows["text"], fold_lexicons[fold], insults)
            yield rows.select(["family", "label"]).append_column("values", features)

    features_df = examples.mapInArrow(
        extract_features, "family BIGINT, label INT, values ARRAY<DOUBLE>"
    )
    repartitioned = features_df.repartition(
        sum(class_counts.values()) // _TRAINING_ROWS_PER_TASK + 1
    )
    # Taking every Nth row after sorting by label gives a stratified split.
    is_holdout = F.monotonically_increasing_id() % CALIBRATION_STEP == 0
    df = materialize(
        repartitioned.sortWithinPartitions("label", "family").withColumn(
            "calibrates", is_holdout
        ),
        "features",
    )

    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        maxBins=128,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=0,
    )
    is_first = F.col("family").isin([family for _, _, family in class_stats])
    gbt_model = gbt.fit(
        df.filter(~F.col("calibrates") | is_first).withColumn(
            "features", array_to_vector("values")
        )
    )
    holdout_df = _with_margin(df.filter(F.col("calibrates") | is_first), gbt_model)
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        holdout_df
    )
    if np.ptp(calibration.predictions.toArray()) == 0:
        return ToxicityModel(base_rate)
    model = ToxicityModel(base_rate, insults, lexicon, gbt_model, calibration)
    (clean_score,) = (
        model.score(examples.filter("label = 0"))
        .agg(F.percentile_approx("score", CLEAN_SHARE))
        .first()
    )
    return replace(model, clean_score=clean_score)


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions = trees.transform(df.withColumn("features", array_to_vector("values")))
    return predictions.select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("margin")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the `text`, `label`, `family` and `fold` of sampled documents, deduplicated by family and label.

    `family` is the MinHash of a text's shingles, which exact duplicates and most near-duplicates share.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size),
        "toxicity-labels",
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast_if_small(sampled), "doc_id"
    )
    shingles = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, _SHINGLE_WORDS))
    )
    minhashed = texts.withColumn("words", F.split("text", r"\s+")).withColumn(
        "family", F.array_min(shingles)
    )
    examples = minhashed.groupBy("family", "label").agg(F.min("text").alias("text"))
    examples = examples.withColumn(
        "fold", F.pmod(F.xxhash64("family"), F.lit(NUM_FOLDS))
    )
    return materialize(
        examples.sortWithinPartitions("fold", "label"), "toxicity-examples"
    )


def _slice_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield `(fold, label, rows)` for size-bounded slices of examples that share a fold and label."""
    for batch in batches:
        group_keys = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
        for key in np.unique(group_keys).tolist():
            rows = batch.filter(group_keys == key)
            yield from (
                (*divmod(key, 2), rows[part]) for part in text_slices(rows["text"])
            )


def _learn_lexicons(examples: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by the lexicon learned from all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, label, rows in _slice_by_fold_and_label(batches):
            terms, frequencies = term_frequencies(rows["text"])
            folds = np.full(len(terms), fold)
            yield pa.record_batch(
                {
                    "term": terms,
                    "fold": folds,
                    "uses": frequencies,
                    "toxic": frequencies * label,
                }
            )

    def compute_weight(excluded_fold: int) -> Column:
        toxic, total = (
            F.sum(F.when(F.col("fold") != excluded_fold, F.col(name)))
            for name in ("toxic", "uses")
        )
        return F.coalesce(
            (_wilson_lower_bound(toxic, total) - base_rate) / (1 - base_rate),
            F.lit(0.0),
        )

    counts = examples.mapInArrow(
        count_terms, "term STRING, fold BIGINT, uses BIGINT, toxic BIGINT"
    )
    weight_cols = [f"without_{fold}" for fold in range(NUM_FOLDS + 1)]
    weights = counts.groupBy("term").agg(
        *(compute_weight(fold).alias(name) for fold, name in enumerate(weight_cols))
    )
    table = (
        weights.filter(F.greatest(*weight_cols) >= MIN_WEIGHT).toArrow().sort_by("term")
    )
    terms = table["term"].combine_chunks().cast(pa.string())
    columns = (table[name].to_numpy() for name in weight_cols)
    return [
        Lexicon(terms.filter(column >= MIN_WEIGHT), column[column >= MIN_WEIGHT])
        for column in columns
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, which penalizes small samples."""
    margin = _CONFIDENCE_Z * F.sqrt(
        F.try_divide(successes * (trials - successes), trials) + _CONFIDENCE_Z**2 / 4
    )
    return (successes + _CONFIDENCE_Z**2 / 2 - margin) / (trials + _CONFIDENCE_Z**2)
