"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Heuristic labellers vote on every document. Their accuracies, estimated over the whole corpus, turn
the votes into soft labels, which train a logistic regression on hashed word and word-shape features.
The trained model can also score texts on which all labellers abstain.

Null, empty and blank texts score 0. Long texts are not truncated. A score depends only on the text, so
duplicate rows get the same score and other columns are ignored. If no labeller voted on any document
(for example, on an empty table), every non-blank text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.llm.corpus import sample
from leadloom.llm.labellers import (
    ABSTAIN,
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    mark_repeated_words,
    votes,
)
from leadloom.llm.parameters import read_parameters, write_parameters
from leadloom.llm.words import (
    Words,
    count_pairs,
    hash_words,
    map_texts,
    normalize_words,
    text_or_empty,
    text_slices,
)
from leadloom.session import materialize

NUM_BUCKETS = 1 << 16

# Regex replacements that map a word to its shape: "Hello," becomes "Aa," and "B2B###" becomes "A0A#".
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\pM]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\pN+", "0"),
    (r"[\pS#%&*_]+", "#"),
)

_TRAINING_ROWS_PER_TASK = 5000


@dataclass(frozen=True)
class QualityClassifier:
    """A label model (`labels`) and the logistic regression parameters trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality."""
        weights, intercept = self.weights, self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, buckets, values = hashed_features(texts)
            log_odds = (
                np.bincount(text_indices, weights[buckets] * values, len(texts))
                + intercept
            )
            return pa.array(
                np.exp(-np.logaddexp(0, -log_odds))
                * (np.bincount(text_indices, minlength=len(texts)) > 0)
            )

        return map_texts(text, "DOUBLE", lambda: score_batch)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        write_parameters(
            spark,
            path,
            priors=pa.array(self.labels.priors),
            objects=pa.array(self.labels.objects.ravel()),
            weights=pa.array(self.weights),
            intercept=pa.array([self.intercept]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a saved classifier."""
        params = {
            name: values.to_numpy()
            for name, values in read_parameters(spark, path).items()
        }
        label_model = LabelModel(
            params["priors"], params["objects"].reshape(len(params["priors"]), -1)
        )
        return cls(label_model, params["weights"], params["intercept"].item())


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 20_000,
    reg_param: float = 0.002,
) -> QualityClassifier:
    """Estimate labeller accuracies on all documents, then fit the classifier on about `sample_size` of them.

    Only the document count per vote pattern is collected to the driver, at most 3 ** len(labellers) rows.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    vote_counts = (
        docs.groupBy(votes("text", labellers).alias("votes")).count().toArrow()
    )
    patterns = (
        pc.list_flatten(vote_counts["votes"]).to_numpy().reshape(-1, len(labellers))
    )
    counts = vote_counts["count"].to_numpy()
    label_model = fit_label_model(patterns, counts)

    sampled = sample(docs, sample_size / max(int(counts.sum()), 1))
    sampled = materialize(
        sampled.select("text", votes("text", labellers).alias("votes")),
        "quality-sample",
    )
    labelled = sampled.filter(F.exists("votes", lambda vote: vote != ABSTAIN))
    if not (num_labelled := labelled.count()):
        return QualityClassifier(label_model, np.zeros(NUM_BUCKETS), 0.0)
    examples = _build_soft_label_examples(
        labelled, label_model, tasks=num_labelled // _TRAINING_ROWS_PER_TASK + 1
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        elasticNetParam=0.9,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(examples)
    return QualityClassifier(label_model, model.coefficients.toArray(), model.intercept)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse feature vectors as arrays of text indices, buckets and values.

    Each word contributes two features: its normalized form, and its shape combined with a repeated-word flag.
    """
    words = Words.split(texts)
    shapes = words
    for pattern, replacement in _SHAPE_RULES:
        shapes = shapes.renamed(
            pc.replace_substring_regex(shapes.vocabulary, pattern, replacement)
        )
    word_hashes = hash_words(normalize_words(words.vocabulary))[words.codes]
    shape_hashes = ~hash_words(shapes.vocabulary)[shapes.codes] + mark_repeated_words(
        words
    )
    feature_buckets = (
        np.concatenate([word_hashes, shape_hashes]) % NUM_BUCKETS
    ).astype(np.int64)
    text_indices, buckets, counts = count_pairs(
        np.tile(words.owners, 2), feature_buckets
    )
    return text_indices, buckets, np.sqrt(counts / (2 * words.total()[text_indices]))


def _build_soft_label_examples(
    labelled: DataFrame, label_model: LabelModel, tasks: int
) -> DataFrame:
    """Build two training rows per text, one for each label, weighted by that label's posterior probability."""
    vector_fields = VectorUDT.sqlType().names

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            text_indices, buckets, values = hashed_features(chunk["text"])
            offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
            vector_types = np.zeros(len(chunk), np.int8)
            vector_sizes = np.full(len(chunk), NUM_BUCKETS, np.int32)
            entries = (
                pa.ListArray.from_arrays(offsets, column)
                for column in (buckets.astype(np.int32), values)
            )
            vectors = pa.StructArray.from_arrays(
                [vector_types, vector_sizes, *entries], vector_fields
            )
            posteriors = label_model.posterior(
                chunk["votes"].flatten().to_numpy().reshape(len(chunk), -1)
            )
            yield pa.record_batch({"features": vectors, "good": posteriors})

    featurized = labelled.mapInArrow(
        featurize, StructType().add("features", VectorUDT()).add("good", "double")
    )
    weighted_labels = F.posexplode(F.array(1 - F.col("good"), "good")).alias(
        "label", "weight"
    )
    return (
        materialize(featurized, "quality-features")
        .coalesce(tasks)
        .select("features", weighted_labels)
    )
