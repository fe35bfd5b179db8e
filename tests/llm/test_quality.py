"""Test the label model on simulated labellers and the quality classifier against held-out labels."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from leadloom.llm import queries
from leadloom.llm.labellers import ABSTAIN, BAD, GOOD, LABELLERS, fit_label_model, votes
from leadloom.llm.quality import NUM_BUCKETS, QualityClassifier, fit_quality_classifier
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, evaluate


def make_spam(seed, num_words=120):
    """Generate spam-like text by uppercasing prose and inserting symbols."""
    return prose(seed, num_words).upper().replace(" ", "!!! $$$ ")


def test_label_model_recovers_accuracies_from_agreement_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.55])
    is_good = rng.random(50_000) < 0.7
    is_correct, abstains = (
        rng.random((len(is_good), len(accuracies))) < rate for rate in (accuracies, 0.2)
    )
    vote_matrix = np.where(
        abstains, ABSTAIN, np.where(is_correct == is_good[:, None], GOOD, BAD)
    )
    model = fit_label_model(*np.unique(vote_matrix, axis=0, return_counts=True))
    assert model.priors[0] == pytest.approx(0.7, abs=0.05)
    assert model.accuracies()[0] == pytest.approx(accuracies, abs=0.03)
    assert np.mean((model.posterior(vote_matrix) > 0.5) == is_good) > np.mean(
        (vote_matrix.sum(axis=1) >= 0) == is_good
    )


def test_rare_low_quality_class_is_not_treated_as_label_noise():
    patterns = np.array(
        [
            [1, 1, 1, 1, 1, 1],
            [-1, -1, -1, 1, 1, 1],
            [1, 1, 1, -1, -1, 1],
            [1, 1, 1, 1, 1, -1],
        ]
    )
    model = fit_label_model(patterns, np.array([8000, 1500, 300, 200]))
    assert (model.posterior(patterns) > 0.5).tolist() == [True, False, False, True]


def test_classifier_save_round_trips_and_rejects_overwrite(spark, tmp_path):
    label_model = fit_label_model(
        np.array([[1, 1, 1], [-1, -1, 1]]), np.array([80, 20])
    )
    saved = QualityClassifier(
        label_model, np.random.default_rng(1).normal(size=NUM_BUCKETS), 0.5
    )
    path = f"{tmp_path}/model"
    saved.save(spark, path)
    loaded = QualityClassifier.load(spark, path)
    texts = [prose(1), make_spam(1), None]
    assert evaluate(spark, loaded.score, texts) == evaluate(spark, saved.score, texts)
    assert np.array_equal(loaded.labels.accuracies(), label_model.accuracies())
    with pytest.raises(AnalysisException, match="already exists"):
        saved.save(spark, path)


def test_labellers_abstain_on_too_few_words(spark):
    null_votes, short_votes, prose_votes, spam_votes = evaluate(
        spark, votes, [None, "Two words.", prose(1), make_spam(1)]
    )
    assert null_votes == short_votes == [ABSTAIN] * len(LABELLERS)
    assert set(prose_votes) == {GOOD} and spam_votes.count(BAD) >= 3


def test_classifier_handles_edge_case_rows_and_scores_full_texts(spark):
    texts = [make_spam(seed) if seed % 4 == 0 else prose(seed) for seed in range(80)]
    classifier = fit_quality_classifier(
        with_conflicting_columns(make_documents(spark, texts)).union(
            make_edge_case_documents(spark)
        )
    )
    unseen = [prose(99), prose(99), make_spam(99), LONG_TEXT + make_spam(1, 300_000)]
    scores = evaluate(spark, classifier.score, EDGE_CASE_TEXTS + unseen)
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-4] == scores[-3] > 0.9 and max(scores[-2:]) < 0.5


def test_classifier_trained_without_votes_returns_neutral_score(spark):
    for rows in ([], ["too short"]):
        assert evaluate(
            spark,
            fit_quality_classifier(make_documents(spark, rows)).score,
            ["word", ""],
        ) == [0.5, 0]


def test_sample_corpus_predictions_match_labels(
    spark, data_dir, sample_texts, sample_labels
):
    keep_by_id = collect_by_key(
        queries.quality_scores(spark, data_dir), "doc_id", "keep"
    )
    assert keep_by_id.keys() == sample_texts.keys()
    for quality in (0, 1):
        ids = [
            row["doc_id"]
            for row in sample_labels
            if row["quality"] == quality and sample_texts[row["doc_id"]]
        ]
        assert np.mean([keep_by_id[doc_id] == quality for doc_id in ids]) > 0.97
