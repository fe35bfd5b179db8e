"""Tests that compare sketch estimates with exact results and evaluate trained models on held-out leads."""

import json
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.operators import activity_reports, lead_reports, predictors
from leadloom.operators.leads import is_won
from leadloom.plans import predict
from leadloom.queries import actions, leads, predictions
from leadloom.sources.dataset import read_table
from tests.support import collect_by_key, crm, make_df, records, make_action_request

TEST_FROM = date(2026, 1, 1)


@pytest.fixture(scope="module")
def large_dir():
    """Return the path to a dataset large enough for sketches to be inexact and holdout metrics to be meaningful."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_active_lead_estimates_are_within_tolerance(spark, large_dir):
    leads_by_day = defaultdict(list)
    for row in records(
        read_table(spark, large_dir, "action_queue")
        .select("lead_id", "requested_at")
        .dropna()
    ):
        leads_by_day[row["requested_at"].date()].append(row["lead_id"])
    estimates = collect_by_key(
        actions.approx_active_leads(spark, large_dir),
        "day",
        "requests",
        "day_leads",
        "week_leads",
    )
    assert estimates.keys() == leads_by_day.keys()
    for day, (request_count, *distinct_counts) in estimates.items():
        week_leads = {
            lead
            for days_ago in range(7)
            for lead in leads_by_day.get(day - timedelta(days_ago), [])
        }
        assert request_count == len(leads_by_day[day])
        assert distinct_counts == pytest.approx(
            [len(set(leads_by_day[day])), len(week_leads)], rel=0.05
        )


def test_trailing_week_uses_calendar_days_and_counts_empty_lead_id(spark):
    visits = [(0, "a"), (0, ""), (6, "a"), (7, "b"), (9, None)]
    requests = make_df(
        spark,
        schemas.ACTION_REQUEST,
        [make_action_request(0, lead, second=day * 86_400) for day, lead in visits],
    )
    counts_by_day = collect_by_key(
        activity_reports.estimate_active_leads(requests),
        "day",
        "day_leads",
        "week_leads",
    )
    assert counts_by_day == {
        date(2026, 3, 1): (2, 2),
        date(2026, 3, 7): (1, 2),
        date(2026, 3, 8): (1, 2),
    }


def test_revenue_percentiles_are_within_rank_error_bound(spark, large_dir):
    synthetic_df = spark.range(50_000).selectExpr(
        "string(NULL) AS industry", "xxhash64(id) AS annual_revenue"
    )
    sample_df = read_table(spark, large_dir, "raw_leads").select(synthetic_df.columns)
    results = leads.approx_revenue_quantiles(
        spark, large_dir
    ), lead_reports.revenue_quantiles(synthetic_df)
    for export, result in zip((sample_df, synthetic_df), results):
        revenues = defaultdict(list)
        for row in records(export.fillna("Unknown").dropna().orderBy("annual_revenue")):
            revenues[row["industry"]].append(row["annual_revenue"])
        estimates = collect_by_key(
            result, "industry", "leads", "p25", "p50", "p75", "p95"
        )
        assert estimates.keys() == revenues.keys()
        for industry, (count, *percentiles) in estimates.items():
            assert count == len(revenues[industry]) and percentiles == sorted(
                percentiles
            )
            for quantile, value in zip((0.25, 0.5, 0.75, 0.95), percentiles):
                sorted_revenues = revenues[industry]
                ranks = range(
                    bisect_left(sorted_revenues, value) + 1,
                    bisect_right(sorted_revenues, value) + 1,
                )
                assert any(
                    abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
                )


def test_win_model_beats_demo_request_baseline_without_label_leakage(
    spark, warehouse, large_dir
):
    export = read_table(spark, large_dir, "raw_leads")
    dataset = predictors.build_win_dataset(export, TEST_FROM)
    demo_counts = collect_by_key(dataset.fillna(0), "lead_id", "num_demo_requests")
    predicted = records(predictions.win_propensity(spark, large_dir))
    test_rows = [
        (row["win_probability"], demo_counts[row["lead_id"]], row["won"])
        for row in predicted
        if row["split"] == "test"
    ]
    probabilities, baseline, labels = zip(*test_rows)
    assert len(predicted) == len(demo_counts) and all(
        0 <= row["win_probability"] <= 1 for row in predicted
    )
    assert (
        area_under_roc(probabilities, labels) >= area_under_roc(baseline, labels) + 0.05
    )

    flipped_stage = F.when(is_won(), "Closed Lost").when(~is_won(), "Closed Won")
    stage = F.when(F.col("created_date") >= TEST_FROM, flipped_stage).otherwise(
        F.col("deal_stage")
    )
    flipped_df = export.withColumn("deal_stage", stage)
    expected = pytest.approx(
        {row["lead_id"]: row["win_probability"] for row in predicted}, abs=2e-6
    )
    assert (
        collect_by_key(
            predict.predict_wins(warehouse, flipped_df, TEST_FROM),
            "lead_id",
            "win_probability",
        )
        == expected
    )

    [report] = (
        json.loads(path.read_text())
        for path in Path(warehouse.root, "_reports").glob("*.json")
    )
    assert report["area_under_roc"] == pytest.approx(
        1 - area_under_roc(probabilities, labels), abs=0.01
    )
    reloaded_predictions = predictors.with_win_probability(
        dataset, LogisticRegressionModel.load(report["model_path"])
    )
    assert (
        collect_by_key(reloaded_predictions, "lead_id", "win_probability") == expected
    )


def test_score_model_beats_training_mean_baseline(spark, large_dir):
    predicted = records(predictions.estimate_judge_scores(spark, large_dir))
    train_mean = np.mean(
        [row["llm_score"] for row in predicted if row["split"] == "train"]
    )
    test_rows = [
        (row["llm_score"], row["predicted_score"])
        for row in predicted
        if row["split"] == "test"
    ]
    actual, estimated = np.array(test_rows).T
    assert all(0 <= row["predicted_score"] <= 100 for row in predicted)
    assert np.linalg.norm(actual - estimated) <= 0.9 * np.linalg.norm(
        actual - train_mean
    )


def test_insufficient_training_data_yields_constant_predictions(spark, warehouse):
    export = crm(
        spark,
        {"id": 1, "deal_stage": "CLOSED WON"},
        {"id": 2, "deal_stage": "Closed Lost", "created_date": TEST_FROM},
        {"id": 3, "deal_stage": "Closed Lost ", "num_demo_requests": 2**31 - 1},
    )
    win_predictions = collect_by_key(
        predict.predict_wins(warehouse, export, TEST_FROM),
        "lead_id",
        "split",
        "won",
        "win_probability",
    )
    assert win_predictions == {
        "1": ("train", True, 0.5),
        "2": ("test", False, 0.5),
        "3": ("open", None, 0.5),
    }

    scores = make_df(
        spark,
        "lead_id STRING, llm_score INT, tier STRING",
        [("1", 30, None), ("3", 0, "Error")],
    )
    estimates_df = predict.predict_scores(warehouse, export, scores, TEST_FROM)
    estimates = collect_by_key(estimates_df, "lead_id", "split", "predicted_score")
    assert estimates == {
        "1": ("train", 30),
        "2": ("unscored", 30),
        "3": ("unscored", 30),
    }
