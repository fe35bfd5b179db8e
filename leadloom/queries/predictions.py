"""Queries that predict lead quality from historical deals and scores, without an LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import leads, lookalikes, search
from leadloom.plans import predict
from leadloom.queries.settings import get_holdout_start_date
from leadloom.sources.dataset import read_table
from leadloom.sources.warehouse import Warehouse


def lookalike_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score open leads by the similarity of their transcript embeddings to won versus lost deals."""
    outcomes = leads.current_leads(
        read_table(spark, data_dir, "raw_leads"), leads.is_won().alias("won")
    )
    return lookalikes.compute_affinities(
        outcomes,
        search.filter_valid_embeddings(read_table(spark, data_dir, "stored_chunks")),
    )


def win_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lead's win probability with a model trained on the CRM fields of older closed deals."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    predictions = predict.predict_wins(
        Warehouse.temporary(spark), raw_leads, get_holdout_start_date(spark)
    )
    return predictions.select("lead_id", "split", "won", "win_probability")


def estimate_judge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the LLM judge's score for each lead, so that unscored leads can also be ranked."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    scores = read_table(spark, data_dir, "stored_scores")
    predictions = predict.predict_scores(
        Warehouse.temporary(spark), raw_leads, scores, get_holdout_start_date(spark)
    )
    return predictions.select("lead_id", "split", "llm_score", "predicted_score")
