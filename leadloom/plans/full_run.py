"""End-to-end pipeline from CRM leads, calls and emails to assignments, CRM events and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null
from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.models.language import Model
from leadloom.operators import documents
from leadloom.operators.guardrails import Rule
from leadloom.plans import dispatch, index, ingest, route, score
from leadloom.sources.warehouse import Warehouse


def run_all_layers(
    warehouse: Warehouse,
    lead_source: str | DataFrame,
    transcript_folder: str,
    pools: DataFrame,
    judge: Model,
    as_of: datetime,
    encoder: Encoder = HASHED_WORDS,
    analyst: Model | None = None,
    strategist: Model | None = None,
    rules: Sequence[Rule] | None = None,
) -> dict:
    """Run the ingest, index, score, route and act stages, each reading the previous stage's output.

    A failing stage raises and aborts the run. Rerunning with the same `as_of` is idempotent: no
    embedding, prompt or action is repeated. Reports metrics for each stage.
    """
    metrics = {
        "ingest": ingest.load_warehouse(
            warehouse, lead_source, transcript_folder, as_of
        )
    }

    corpus = documents.build_corpus(
        warehouse["raw_transcripts"].read(),
        documents.extract_lead_notes(warehouse["raw_leads"].read()),
    )
    metrics["index"] = index.index_documents(warehouse, corpus, as_of, encoder)

    retriever = index.open_retriever(warehouse, encoder)
    metrics["score"] = score.score_leads(
        warehouse, warehouse["leads_final"].read(), retriever, judge, as_of, rules
    )

    scores = warehouse["lead_scores"].read()
    metrics["route"] = route.route_leads(
        warehouse, scores, retriever, as_of, analyst=analyst, strategist=strategist
    )

    metrics["act"] = dispatch.dispatch_decisions(warehouse, pools)
    return warehouse.report("run_all_layers", metrics)


def read_lead_outcomes(warehouse: Warehouse, pools: DataFrame) -> DataFrame:
    """Return one row per routed lead with its chunk count, scores, routing decision and action results."""
    chunk_counts = (
        warehouse["chunk_index"]
        .read()
        .groupBy("lead_id")
        .agg(F.count("*").alias("chunk_count"))
    )
    scores = (
        warehouse["lead_scores"]
        .read()
        .select("lead_id", "company_name", "llm_score", "final_score", "tier")
    )
    decision_cols = ("urgency", "rep_tier", "override_applied")
    decision_results = dispatch.read_decision_results(
        warehouse, pools, *decision_cols
    ).select(
        "lead_id",
        "priority",
        *decision_cols,
        "rep",
        "stage",
        "assignment_id",
        "event_id",
        "alert_status",
    )
    scores_with_counts = scores.join(chunk_counts, "lead_id", "left").select(
        "lead_id",
        "company_name",
        fill_null("chunk_count", 0).alias("chunk_count"),
        "llm_score",
        "final_score",
        "tier",
    )
    return scores_with_counts.join(decision_results, "lead_id")
