"""Score leads with an LLM judge, apply guardrails, and persist the scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.models.language import Model
from leadloom.operators import leads, routing, scoring
from leadloom.operators.context import Retriever
from leadloom.operators.guardrails import Rule
from leadloom.operators.relational import latest_per_key, skew_join
from leadloom.operators.score_reports import find_outdated_scores
from leadloom.plans.ingest import read_lead_files
from leadloom.session import materialize, run_concurrently
from leadloom.sources.folders import read_folder
from leadloom.sources.warehouse import Warehouse

SCORED_VIEW = "leads_scored"


def score_leads(
    warehouse: Warehouse,
    scoring_input: DataFrame,
    retriever: Retriever,
    judge: Model,
    as_of: datetime,
    rules: Sequence[Rule] | None = None,
    retry_failed: bool = False,
) -> dict:
    """Score each lead with the judge model, apply guardrails, and upsert the results into `lead_scores`.

    Prompts and responses are cached in `model_calls` and reused on reruns. If a model call fails, the lead is
    stored with tier 'Error' without blocking other leads. Failed calls are retried only if `retry_failed` is set.
    """
    prompts = scoring.with_prompts(scoring_input, retriever).drop(
        "crm_block", "context_block"
    )
    responses = judge.ask(prompts, warehouse["model_calls"], retry_failed)
    written = warehouse["lead_scores"].upsert(
        scoring.score(responses, F.lit(as_of), rules)
    )
    counts = run_concurrently(
        warehouse.spark,
        {"leads_scored": scoring_input.count, "rows_written": written.count},
    )
    return warehouse.report("score_leads", counts)


def score_lead_files(
    warehouse: Warehouse,
    path: str,
    retriever: Retriever,
    judge: Model,
    as_of: datetime,
    rules: Sequence[Rule] | None = None,
) -> dict:
    """Run `score_leads` on a JSON file or a directory of JSON files. `path` must exist."""
    file_leads = read_lead_files(
        warehouse, read_folder(warehouse.spark, path, "*.json"), require_id=True
    )
    return score_leads(
        warehouse,
        leads.build_file_scoring_input(file_leads, as_of),
        retriever,
        judge,
        as_of,
        rules,
    )


def rescore_outdated(
    warehouse: Warehouse,
    raw_leads: DataFrame,
    transcripts: DataFrame,
    retriever: Retriever,
    judge: Model,
    as_of: datetime,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Run `score_leads` on leads whose stored score is missing or outdated, retrying failed model calls.

    Returns those leads with the `cause`, their `old_score`, and their new `final_score` and `tier`.
    """
    table = warehouse["lead_scores"]
    existing_scores = table.read()
    outdated = materialize(
        find_outdated_scores(raw_leads, existing_scores, transcripts).select(
            "lead_id", "cause"
        ),
        "outdated",
    )
    scoring_input = skew_join(
        leads.build_scoring_input(raw_leads, as_of), outdated, "lead_id", "left_semi"
    )
    score_leads(
        warehouse,
        materialize(scoring_input, "leads"),
        retriever,
        judge,
        as_of,
        rules,
        retry_failed=True,
    )
    old_scores = existing_scores.select(
        "lead_id", F.col("final_score").alias("old_score")
    )
    return outdated.join(old_scores, "lead_id", "left").join(
        table.last_batch().select("lead_id", "final_score", "tier"), "lead_id"
    )


def store_scores(warehouse: Warehouse, scores: DataFrame) -> dict:
    """Upsert score records from any source into `lead_scores` as one batch.

    Null fields are filled with defaults. Records are deduplicated by lead, keeping the latest and breaking ties
    by lowest score. Duplicates and records without a `lead_id` are skipped and counted.
    """
    batch = materialize(scores, "scores")
    valid_scores = scoring.with_record_defaults(
        batch.filter(F.col("lead_id").isNotNull())
    )
    order_by = [
        "scored_at",
        F.bitwise_not("final_score"),
        F.xxhash64(*scoring.RECORD_COLUMNS),
    ]
    rows_written = (
        warehouse["lead_scores"]
        .upsert(latest_per_key(valid_scores, ["lead_id"], order_by))
        .count()
    )
    return warehouse.report(
        "store_scores",
        {"rows_written": rows_written, "rows_skipped": batch.count() - rows_written},
    )


def publish_scored_view(scores: DataFrame) -> DataFrame:
    """Register the four columns required for routing as the temp view `leads_scored`, and return it."""
    routing.scored_view(scores).createOrReplaceTempView(SCORED_VIEW)
    return scores.sparkSession.table(SCORED_VIEW)
