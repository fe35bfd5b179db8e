"""Reports on the score table and the LLM judge that produces the scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import utc_day
from leadloom.functions.scales import (
    ERROR_TIER,
    HOT_SCORE,
    MAX_SCORE,
    MIN_SCORE,
    TIERS,
    tier_of,
)
from leadloom.functions.text import fill_null
from leadloom.operators.leads import SCORING_DEFAULTS, current_leads, is_won
from leadloom.operators.lookups import PAGE_SIZE
from leadloom.operators.relational import top_n_rows, skew_join, with_position
from leadloom.operators.routing import best_first
from leadloom.operators.scoring import parse_replies


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the score count, average score, count per stored tier and latest scoring time."""
    return scores.agg(
        F.count("*").alias("total_leads"),
        F.round(F.avg("final_score"), 1).alias("avg_score"),
        *(
            F.count_if(F.col("tier") == tier).alias(f"{tier.lower()}_count")
            for tier in TIERS
        ),
        F.max("scored_at").alias("last_scored_at"),
    )


def final_tiers(scores: DataFrame) -> DataFrame:
    """Derive a tier from each final score and flag whether it `differs` from the model-assigned tier."""
    final_tier = tier_of(F.col("final_score"))
    return scores.select(
        "lead_id",
        "final_score",
        F.col("tier").alias("stored_tier"),
        final_tier.alias("final_tier"),
        (~final_tier.eqNullSafe(F.col("tier"))).alias("differs"),
    )


def hot_leads(scores: DataFrame, min_score: int = HOT_SCORE) -> DataFrame:
    """Return all scores at or above `min_score` with their global `position`, ranked highest first."""
    return with_position(
        scores.filter(F.col("final_score") >= min_score), best_first("final_score")
    )


def top_scores(
    scores: DataFrame, limit: int = PAGE_SIZE, min_score: int = 0
) -> DataFrame:
    """Return the top `limit` scores at or above `min_score` with their `position`."""
    return top_n_rows(
        scores.filter(F.col("final_score") >= min_score),
        best_first("final_score"),
        limit,
    )


def tier_migration(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the lead count and mean score change for each tier transition between two scoring runs."""

    def select_tier_and_score(scores: DataFrame, prefix: str) -> DataFrame:
        tier = F.when(F.col("tier") == ERROR_TIER, ERROR_TIER).otherwise(
            tier_of(F.col("final_score"))
        )
        return scores.select(
            "lead_id",
            tier.alias(f"{prefix}_tier"),
            F.col("final_score").cast("long").alias(prefix),
        )

    return (
        select_tier_and_score(old_scores, "old")
        .join(select_tier_and_score(new_scores, "new"), "lead_id", "full")
        .fillna("Absent", ["old_tier", "new_tier"])
        .groupBy("old_tier", "new_tier")
        .agg(
            F.count("*").alias("leads"),
            F.avg(F.col("new") - F.col("old")).alias("mean_change"),
        )
    )


def backtest(raw_leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Evaluate the LLM and guardrail-adjusted scores against deals that closed after scoring.

    For each `score_name` and `threshold`, report the leads `flagged` at or above it, how many were `won`,
    their `win_rate` (precision) and `recall`. `auc` is the fraction of won/lost pairs that the score
    ranks correctly, with ties counting as half. All metrics are derived from counts per score value.
    """
    score_cols = ["llm_score", "final_score"]
    outcomes = current_leads(raw_leads, is_won().alias("outcome")).dropna(
        subset="outcome"
    )
    predictions = scores.filter(
        is_won().isNull() & ~F.col("tier").eqNullSafe(ERROR_TIER)
    ).dropna(subset=score_cols)
    labelled_scores = predictions.join(outcomes, "lead_id").unpivot(
        "outcome", score_cols, "score_name", "threshold"
    )
    thresholds = scores.sparkSession.range(
        MIN_SCORE, MAX_SCORE + 1, numPartitions=1
    ).select(
        F.explode(F.lit(score_cols)).alias("score_name"),
        F.col("id").cast("int").alias("threshold"),
    )
    counts = labelled_scores.unionByName(thresholds, allowMissingColumns=True).groupBy(
        "score_name", "threshold"
    )
    counts = counts.agg(
        F.count_if("outcome").alias("wins"),
        F.count_if(~F.col("outcome")).alias("losses"),
    )

    window = Window.partitionBy("score_name")
    cumulative_won, cumulative_lost = (
        F.sum(name).over(window.orderBy(F.desc("threshold")))
        for name in ("wins", "losses")
    )
    total_won, total_lost = (
        F.sum(name).over(window).cast("double") for name in ("wins", "losses")
    )
    concordant_pairs = F.sum(F.col("losses") * (F.col("won") - F.col("wins") / 2)).over(
        window
    )
    return (
        counts.withColumns(
            {"flagged": cumulative_won + cumulative_lost, "won": cumulative_won}
        )
        .select(
            "score_name",
            "threshold",
            "flagged",
            "won",
            F.try_divide("won", "flagged").alias("win_rate"),
            F.try_divide("won", total_won).alias("recall"),
            F.try_divide(concordant_pairs, total_won * total_lost).alias("auc"),
        )
        .filter(F.col("threshold").between(MIN_SCORE, MAX_SCORE))
    )


def judge_health(replies: DataFrame) -> DataFrame:
    """Return daily LLM judge metrics: calls, failures, parse errors, tier conflicts, and mean and median score."""
    parsed_replies = parse_replies(replies, "raw_text").select(
        "reply_id",
        utc_day("replied_at").alias("day"),
        F.col("raw_text").isNull().alias("no_text"),
        F.when(F.col("parse_error").isNull(), F.col("score")).alias("score"),
        (F.col("tier") != tier_of(F.col("score"))).alias("conflict"),
    )
    # The exact median is cheap: its aggregation buffer holds one count for each of the 101 possible scores.
    return (
        parsed_replies.distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("no_text").alias("failed"),
            F.count_if(~F.col("no_text") & F.col("score").isNull()).alias("unparsed"),
            F.count("score").alias("parsed"),
            F.count_if("conflict").alias("tier_conflicts"),
            F.avg("score").alias("mean_score"),
            F.median("score").alias("median_score"),
        )
    )


def find_outdated_scores(
    raw_leads: DataFrame, scores: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Return leads with a missing, failed or stale score, and the `cause`. `transcripts` must include `landed_at`."""

    def normalise_stage() -> Column:
        return F.lower(fill_null("deal_stage", SCORING_DEFAULTS["deal_stage"]))

    documents = skew_join(
        transcripts.select("lead_id", "landed_at"),
        scores.select("lead_id", "scored_at"),
        "lead_id",
    )
    new_doc_counts = (
        documents.filter(fill_null(F.col("landed_at") > F.col("scored_at"), True))
        .groupBy("lead_id")
        .count()
    )
    is_failed = F.col("tier").eqNullSafe(ERROR_TIER) | F.col("final_score").isNull()
    existing_scores = scores.select(
        "lead_id",
        "scored_at",
        normalise_stage().alias("stage_then"),
        is_failed.alias("failed"),
    )
    cause = (
        F.when(F.col("failed").isNull(), "never_scored")
        .when(F.col("failed"), "failed")
        .when(F.col("stage_now") != F.col("stage_then"), "stage_changed")
        .when(F.col("count") > 0, "new_context")
    )
    return (
        current_leads(raw_leads, normalise_stage().alias("stage_now"))
        .join(existing_scores, "lead_id", "left")
        .join(new_doc_counts, "lead_id", "left")
        .select(
            "lead_id",
            cause.alias("cause"),
            "scored_at",
            fill_null("count", 0).alias("new_documents"),
        )
        .filter(F.col("cause").isNotNull())
    )
