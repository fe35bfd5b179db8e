"""Route scored leads and publish the decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.scales import Route
from leadloom.functions.text import is_null_or_empty
from leadloom.models.language import Model
from leadloom.operators import decisions, routing
from leadloom.operators.context import Retriever
from leadloom.plans.score import publish_scored_view
from leadloom.session import cached
from leadloom.sources.warehouse import Warehouse


def route_leads(
    warehouse: Warehouse,
    scores: DataFrame,
    retriever: Retriever,
    as_of: datetime,
    min_score: int = 0,
    limit: int | None = None,
    analyst: Model | None = None,
    strategist: Model | None = None,
) -> dict:
    """Route leads scoring at least `min_score`, optionally only the top `limit`, and publish the decisions.

    Summaries come from the `analyst` model if given, otherwise from the lead's notes and passages.
    Routing is rule-based, and an optional `strategist` model can override it. Leads whose model call
    fails are dropped, but the call remains logged in `model_calls`.
    """
    queued_leads = routing.queue(publish_scored_view(scores), min_score, limit)
    if analyst:
        summarized = summarize(warehouse, queued_leads, retriever, analyst)
    else:
        summarized = routing.with_plain_summaries(queued_leads, retriever)
    routed = routing.route_by_rules(summarized)
    if strategist:
        routed = decisions.filter_parsed(
            apply_strategist_decisions(warehouse, routed, strategist)
        )
    decisions_df = routed.withColumns(
        {"reply_id": F.lit(None).cast("long"), "created_at": F.lit(as_of)}
    )
    return publish_decisions(warehouse, decisions.validate(decisions_df))


def summarize(
    warehouse: Warehouse, queued_leads: DataFrame, retriever: Retriever, analyst: Model
) -> DataFrame:
    """Add the analyst model's `summary` to each queued lead, dropping leads with a null or empty reply."""
    replies = analyst.ask(
        routing.with_summary_prompts(queued_leads, retriever), warehouse["model_calls"]
    )
    return replies.filter(~is_null_or_empty("reply")).select(
        *queued_leads.columns, F.col("reply").alias("summary")
    )


def apply_strategist_decisions(
    warehouse: Warehouse, routed: DataFrame, strategist: Model
) -> DataFrame:
    """Replace the rule-based route with the strategist's decision, keeping the original priority as `rule_priority`.

    `overruled` is true if any of the three route fields changed.
    """
    route = F.struct(*Route._fields)
    prompts = (
        routing.with_decision_prompts(routed)
        .withColumn("_ruled", route)
        .drop("summary")
    )
    model_decisions = decisions.parse_replies(
        strategist.ask(prompts, warehouse["model_calls"])
    )
    comparison_cols = {
        "rule_priority": F.col("_ruled.priority"),
        "overruled": route != F.col("_ruled"),
    }
    return model_decisions.withColumns(comparison_cols).drop("_ruled")


def publish_decisions(warehouse: Warehouse, validated: DataFrame) -> dict:
    """Overwrite `routing_decisions` with the valid decisions and `rejected_decisions` with the invalid ones as JSON."""
    fields = warehouse["routing_decisions"].schema.names
    with cached(validated.select(*fields, "error")) as rows:
        invalid = rows.filter(F.col("error").isNotNull()).select(
            F.struct(*fields).alias("raw"), "error"
        )
        counts = warehouse.replace(
            routing_decisions=decisions.filter_valid(rows), rejected_decisions=invalid
        )
    metrics = {
        "valid": counts["routing_decisions"],
        "invalid": counts["rejected_decisions"],
    }
    return warehouse.report(
        "publish_decisions", {"total": sum(metrics.values()), **metrics}
    )
