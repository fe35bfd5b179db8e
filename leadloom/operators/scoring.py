"""Lead scoring: build LLM judge prompts, parse the responses and apply guardrails to the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions import variants
from leadloom.functions.numbers import INTEGER, clamp, parse_as
from leadloom.functions.scales import (
    COLD_TIER,
    ERROR_TIER,
    MAX_SCORE,
    MIN_SCORE,
    TIERS,
    tier_of,
)
from leadloom.functions.text import is_null_or_empty, fill_null, render, strip
from leadloom.models.language import NO_REPLY
from leadloom.operators.context import SCORING_STYLE, Retriever
from leadloom.operators.guardrails import Rule, apply_rules, standard_rules
from leadloom.operators.relational import latest_per_key
from leadloom.sources.strict_json import with_json

# CRM columns included in the judge prompt, keyed by label, and the placeholder for null values.
PROMPT_FIELDS = {
    "Lead ID": "lead_id",
    "Company": "company_name",
    "Industry": "industry",
    "Company size": "company_size",
    "Contact role": "job_title",
    "Deal stage": "deal_stage",
    "Last activity": "last_activity_date",
    "Lead source": "lead_source",
    "Notes": "notes",
}
MISSING_FIELD_PLACEHOLDER = "—"

JUDGE_PROMPT = """\
Rate how close this sales lead is to buying. Weigh four things: buying signals, objections, \
engagement so far, and fit of company and role.
Answer only in JSON, as one object with the keys score (a whole number, 0-100), tier (Hot from 70, \
Warm from 40, else Cold), reasoning (a few plain sentences) and top_signals (up to five short phrases).

CRM record:
{crm_block}

Passages from calls, emails and notes:
{context_block}
"""

# Values stored when a response is malformed or incomplete.
NO_JSON_OBJECT_ERROR = "No JSON object found in response"
JSON_PARSE_ERROR = "JSON parse failed after regex extraction"
INVALID_SCORE_ERROR = "Invalid score value"
UNPARSED_REASONING = "Score could not be parsed: {parse_error}"
DEFAULT_REASONING = "No reasoning provided."
MAX_SIGNALS = 5

# Defaults for null fields in a score record.
RECORD_DEFAULTS = {
    **dict.fromkeys(
        ("company_name", "job_title", "deal_stage", "reasoning", "raw_llm_response"), ""
    ),
    **dict.fromkeys(("llm_score", "final_score", "score_delta"), 0),
    **dict.fromkeys(("top_signals", "rules_fired", "rule_reasons"), []),
    "tier": COLD_TIER,
}
RECORD_COLUMNS = ("lead_id", *RECORD_DEFAULTS, "scored_at")


def with_prompts(
    leads: DataFrame, retriever: Retriever, template: str = JUDGE_PROMPT
) -> DataFrame:
    """Add `crm_block`, the retrieved `context_block` and the `prompt` rendered from both to the scoring input."""
    values = {
        name: fill_null(F.col(name).cast("string"), MISSING_FIELD_PLACEHOLDER)
        for name in PROMPT_FIELDS.values()
    }
    crm_template = "\n".join(
        f"  {label}: {{{name}}}" for label, name in PROMPT_FIELDS.items()
    )
    return (
        retriever.add_context(leads, SCORING_STYLE)
        .withColumns(
            {
                "crm_block": render(crm_template, **values),
                "context_block": F.col("context"),
            }
        )
        .withColumn("prompt", render(template))
        .drop("context", "chunk_ids")
    )


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Parse the judge response in `reply_col` into `score`, `tier`, `reasoning`, `top_signals` and `parse_error`.

    Code fences and text around the JSON object are ignored. A response that still cannot be parsed
    gets a score of 0 and a `parse_error` with the reason.
    """
    cleaned_reply = F.regexp_replace(reply_col, "```(?:json)?", "")
    extracted = replies.withColumn(
        "_span", F.regexp_extract(cleaned_reply, r"(?s)\A[^{]*+(\{.*\})", 1)
    )
    schema = "score VARIANT, tier STRING, reasoning STRING, top_signals VARIANT"
    parsed = with_json(extracted, "_verdict", F.col("_span"), schema)

    verdict = F.col("_verdict")
    raw_score = verdict["score"]
    numeric_score = F.when(
        variants.is_numeric(raw_score), variants.truncate_fraction(raw_score)
    ).otherwise(parse_as(strip(variants.as_text(raw_score)), INTEGER, "double"))
    error = (
        F.when(is_null_or_empty("_span"), NO_JSON_OBJECT_ERROR)
        .when(verdict.isNull(), JSON_PARSE_ERROR)
        .when(F.col("score").isNull(), INVALID_SCORE_ERROR)
    )
    non_empty_signals = F.filter(
        variants.as_array(verdict["top_signals"]), variants.is_filled
    )
    signals = F.transform(
        F.slice(non_empty_signals, 1, MAX_SIGNALS),
        lambda signal: strip(variants.as_text(signal)),
    )

    parse_failed = F.col("parse_error").isNotNull()
    tier = F.when(parse_failed, COLD_TIER).when(
        verdict["tier"].isin(*TIERS), verdict["tier"]
    )
    reasoning = F.when(parse_failed, render(UNPARSED_REASONING)).when(
        is_null_or_empty("reasoning"), DEFAULT_REASONING
    )
    return (
        parsed.withColumns(
            {"score": numeric_score, "reasoning": strip(verdict["reasoning"])}
        )
        .withColumn("parse_error", error)
        .withColumn(
            "score", clamp(fill_null("score", 0), MIN_SCORE, MAX_SCORE).cast("int")
        )
        .withColumns(
            {
                "tier": tier.otherwise(tier_of(F.col("score"))),
                "reasoning": reasoning.otherwise(F.col("reasoning")),
                "top_signals": F.coalesce(F.when(~parse_failed, signals), F.array()),
            }
        )
        .drop("_span", "_verdict")
    )


def with_record_defaults(records: DataFrame) -> DataFrame:
    """Fill null fields in score records with their defaults."""
    return records.withColumns(
        {name: fill_null(name, default) for name, default in RECORD_DEFAULTS.items()}
    )


def score(
    replies: DataFrame,
    scored_at: Column,
    rules: Sequence[Rule] | None = None,
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Build one score record per lead from scoring input with a `reply` or `error`.

    Rules apply to the LLM score, including the 0 of an unparseable reply, and do not change the tier.
    A lead without a reply gets tier 'Error' and skips the rules. Duplicate leads are resolved by lowest
    final score, then highest `row_no`. Only the given `columns` are shuffled for deduplication.
    """
    has_reply = F.col("reply").isNotNull()
    parsed = parse_replies(replies).withColumnRenamed("score", "llm_score")
    rules = standard_rules() if rules is None else rules
    rules = [rule.only_where(has_reply) for rule in rules]
    records = apply_rules(parsed, "llm_score", rules).withColumns(
        {
            "tier": F.when(has_reply, F.col("tier")).otherwise(ERROR_TIER),
            "reasoning": F.when(has_reply, F.col("reasoning")).otherwise(
                fill_null("error", NO_REPLY)
            ),
            "scored_at": scored_at,
            "raw_llm_response": F.col("reply"),
        }
    )
    records = with_record_defaults(records).select(*columns, "row_no")
    return latest_per_key(records, ["lead_id"], [-F.col("final_score"), "row_no"]).drop(
        "row_no"
    )
