"""Compare each query with an independent SQL reference implementation on the sample tables."""

import pytest
from pyspark.sql import functions as F

from leadloom.queries import (
    leads,
    predictions,
    scoring,
    scoring_sql,
    search,
    signals,
)
from tests.support import assert_matches_sql


def test_prompts_share_one_template_with_crm_and_context_blocks(spark, duck, data_dir):
    prompts = scoring.build_scoring_prompts(spark, data_dir)
    assert_matches_sql(prompts.drop("prompt"), duck, scoring_sql.PROMPT_BLOCKS)
    template_col = F.replace(
        F.replace("prompt", "crm_block", F.lit("<crm>")),
        "context_block",
        F.lit("<context>"),
    )
    [(template,)] = prompts.select(template_col).distinct().collect()
    required_terms = (
        "buying signals",
        "objections",
        "engagement",
        "fit",
        "JSON",
        "0-100",
        "tier",
        "reasoning",
        "top_signals",
    )
    assert all(term in template for term in ("<crm>", "<context>", *required_terms))


def test_scores_match_sql_with_one_reason_per_fired_rule(spark, duck, data_dir):
    scores = scoring.score_leads(spark, data_dir)
    assert_matches_sql(scores.drop("rule_reasons"), duck, scoring_sql.CRM_SCORES)
    assert scores.filter(F.size("rule_reasons") != F.size("rules_fired")).isEmpty()


def test_caller_rule_scores_match_sql_and_report_each_rule_failure(
    spark, duck, data_dir
):
    scores = scoring.apply_caller_rules(spark, data_dir)
    assert_matches_sql(
        scores.drop("rule_reasons"), duck, scoring_sql.SCORES_UNDER_CALLER_RULES
    )
    for row in scores.collect():
        assert len(row["rule_reasons"]) == len(row["rules_fired"]) + len(
            row["rules_failed"]
        )
        assert [
            reason.split("'")[1]
            for reason in row["rule_reasons"]
            if "' errored: " in reason
        ] == row["rules_failed"]
