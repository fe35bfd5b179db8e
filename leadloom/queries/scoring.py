"""Lead scoring queries: prompts, LLM judge responses, guardrails and the score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.dates import days_before, hand_typed_date
from leadloom.functions.text import is_null_or_empty
from leadloom.models import offline
from leadloom.models.language import Model, RecordedReplies
from leadloom.operators import guardrails, leads, lookups, score_reports, scoring
from leadloom.operators.context import Retriever
from leadloom.operators.guardrails import FallibleCondition, Rule
from leadloom.operators.relational import skew_join, with_change_type
from leadloom.plans import ingest, score
from leadloom.queries.settings import get_run_time
from leadloom.sources import transcripts
from leadloom.sources.dataset import read_table
from leadloom.sources.warehouse import Warehouse


def _load_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return leads.build_scoring_input(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    )


def _load_recorded_judge(spark: SparkSession, data_dir: str) -> RecordedReplies:
    return RecordedReplies(read_table(spark, data_dir, "judge_replies"))


def _load_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.from_deliveries(
        read_table(spark, data_dir, "transcript_files", spread=True)
    )


def _with_stored_model_score(
    spark: SparkSession, data_dir: str, leads_df: DataFrame | None = None
) -> DataFrame:
    stored_scores = read_table(spark, data_dir, "stored_scores").select(
        "lead_id", "llm_score"
    )
    return skew_join(
        leads_df or _load_scoring_input(spark, data_dir), stored_scores, "lead_id"
    ).fillna({"llm_score": 0})


def build_scoring_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the judge prompt for each CRM row from nine CRM fields and the lead's most relevant chunks."""
    retriever = Retriever(read_table(spark, data_dir, "stored_chunks"))
    prompts = scoring.with_prompts(_load_scoring_input(spark, data_dir), retriever)
    return prompts.select("row_no", "lead_id", "crm_block", "context_block", "prompt")


def judge_leads(
    spark: SparkSession, data_dir: str, judge: Model = offline.JUDGE
) -> DataFrame:
    """Send each scoring prompt to the judge once and return the stored response or error for each row."""
    prompts = build_scoring_prompts(spark, data_dir).select(
        "row_no", "lead_id", "prompt"
    )
    return judge.ask(
        prompts, Warehouse.temporary(spark)["model_calls"]
    ).withColumnRenamed("reply", "raw_text")


def parse_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged judge response into a normalized score, tier, reasoning and signals, or a parse error."""
    responses = read_table(spark, data_dir, "judge_replies").filter(
        F.col("raw_text").isNotNull()
    )
    distinct_responses = responses.select(
        "reply_id", F.col("lead_id").cast("string"), "raw_text"
    ).distinct()
    parsed = scoring.parse_replies(distinct_responses, "raw_text")
    return parsed.select(
        "reply_id",
        "lead_id",
        "score",
        "tier",
        "reasoning",
        "top_signals",
        "parse_error",
    )


def apply_score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the guardrails to the stored LLM scores using current CRM values, and list the rules that fired."""
    adjusted_scores = guardrails.apply_rules(
        _with_stored_model_score(spark, data_dir), "llm_score"
    )
    return adjusted_scores.select(
        "row_no", "lead_id", "llm_score", "final_score", "score_delta", "rules_fired"
    )


def apply_caller_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the guardrails between two example custom rules, recording row-level errors without failing the job.

    The custom rules set a floor of 50 for activity in the last week and a cap of 60 for low revenue per employee.
    """
    last_activity_date = hand_typed_date("last_activity_date")
    employee_count = F.col("employee_count")
    has_recent_activity = FallibleCondition.unless(
        ~is_null_or_empty("last_activity_date") & last_activity_date.isNull(),
        "the last activity date cannot be read",
        last_activity_date >= days_before(get_run_time(spark), F.lit(7)),
    )
    has_low_revenue_per_employee = FallibleCondition.unless(
        (employee_count == 0) & F.col("annual_revenue").isNotNull(),
        "the company has no employees to divide by",
        F.col("annual_revenue") / employee_count < 20_000,
    )
    rules = [
        Rule.floor(
            "recent_touch",
            has_recent_activity,
            50,
            "The lead was touched within a week",
        ),
        *guardrails.standard_rules(),
        Rule.cap(
            "thin_revenue",
            has_low_revenue_per_employee,
            60,
            "Revenue per employee is under 20,000",
        ),
    ]
    raw_leads = leads.filter_with_id(read_table(spark, data_dir, "raw_leads"))
    leads_df = raw_leads.withColumns(
        {"lead_id": leads.lead_id(), "idle_days": F.col("last_activity_days")}
    )
    adjusted_scores = guardrails.apply_rules(
        _with_stored_model_score(spark, data_dir, leads_df), "llm_score", rules
    )
    score_delta = (F.col("final_score").cast("bigint") - F.col("llm_score")).alias(
        "score_delta"
    )
    audit_columns = ("rules_fired", "rules_failed", "rule_reasons")
    return adjusted_scores.select(
        "row_no", "lead_id", "llm_score", "final_score", score_delta, *audit_columns
    )


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored scores at each threshold against deals that closed after scoring."""
    return score_reports.backtest(
        *(read_table(spark, data_dir, name) for name in ("raw_leads", "stored_scores"))
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each guardrail fires on the stored LLM scores and how much it changes them."""
    return guardrails.rule_impact(
        _with_stored_model_score(spark, data_dir), "llm_score"
    )


def score_leads(
    spark: SparkSession, data_dir: str, judge: Model | None = None
) -> DataFrame:
    """Score every CRM lead and return the score table. Uses the logged judge responses by default."""
    warehouse = Warehouse.temporary(spark)
    retriever = Retriever(read_table(spark, data_dir, "stored_chunks"))
    judge = judge or _load_recorded_judge(spark, data_dir)
    score.score_leads(
        warehouse,
        _load_scoring_input(spark, data_dir),
        retriever,
        judge,
        get_run_time(spark),
    )
    return warehouse["lead_scores"].read().drop("reply_id")


def upsert_lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores for leads from JSON files into a copy of the score table, adding each row's change type."""
    warehouse = Warehouse.temporary(spark)
    as_of = get_run_time(spark)
    score_table = warehouse["lead_scores"]
    old_scores = score_table.replace(read_table(spark, data_dir, "stored_scores"))
    files = read_table(spark, data_dir, "lead_files", spread=True)
    file_leads = ingest.read_lead_files(warehouse, files, require_id=True)
    leads_with_responses = _load_recorded_judge(spark, data_dir).attach(
        leads.build_file_scoring_input(file_leads, as_of)
    )
    score.store_scores(warehouse, scoring.score(leads_with_responses, F.lit(as_of)))
    new_scores = score_table.read().drop(
        "reasoning", "top_signals", "rule_reasons", "raw_llm_response", "reply_id"
    )
    return with_change_type(new_scores, old_scores, score_table.last_batch(), "lead_id")


def lookup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored score record for each lead in the action queue, flagging leads that have none."""
    lead_ids = (
        read_table(spark, data_dir, "action_queue")
        .select("lead_id")
        .dropna()
        .distinct()
    )
    return lookups.look_up(lead_ids, read_table(spark, data_dir, "stored_scores"))


def score_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the tier from each final score and flag mismatches with the stored LLM tier."""
    return score_reports.final_tiers(read_table(spark, data_dir, "stored_scores"))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the score table: row count, mean score, tier counts and freshness."""
    return score_reports.summarize_scores(read_table(spark, data_dir, "stored_scores"))


def hot_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads with a final score of at least 70, ranked by descending score."""
    return score_reports.hot_leads(read_table(spark, data_dir, "stored_scores"))


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring leads."""
    return score_reports.top_scores(read_table(spark, data_dir, "stored_scores"))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how leads would move between tiers if a new scoring run replaced the stored scores."""
    leads_with_responses = _load_recorded_judge(spark, data_dir).attach(
        _load_scoring_input(spark, data_dir)
    )
    new_scores = scoring.score(
        leads_with_responses,
        F.lit(get_run_time(spark)),
        columns=("lead_id", "final_score", "tier"),
    )
    return score_reports.tier_migration(
        read_table(spark, data_dir, "stored_scores"), new_scores
    )


def judge_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily judge metrics: failed calls, parse errors, tier conflicts, and mean and median score."""
    return score_reports.judge_health(
        read_table(spark, data_dir, "judge_replies", spread=True)
    )


def leads_to_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose stored score is missing or outdated, so that the next run can be incremental."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    scores = read_table(spark, data_dir, "stored_scores")
    return score_reports.find_outdated_scores(
        raw_leads, scores, _load_transcripts(spark, data_dir)
    )


def rescore_outdated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the missing and outdated scores in a copy of the score table, and report the changes."""
    warehouse = Warehouse.temporary(spark)
    retriever = Retriever(read_table(spark, data_dir, "stored_chunks"))
    warehouse["lead_scores"].replace(read_table(spark, data_dir, "stored_scores"))
    leads_and_transcripts = read_table(spark, data_dir, "raw_leads"), _load_transcripts(
        spark, data_dir
    )
    return score.rescore_outdated(
        warehouse,
        *leads_and_transcripts,
        retriever,
        _load_recorded_judge(spark, data_dir),
        get_run_time(spark),
    )
