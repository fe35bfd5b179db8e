"""Reports on CRM leads and their associated transcripts and chunks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.scales import HOT_SCORE, route_for_score, stage_for_score
from leadloom.functions.text import lower_trim, is_null_or_empty, fill_null, reads_true
from leadloom.operators import actions, leads
from leadloom.operators.guardrails import apply_rules
from leadloom.operators.lookups import PAGE_SIZE
from leadloom.operators.relational import top_n_rows, latest_per_key
from leadloom.operators.reps import with_pool_rep
from leadloom.operators.routing import best_first
from leadloom.sources.transcripts import CALL, THREAD

PREVIEW_LEADS = 5
REVENUE_PERCENTILES = (25, 50, 75, 95)

# This sketch size gives a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2048


def overview(raw_leads: DataFrame) -> DataFrame:
    """Return one row with lead counts (total, with budget, in a buying stage) and average days inactive."""
    return raw_leads.agg(
        F.count("*").alias("total_leads"),
        F.count_if(reads_true("has_budget")).alias("has_budget"),
        F.count_if(reads_true("in_buying_stage")).alias("in_buying_stage"),
        F.round(F.avg("last_activity_days"), 1).alias("avg_days_inactive"),
    )


def breakdown_by_dimension(
    raw_leads: DataFrame, dimensions: tuple[str, ...] = ("industry", "deal_stage")
) -> DataFrame:
    """Count leads, leads with budget and demo requests per `dimension` and `value`, plus an 'all' total row."""
    measures = (
        F.count("*").alias("leads"),
        F.count_if("budgeted").alias("with_budget"),
        fill_null(F.sum("num_demo_requests"), 0).alias("demo_requests"),
    )
    prepared = raw_leads.withColumn("budgeted", reads_true("has_budget")).fillna(
        "(missing)", list(dimensions)
    )
    unpivoted = prepared.unpivot(
        ["budgeted", "num_demo_requests"], list(dimensions), "dimension", "value"
    )
    totals = prepared.agg(
        F.lit("all").alias("dimension"), F.lit("all").alias("value"), *measures
    )
    return unpivoted.groupBy("dimension", "value").agg(*measures).unionByName(totals)


def run_quality_checks(raw_leads: DataFrame) -> DataFrame:
    """Count the rows failing each data quality check. These would be dropped, merged or misread downstream."""

    def is_invalid_boolean(col_name: str) -> Column:
        return ~fill_null(lower_trim(col_name), "").isin("true", "false")

    def is_null_or_negative(col_name: str) -> Column:
        return fill_null(col_name, -1) < 0

    row_checks = {
        "id_missing": F.col("id").isNull(),
        "no_contact": is_null_or_empty("email") & is_null_or_empty("phone"),
        "flag_unreadable": is_invalid_boolean("has_budget")
        | is_invalid_boolean("in_buying_stage"),
        "counter_invalid": is_null_or_negative("num_website_visits")
        | is_null_or_negative("num_emails_opened")
        | is_null_or_negative("num_demo_requests"),
        "idle_days_invalid": is_null_or_negative("last_activity_days"),
    }
    counts_by_id = (
        raw_leads.groupBy("id")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in row_checks.items()
            ),
        )
        .withColumn(
            "id_repeated",
            F.when(
                F.col("id").isNotNull() & (F.col("total_rows") > 1), F.col("total_rows")
            ),
        )
        .drop("id")
    )
    totals = counts_by_id.agg(
        *(fill_null(F.sum(name), 0).alias(name) for name in counts_by_id.columns)
    )
    checks = totals.unpivot("total_rows", None, "check_name", "failing")
    return checks.select(
        "check_name", "failing", "total_rows", (F.col("failing") == 0).alias("passed")
    )


def preview_leads(raw_leads: DataFrame, limit: int = PREVIEW_LEADS) -> DataFrame:
    """Return the main columns of the first `limit` exported leads, for spot-checking a load."""
    preview_cols = (
        "id",
        "name",
        "company",
        "industry",
        "last_activity_days",
        "has_budget",
        "in_buying_stage",
    )
    return raw_leads.orderBy("row_no").limit(limit).select(*preview_cols)


def context_coverage(
    raw_leads: DataFrame, transcripts: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count CRM rows, transcripts and chunks for each lead id in any input, and classify its `coverage`."""
    lead_records = (
        raw_leads.select(leads.lead_id(), F.lit("crm").alias("kind"))
        .unionByName(chunks.select("lead_id", F.lit("chunk").alias("kind")))
        .unionByName(
            transcripts.select(
                "lead_id", F.col("source_type").alias("kind"), "char_count"
            ),
            True,
        )
    )
    kind = F.col("kind")
    coverage = (
        F.when(F.col("crm_rows") == 0, "orphan")
        .when(F.col("chunks") > 0, "indexed")
        .when(F.col("calls") + F.col("threads") > 0, "unindexed")
        .otherwise("no_context")
    )
    return (
        lead_records.filter(F.col("lead_id") != "")
        .groupBy("lead_id")
        .agg(
            F.count_if(kind == "crm").alias("crm_rows"),
            F.count_if(kind == CALL).alias("calls"),
            F.count_if(kind == THREAD).alias("threads"),
            fill_null(F.sum("char_count"), 0).alias("transcript_chars"),
            F.count_if(kind == "chunk").alias("chunks"),
        )
        .withColumn("coverage", coverage)
    )


def build_call_list(
    raw_leads: DataFrame, pools: DataFrame, as_of: datetime, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the top active leads and their reps, ranked by engagement score after guardrails, without a model."""
    # Guardrail rules use the raw exported email, not the normalised one from staging.
    exported = leads.filter_with_id(raw_leads).withColumn(
        "exported_email", F.col("email")
    )
    active_leads = leads.build_mart(
        exported, as_of, "deal_stage", "phone", "exported_email"
    ).withColumns(
        {
            "email": F.col("exported_email"),
            "idle_days": F.col("days_since_last_activity"),
        }
    )
    output_cols = ("lead_id", "company_name", "final_score", "rules_fired")
    scored = apply_rules(active_leads, "engagement_score").select(
        "row_no", *output_cols
    )
    top_leads = top_n_rows(
        latest_per_key(scored, ["lead_id"], ["row_no"]),
        best_first("final_score"),
        limit,
    )
    return with_pool_rep(
        top_leads.withColumns(route_for_score(F.col("final_score"))), pools
    ).select(
        "position",
        *output_cols,
        "priority",
        fill_null("pool_rep", actions.UNASSIGNED_REP).alias("rep"),
        stage_for_score(F.col("final_score")).alias("stage"),
    )


def source_funnel(
    raw_leads: DataFrame, scores: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count scored, hot, assigned, won and lost leads per lead source, and compute the win rate."""
    source = fill_null("lead_source", "Unknown").alias("lead_source")
    current_leads = leads.current_leads(
        raw_leads, source, leads.is_won().alias("outcome")
    )
    scored = scores.select("lead_id", "final_score", F.lit(True).alias("is_scored"))
    assignments = requests.filter(actions.lists(actions.ASSIGN))
    assigned = (
        assignments.select("lead_id").distinct().withColumn("is_assigned", F.lit(True))
    )
    return (
        current_leads.join(scored, "lead_id", "left")
        .join(assigned, "lead_id", "left")
        .groupBy("lead_source")
        .agg(
            F.count("*").alias("leads"),
            F.count("is_scored").alias("scored"),
            F.count_if(F.col("final_score") >= HOT_SCORE).alias("hot"),
            F.count("is_assigned").alias("assigned"),
            F.count_if("outcome").alias("won"),
            F.count_if(~F.col("outcome")).alias("lost"),
        )
        .withColumn("win_rate", F.try_divide("won", F.col("won") + F.col("lost")))
    )


def account_rollup(
    raw_leads: DataFrame, scores: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate lead counts, ICP fit and engagement per company, and identify its highest-scoring contact."""
    enriched = leads.enrich(leads.stage(leads.filter_with_id(raw_leads), as_of, "id"))
    account = lower_trim("company_name").alias("account")
    contacts = enriched.select(
        "lead_id", "id", "row_no", account, "is_icp_fit", "engagement_score"
    )
    sort_key = F.when(
        F.col("final_score").isNotNull(),
        F.struct(-F.col("final_score").cast("long"), "id"),
    )
    return (
        latest_per_key(contacts, ["lead_id"], ["row_no"])
        .filter(F.col("account") != "")
        .join(scores.select("lead_id", "final_score"), "lead_id", "left")
        .groupBy("account")
        .agg(
            F.count("*").alias("leads"),
            F.count_if("is_icp_fit").alias("icp_leads"),
            F.avg("engagement_score").alias("mean_engagement"),
            F.count("final_score").alias("scored_leads"),
            F.min_by("lead_id", sort_key).alias("best_lead_id"),
            F.max("final_score").alias("best_score"),
        )
    )


def revenue_quantiles(raw_leads: DataFrame) -> DataFrame:
    """Estimate revenue percentiles per industry using mergeable KLL sketches (Karnin et al., 2016)."""
    sketches = (
        raw_leads.filter(F.col("annual_revenue").isNotNull())
        .groupBy(fill_null("industry", "Unknown").alias("industry"))
        .agg(
            F.count("*").alias("leads"),
            F.kll_sketch_agg_bigint("annual_revenue", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    percentiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in REVENUE_PERCENTILES
    )
    return sketches.select("industry", "leads", *percentiles)
