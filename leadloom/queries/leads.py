"""Queries on CRM leads: cleaning, enrichment, the lead mart, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import duplicates, lead_reports, leads, lookups
from leadloom.plans.mart import refresh_mart
from leadloom.queries.settings import get_run_time
from leadloom.sources.dataset import read_table
from leadloom.sources.warehouse import Warehouse


def stage_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage CRM rows with standardised column names, normalised emails, parsed booleans and an audit timestamp."""
    return leads.stage(read_table(spark, data_dir, "raw_leads"), get_run_time(spark))


def enrich_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each CRM row's temperature, engagement, company tier, revenue band and ideal customer profile fit."""
    derived_columns = (
        "lead_temperature",
        "engagement_score",
        "company_tier",
        "revenue_band",
        "is_icp_fit",
    )
    return leads.enrich(stage_leads(spark, data_dir)).select(
        "row_no", "lead_id", *derived_columns
    )


def refresh_lead_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, enrichment and the mart. Return the mart, which excludes stale leads with no engagement."""
    warehouse = Warehouse.temporary(spark)
    refresh_mart(
        warehouse, read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    )
    return warehouse["lead_mart"].read()


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the judge model's input from CRM rows with an id, filling defaults and deriving the last activity date."""
    return leads.build_scoring_input(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    ).drop("idle_days")


def activity_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CRM row's manually entered activity date and compute whole days of inactivity."""
    leads_with_age = leads.with_activity_age(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    )
    return leads_with_age.select("row_no", "activity_date", "age_days")


def lookup_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each action request to its lead's mart record, flagging unmatched requests as not found."""
    lead_columns = (
        "lead_name",
        "email",
        "company_name",
        "company_tier",
        "engagement_score",
        "lead_temperature",
        "is_icp_fit",
    )
    mart = leads.build_mart(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    ).select("lead_id", "row_no", *lead_columns)
    return lookups.look_up_leads(
        read_table(spark, data_dir, "action_queue").select("request_id", "lead_id"),
        mart,
    )


def lead_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six data quality checks, counting CRM export rows that downstream steps would drop, merge or misread."""
    return lead_reports.run_quality_checks(read_table(spark, data_dir, "raw_leads"))


def preview_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the first five leads in the export, as shown in a load report."""
    return lead_reports.preview_leads(read_table(spark, data_dir, "raw_leads"))


def lead_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the CRM export: row count, budget and buying-stage counts, and mean days inactive."""
    return lead_reports.overview(read_table(spark, data_dir, "raw_leads"))


def lead_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, leads with budget and demo requests by industry, by deal stage and overall."""
    return lead_reports.breakdown_by_dimension(read_table(spark, data_dir, "raw_leads"))


def call_first_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 leads to call and assign each a rep, without using a model."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    pools = read_table(spark, data_dir, "rep_pools")
    return lead_reports.build_call_list(raw_leads, pools, get_run_time(spark))


def source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored, hot, assigned and won leads for each lead source."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_leads", "stored_scores", "action_queue")
    )
    return lead_reports.source_funnel(*tables)


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads by company, with engagement metrics and the highest-scoring contact."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    scores = read_table(spark, data_dir, "stored_scores")
    return lead_reports.account_rollup(raw_leads, scores, get_run_time(spark))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate company revenue quantiles per industry, for validating the revenue bands."""
    return lead_reports.revenue_quantiles(read_table(spark, data_dir, "raw_leads"))


def duplicate_lead_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lead to its duplicate group, so that all leads for a contact can be assigned to one rep."""
    return duplicates.find_duplicate_groups(read_table(spark, data_dir, "raw_leads"))
