"""CRM lead transformations: staging, enrichment, the lead mart and scoring input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import age_in_days, days_before, hand_typed_date
from leadloom.functions.numbers import label_by_threshold, to_int
from leadloom.functions.scales import MAX_SCORE
from leadloom.functions.text import lower_trim, fill_null, reads_true
from leadloom.operators.relational import latest_per_key

# Enrichment thresholds: maximum idle days for each temperature and recency bonus, points per
# interaction, and minimum employee count and revenue (USD) for each size class.
TEMPERATURE_DAYS = {7: "hot", 30: "warm", 90: "cool"}
RECENCY_BONUS_DAYS = {7: 20, 14: 10}
ENGAGEMENT_POINTS = {"demo_requests": 20, "emails_opened": 5, "website_visits": 3}
COMPANY_TIER_FLOORS = {1000: "enterprise", 200: "mid_market", 50: "smb"}
REVENUE_BAND_FLOORS = {100_000_000: "large", 10_000_000: "mid", 1_000_000: "small"}
IDEAL_CUSTOMER_DAYS = 30
INACTIVE_LEAD_DAYS = 180

# Defaults for null CRM fields in the scoring input.
SCORING_DEFAULTS = {
    "job_title": "Unknown",
    "lead_source": "Unknown",
    "deal_stage": "Prospecting",
    "email": "",
    "phone": "",
    "notes": "",
}

# Closed deal stages, in lower case.
WON, LOST = "closed won", "closed lost"


def lead_id() -> Column:
    """Cast the numeric CRM `id` to the string `lead_id` that all other tables use as the join key."""
    return F.col("id").cast("string").alias("lead_id")


def filter_with_id(raw_leads: DataFrame) -> DataFrame:
    """Return the CRM rows with a non-null `id`."""
    return raw_leads.filter(F.col("id").isNotNull())


def get_distinct_lead_ids(raw_leads: DataFrame) -> DataFrame:
    """Return the distinct `lead_id` values in the CRM."""
    return filter_with_id(raw_leads).select(lead_id()).distinct()


def current_leads(raw_leads: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `row_no` and the given columns from the last exported record for each `lead_id`."""
    return latest_per_key(
        filter_with_id(raw_leads).select(lead_id(), "row_no", *columns),
        ["lead_id"],
        ["row_no"],
    )


def is_won() -> Column:
    """Return true for a won deal, false for a lost one, and null for any other `deal_stage`."""
    deal_stage = F.lower("deal_stage")
    return F.when(deal_stage.isin(WON, LOST), deal_stage == WON)


def stage(raw_leads: DataFrame, as_of: datetime, *passthrough_cols: str) -> DataFrame:
    """Standardise CRM column names, normalise emails and parse boolean flags. No rows are dropped.

    `passthrough_cols` names additional columns to include unchanged.
    """
    return raw_leads.select(
        "row_no",
        lead_id(),
        F.col("name").alias("lead_name"),
        lower_trim("email").alias("email"),
        F.col("company").alias("company_name"),
        "industry",
        "employee_count",
        F.col("annual_revenue").alias("annual_revenue_usd"),
        "country",
        "job_title",
        "lead_source",
        F.col("created_date").alias("lead_created_date"),
        F.col("last_activity_days").alias("days_since_last_activity"),
        F.col("num_website_visits").alias("website_visits"),
        F.col("num_emails_opened").alias("emails_opened"),
        F.col("num_demo_requests").alias("demo_requests"),
        reads_true("has_budget").alias("has_budget"),
        reads_true("in_buying_stage").alias("in_buying_stage"),
        F.lit(as_of).alias("updated_at"),
        *passthrough_cols,
    )


def enrich(staged: DataFrame) -> DataFrame:
    """Add temperature, engagement score, company tier, revenue band and ideal customer profile (ICP) fit.

    A null counter gives an engagement score of 100, because `least` skips nulls and returns the cap.
    """
    idle_days = F.col("days_since_last_activity")

    def bucket_by_idle_days(thresholds: dict[int, object], default: object) -> Column:
        return F.coalesce(
            *(
                F.when(idle_days <= days, thresholds[days])
                for days in sorted(thresholds)
            ),
            F.lit(default),
        )

    points = sum(
        F.col(counter).cast("long") * weight
        for counter, weight in ENGAGEMENT_POINTS.items()
    )
    is_icp_fit = (
        F.col("has_budget")
        & F.col("in_buying_stage")
        & (idle_days <= IDEAL_CUSTOMER_DAYS)
    )
    return staged.withColumns(
        {
            "lead_temperature": bucket_by_idle_days(TEMPERATURE_DAYS, "cold"),
            "engagement_score": to_int(
                F.least(
                    points + bucket_by_idle_days(RECENCY_BONUS_DAYS, 0),
                    F.lit(MAX_SCORE),
                )
            ),
            "company_tier": label_by_threshold(
                F.col("employee_count"), COMPANY_TIER_FLOORS, "startup"
            ),
            "revenue_band": label_by_threshold(
                F.col("annual_revenue_usd"), REVENUE_BAND_FLOORS, "micro"
            ),
            "is_icp_fit": fill_null(is_icp_fit, False),
        }
    )


def is_active() -> Column:
    """Return whether an enriched lead has recent activity, any engagement or a demo request; null if unknown."""
    is_recent = F.col("days_since_last_activity") <= INACTIVE_LEAD_DAYS
    return is_recent | (F.col("engagement_score") != 0) | (F.col("demo_requests") != 0)


def drop_inactive(enriched: DataFrame) -> DataFrame:
    """Drop leads that are inactive or whose activity is unknown."""
    return enriched.filter(is_active())


def build_mart(
    raw_leads: DataFrame, as_of: datetime, *passthrough_cols: str
) -> DataFrame:
    """Build the lead mart by staging, enriching and filtering to active leads."""
    return drop_inactive(enrich(stage(raw_leads, as_of, *passthrough_cols)))


def build_scoring_input(raw_leads: DataFrame, as_of: datetime) -> DataFrame:
    """Prepare CRM rows with an `id` for scoring: fill defaults and add `last_activity_date` and `idle_days`."""
    defaults = {
        name: fill_null(name, default) for name, default in SCORING_DEFAULTS.items()
    }
    return (
        filter_with_id(raw_leads)
        .withColumns(defaults)
        .select(
            "row_no",
            lead_id(),
            "name",
            F.col("company").alias("company_name"),
            "industry",
            "job_title",
            "deal_stage",
            "lead_source",
            days_before(as_of, F.col("last_activity_days")).alias("last_activity_date"),
            "notes",
            "email",
            "phone",
            "has_budget",
            "in_buying_stage",
            F.col("employee_count").alias("company_size"),
            "annual_revenue",
            "country",
            "num_website_visits",
            "num_emails_opened",
            "num_demo_requests",
            "created_date",
            F.col("last_activity_days").alias("idle_days"),
        )
    )


def with_activity_age(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Add `activity_date` and `age_days` by parsing the manually entered `last_activity_date` string."""
    parsed = leads.withColumn("activity_date", hand_typed_date("last_activity_date"))
    return parsed.withColumn("age_days", age_in_days("activity_date", as_of))


def build_file_scoring_input(file_leads: DataFrame, as_of: datetime) -> DataFrame:
    """Prepare JSON file leads with a `lead_id` for scoring. `row_no` is a struct of filename and position."""
    return (
        with_activity_age(file_leads.filter(F.col("lead_id").isNotNull()), as_of)
        .withColumnRenamed("age_days", "idle_days")
        .withColumn("row_no", F.struct("filename", "position"))
        .drop("filename", "position", "activity_date")
    )
