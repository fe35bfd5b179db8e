"""DuckDB SQL reference implementations of the lead queries."""

from leadloom.queries.shared_sql import (
    CURRENT_LEADS,
    RUN_DATE,
    RUN_TIME,
    parse_flag_sql,
    assign_rep_sql,
    route_sql,
    stage_sql,
)

STAGE_LEADS = f"""
SELECT row_no, id::VARCHAR AS lead_id, name AS lead_name, lower(trim(email, ' ')) AS email,
    company AS company_name, industry, employee_count, annual_revenue AS annual_revenue_usd, country,
    job_title, lead_source, created_date AS lead_created_date, last_activity_days AS days_since_last_activity,
    num_website_visits AS website_visits, num_emails_opened AS emails_opened, num_demo_requests AS demo_requests,
    {parse_flag_sql("has_budget")} AS has_budget, {parse_flag_sql("in_buying_stage")} AS in_buying_stage, {RUN_TIME} AS updated_at
FROM raw_leads"""

_ENRICHED = f"""
SELECT *,
    CASE WHEN idle <= 7 THEN 'hot' WHEN idle <= 30 THEN 'warm' WHEN idle <= 90 THEN 'cool' ELSE 'cold' END
        AS lead_temperature,
    least(100, 20 * demo_requests::BIGINT + 5 * emails_opened::BIGINT + 3 * website_visits::BIGINT
        + CASE WHEN idle <= 7 THEN 20 WHEN idle <= 14 THEN 10 ELSE 0 END)::INT AS engagement_score,
    CASE WHEN employee_count >= 1000 THEN 'enterprise' WHEN employee_count >= 200 THEN 'mid_market'
        WHEN employee_count >= 50 THEN 'smb' ELSE 'startup' END AS company_tier,
    CASE WHEN annual_revenue_usd >= 100000000 THEN 'large' WHEN annual_revenue_usd >= 10000000 THEN 'mid'
        WHEN annual_revenue_usd >= 1000000 THEN 'small' ELSE 'micro' END AS revenue_band,
    coalesce(has_budget AND in_buying_stage AND idle <= 30, false) AS is_icp_fit
FROM (SELECT *, days_since_last_activity AS idle FROM ({STAGE_LEADS}))"""

ENRICH_LEADS = f"""
SELECT row_no, lead_id, lead_temperature, engagement_score, company_tier, revenue_band, is_icp_fit
FROM ({_ENRICHED})"""

REFRESH_LEAD_MART = f"""
SELECT row_no, lead_id, lead_name, email, company_name, job_title, industry, employee_count, annual_revenue_usd,
    country, company_tier, revenue_band, lead_source, days_since_last_activity, website_visits, emails_opened,
    demo_requests, engagement_score, lead_temperature, has_budget, in_buying_stage, is_icp_fit,
    lead_created_date, updated_at
FROM ({_ENRICHED}) WHERE NOT (idle > 180 AND engagement_score = 0 AND demo_requests = 0)"""

SCORING_INPUT = f"""
SELECT row_no, id::VARCHAR AS lead_id, name, company AS company_name, industry,
    coalesce(job_title, 'Unknown') AS job_title, coalesce(deal_stage, 'Prospecting') AS deal_stage,
    coalesce(lead_source, 'Unknown') AS lead_source,
    CASE WHEN last_activity_days BETWEEN {RUN_DATE} - DATE '9999-12-31' AND {RUN_DATE} - DATE '0001-01-01'
        THEN {RUN_DATE} - last_activity_days END AS last_activity_date,
    coalesce(notes, '') AS notes, coalesce(email, '') AS email, coalesce(phone, '') AS phone, has_budget,
    in_buying_stage, employee_count AS company_size, annual_revenue, country, num_website_visits,
    num_emails_opened, num_demo_requests, created_date
FROM raw_leads WHERE id IS NOT NULL"""

ACTIVITY_AGE = rf"""
SELECT row_no, activity_date, coalesce(greatest({RUN_DATE} - activity_date, 0), 0)::INT AS age_days
FROM (
    SELECT row_no, CASE
        WHEN regexp_full_match(head, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime(head, '%Y-%m-%d')
        WHEN regexp_full_match(head, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(head, ['%m/%d/%Y', '%d/%m/%Y'])
    END::DATE AS activity_date
    FROM (SELECT row_no, last_activity_date[1:10] AS head FROM raw_leads))"""

LOOKUP_LEADS = f"""
SELECT request_id, a.lead_id, row_no IS NOT NULL AS found, row_no, lead_name, email, company_name, company_tier,
    engagement_score, lead_temperature, is_icp_fit
FROM action_queue a LEFT JOIN (
    SELECT * FROM ({REFRESH_LEAD_MART}) QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY row_no) = 1
) m ON a.lead_id = m.lead_id"""

_QUALITY_CHECKS = {
    "id_missing": "id IS NULL",
    "id_repeated": "id IN (SELECT id FROM raw_leads GROUP BY id HAVING count(*) > 1)",
    "no_contact": "coalesce(email, '') = '' AND coalesce(phone, '') = ''",
    "flag_unreadable": """(lower(trim(has_budget, ' ')) IN ('true', 'false')
        AND lower(trim(in_buying_stage, ' ')) IN ('true', 'false')) IS NOT TRUE""",
    "counter_invalid": "(num_website_visits >= 0 AND num_emails_opened >= 0 AND num_demo_requests >= 0) IS NOT TRUE",
    "idle_days_invalid": "(last_activity_days >= 0) IS NOT TRUE",
}

LEAD_QUALITY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS failing, (SELECT count(*) FROM raw_leads) AS total_rows,
        count(*) = 0 AS passed FROM raw_leads WHERE {failure_condition}"""
    for name, failure_condition in _QUALITY_CHECKS.items()
)

PREVIEW_LEADS = """
SELECT id, name, company, industry, last_activity_days, has_budget, in_buying_stage
FROM raw_leads ORDER BY row_no LIMIT 5"""

LEAD_STATS = f"""
SELECT count(*) AS total_leads, count(*) FILTER ({parse_flag_sql("has_budget")}) AS has_budget,
    count(*) FILTER ({parse_flag_sql("in_buying_stage")}) AS in_buying_stage,
    round(avg(last_activity_days), 1) AS avg_days_inactive
FROM raw_leads"""

_BREAKDOWN_MEASURES = f"""count(*) AS leads, count(*) FILTER ({parse_flag_sql("has_budget")}) AS with_budget,
    coalesce(sum(num_demo_requests), 0)::BIGINT AS demo_requests FROM raw_leads"""

LEAD_BREAKDOWN = f"""
SELECT 'all' AS dimension, 'all' AS value, {_BREAKDOWN_MEASURES}
UNION ALL SELECT 'industry', coalesce(industry, '(missing)'), {_BREAKDOWN_MEASURES} GROUP BY 2
UNION ALL SELECT 'deal_stage', coalesce(deal_stage, '(missing)'), {_BREAKDOWN_MEASURES} GROUP BY 2"""

GUARDRAILS = {
    "closed_lost": ("lower(deal_stage) = 'closed lost'", "least({}, 10)"),
    "closed_won": ("lower(deal_stage) = 'closed won'", "100"),
    "disqualified": (
        "lower(deal_stage) IN ('disqualified', 'churned', 'unqualified')",
        "0",
    ),
    "stale_lead": ("last_activity_days > 180", "least({}, 20)"),
    "very_stale_lead": ("last_activity_days > 365", "least({}, 5)"),
    "no_contact_info": (
        "coalesce(email, '') = '' AND coalesce(phone, '') = ''",
        "least({}, 30)",
    ),
    "executive_sponsor": (
        "regexp_matches(lower(job_title), 'ceo|cto|cro|chief|president|vp')",
        "greatest({}, 40)",
    ),
    "contract_sent": (
        "lower(deal_stage) IN ('contract sent', 'proposal sent', 'negotiation')",
        "greatest({}, 70)",
    ),
}


def apply_guardrails_sql(scores: str) -> str:
    """Return SQL that applies the guardrails to `score_0`, adding per-rule scores, `final_score` and `rules_fired`."""
    score_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {adjustment.format(f'score_{step}')} ELSE score_{step} END AS score_{step + 1}"
        for step, (condition, adjustment) in enumerate(GUARDRAILS.values())
    )
    rule_name_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, (condition, _) in GUARDRAILS.items()
    )
    return f"""
    SELECT *, {score_exprs}, greatest(0, least(100, score_{len(GUARDRAILS)})) AS final_score,
        list_filter([{rule_name_exprs}], lambda rule: rule IS NOT NULL) AS rules_fired
    FROM ({scores})"""


_ACTIVE_LEADS = f"""
SELECT lead_id, company_name, engagement_score AS score_0, r.*
FROM ({REFRESH_LEAD_MART}) m JOIN raw_leads r USING (row_no) WHERE lead_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY row_no DESC) = 1"""

CALL_FIRST_LIST = f"""
SELECT position, lead_id, company_name, final_score, rules_fired, priority,
    {assign_rep_sql("lead_id", "ranked.priority")} AS rep, {stage_sql("final_score")} AS stage
FROM (
    SELECT *, row_number() OVER (ORDER BY final_score DESC, lead_id)::INT AS position, {route_sql("final_score")}
    FROM ({apply_guardrails_sql(_ACTIVE_LEADS)})) ranked
WHERE position <= 50"""

SOURCE_FUNNEL = f"""
SELECT coalesce(lead_source, 'Unknown') AS lead_source, count(*) AS leads, count(s.lead_id) AS scored,
    count(*) FILTER (final_score >= 70) AS hot,
    count(*) FILTER (l.lead_id IN (SELECT lead_id FROM action_queue WHERE 'assign' IN action_type)) AS assigned,
    count(*) FILTER (lower(l.deal_stage) = 'closed won') AS won,
    count(*) FILTER (lower(l.deal_stage) = 'closed lost') AS lost, won / nullif(won + lost, 0) AS win_rate
FROM ({CURRENT_LEADS}) l LEFT JOIN stored_scores s ON l.lead_id = s.lead_id GROUP BY 1"""

ACCOUNT_ROLLUP = f"""
SELECT lower(trim(company, ' ')) AS account, count(*) AS leads, count(*) FILTER (is_icp_fit) AS icp_leads,
    avg(engagement_score) AS mean_engagement, count(final_score) AS scored_leads,
    first(l.lead_id ORDER BY final_score DESC, id) FILTER (final_score IS NOT NULL) AS best_lead_id,
    max(final_score) AS best_score
FROM ({CURRENT_LEADS}) l JOIN ({ENRICH_LEADS}) USING (row_no) LEFT JOIN stored_scores s ON l.lead_id = s.lead_id
WHERE trim(company, ' ') <> '' GROUP BY 1"""

DUPLICATE_LEAD_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT id, lower(trim(email, ' ')) AS contact FROM raw_leads WHERE id IS NOT NULL AND contains(email, '@')
    UNION SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM raw_leads
    WHERE id IS NOT NULL AND length(contact) >= 7),
reachable(id, other) AS (
    SELECT id, id FROM raw_leads WHERE id IS NOT NULL
    UNION SELECT r.id, b.id FROM reachable r JOIN contacts a ON a.id = r.other JOIN contacts b USING (contact))
SELECT id::VARCHAR AS lead_id, min(other)::VARCHAR AS group_id, count(*) AS group_size FROM reachable GROUP BY id"""
